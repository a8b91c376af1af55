SELECT follower_id AS src, followee_id AS dst FROM follows WHERE follower_id <= 40000 AND followee_id <= 40000
