SELECT DISTINCT follower_id AS src, followee_id AS dst FROM follows WHERE follower_id <> followee_id
