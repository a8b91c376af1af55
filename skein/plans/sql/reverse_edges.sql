SELECT followee_id AS src, follower_id AS dst FROM follows
