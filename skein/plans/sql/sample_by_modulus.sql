SELECT follower_id, followee_id, followed_at, ingested_at, source FROM follows WHERE followee_id % 100 = 0
