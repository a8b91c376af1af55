SELECT follower_id::VARCHAR || ',' || followee_id::VARCHAR AS line FROM follows
