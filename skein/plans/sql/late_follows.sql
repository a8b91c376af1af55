SELECT follower_id, followee_id, followed_at, ingested_at,
  ((epoch_us(ingested_at) - epoch_us(followed_at)) // 1000000)::BIGINT AS delay_seconds
FROM follows WHERE followed_at IS NOT NULL AND epoch_us(ingested_at) - epoch_us(followed_at) > 86400000000
