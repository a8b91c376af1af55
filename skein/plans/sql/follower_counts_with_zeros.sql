SELECT user_id, sum(w)::BIGINT AS followers FROM (
  SELECT user_id, 0 AS w FROM users WHERE user_id % 100 = 0
  UNION ALL
  SELECT followee_id, 1 FROM follows WHERE followee_id % 100 = 0
) GROUP BY user_id
