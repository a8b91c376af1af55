SELECT id, sum(i)::BIGINT AS in_degree, sum(o)::BIGINT AS out_degree FROM (
  SELECT follower_id AS id, 0 AS i, 1 AS o FROM follows
  UNION ALL SELECT followee_id, 1, 0 FROM follows
) GROUP BY id
