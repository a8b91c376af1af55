WITH v AS (SELECT follower_id AS id FROM follows UNION SELECT followee_id FROM follows),
src AS (SELECT DISTINCT follower_id AS id FROM follows)
SELECT CASE WHEN (SELECT count(*) FROM v) = 0 THEN 0.0
  ELSE (SELECT count(*) FROM v WHERE id NOT IN (SELECT id FROM src))::DOUBLE / (SELECT count(*) FROM v) END AS mass
