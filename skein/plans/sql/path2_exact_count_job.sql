WITH i AS (SELECT followee_id AS v, count(*) AS n FROM follows GROUP BY 1),
o AS (SELECT follower_id AS v, count(*) AS n FROM follows GROUP BY 1)
SELECT coalesce(sum(i.n * o.n), 0)::BIGINT AS path2 FROM i JOIN o ON i.v = o.v
