WITH m AS (SELECT follower_id AS s, followee_id AS d, count(*) AS m FROM follows GROUP BY 1, 2)
SELECT coalesce(sum(x.m), 0)::BIGINT AS triangles FROM m x JOIN m y ON x.d = y.s JOIN m z ON y.d = z.s AND z.d = x.s
