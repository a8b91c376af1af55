WITH ids AS (SELECT DISTINCT user_id AS id FROM users WHERE user_id > 0),
kk AS (SELECT least(100, floor(sqrt(count(*)))::BIGINT) AS k FROM ids),
u AS (SELECT id, row_number() OVER (ORDER BY id) AS i FROM ids),
pg AS (SELECT u.i, u.id, kk.k, lead(u.id) OVER (ORDER BY u.i) AS nxt FROM u, kk WHERE u.i <= kk.k * kk.k)
SELECT id AS src, CASE WHEN i % k = 0 THEN 0 ELSE nxt END AS dst FROM pg
