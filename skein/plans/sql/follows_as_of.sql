WITH base AS (SELECT DISTINCT follower_id, followee_id FROM follows),
w AS (SELECT follower_id, followee_id, arg_max(op, (changed_at, change_id)) AS op
      FROM follow_changes WHERE changed_at <= TIMESTAMP '2026-10-01 00:00:00' GROUP BY 1, 2)
SELECT coalesce(b.follower_id, w.follower_id) AS follower_id, coalesce(b.followee_id, w.followee_id) AS followee_id
FROM base b FULL OUTER JOIN w ON b.follower_id = w.follower_id AND b.followee_id = w.followee_id
WHERE (w.op IS NULL AND b.follower_id IS NOT NULL) OR w.op = 'follow'
