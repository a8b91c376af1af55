WITH base AS (SELECT follower_id, followee_id, max(followed_at) AS fa FROM follows GROUP BY 1, 2),
w AS (SELECT follower_id, followee_id, arg_max(op, (changed_at, change_id)) AS op, max(changed_at) AS ca
      FROM (SELECT DISTINCT change_id, follower_id, followee_id, op, changed_at FROM follow_changes) GROUP BY 1, 2)
SELECT coalesce(b.follower_id, w.follower_id) AS follower_id, coalesce(b.followee_id, w.followee_id) AS followee_id,
       CASE WHEN w.op = 'follow' THEN w.ca ELSE b.fa END AS followed_at
FROM base b FULL OUTER JOIN w ON b.follower_id = w.follower_id AND b.followee_id = w.followee_id
WHERE (w.op IS NULL AND b.follower_id IS NOT NULL) OR w.op = 'follow'
