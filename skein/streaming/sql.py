"""DuckDB statements of the streaming queries' final results (equal to the
batch results over the whole tables)."""

FOLLOWER_COUNTS = """
SELECT followee_id AS user_id, count(*)::BIGINT AS followers FROM follows GROUP BY 1
"""

DAILY_FOLLOW_COUNTS = """
SELECT followee_id AS user_id, CAST(followed_at AS DATE) AS day, count(*)::BIGINT AS follows
FROM follows WHERE followed_at IS NOT NULL GROUP BY 1, 2
"""

INCREMENTAL_FOLLOWER_COUNTS = """
WITH base AS (SELECT DISTINCT follower_id, followee_id FROM follows),
w AS (SELECT follower_id, followee_id, arg_max(op, (changed_at, change_id)) AS op FROM follow_changes GROUP BY 1, 2),
present AS (
  SELECT coalesce(b.follower_id, w.follower_id) AS follower_id, coalesce(b.followee_id, w.followee_id) AS followee_id
  FROM base b FULL OUTER JOIN w ON b.follower_id = w.follower_id AND b.followee_id = w.followee_id
  WHERE (w.op IS NULL AND b.follower_id IS NOT NULL) OR w.op = 'follow'),
ids AS (SELECT followee_id FROM follows UNION SELECT followee_id FROM follow_changes)
SELECT ids.followee_id AS user_id, count(p.follower_id)::BIGINT AS followers
FROM ids LEFT JOIN present p ON p.followee_id = ids.followee_id GROUP BY 1
"""

UNFOLLOW_BURSTS = """
WITH lost AS (
    SELECT DISTINCT change_id, follower_id, followee_id, changed_at FROM follow_changes WHERE op = 'unfollow'
), marked AS (
    SELECT followee_id, changed_at,
           coalesce(changed_at - lag(changed_at) OVER (PARTITION BY followee_id ORDER BY changed_at) > INTERVAL 12 HOUR, true) AS starts
    FROM lost
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY followee_id ORDER BY changed_at ROWS UNBOUNDED PRECEDING) AS burst FROM marked
)
SELECT followee_id AS user_id, min(changed_at) AS burst_start, max(changed_at) AS burst_end, count(*) AS unfollows
FROM numbered GROUP BY followee_id, burst HAVING count(*) >= 3
"""

FOLLOWS_AFTER_POSTS = """
SELECT DISTINCT p.post_id, p.user_id AS author_id, p.created_at AS posted_at, f.follower_id, f.followed_at
FROM posts p JOIN follows f ON f.followee_id = p.user_id AND f.follower_id <> f.followee_id
    AND f.followed_at >= p.created_at AND f.followed_at < p.created_at + INTERVAL 24 HOUR
"""
