WITH events AS (
    SELECT follower_id, followee_id, min(followed_at) AS happened, 0 AS of_feed, CAST(NULL AS BIGINT) AS change_id, 'follow' AS op
    FROM follows GROUP BY 1, 2
    UNION ALL
    SELECT DISTINCT follower_id, followee_id, changed_at, 1, change_id, op
    FROM follow_changes WHERE op IN ('follow', 'unfollow')
), last_of_time AS (
    SELECT * FROM events
    QUALIFY row_number() OVER (PARTITION BY follower_id, followee_id, happened ORDER BY of_feed DESC, change_id DESC, op DESC) = 1
), turns AS (
    SELECT * FROM last_of_time
    QUALIFY op <> coalesce(lag(op) OVER (PARTITION BY follower_id, followee_id ORDER BY happened NULLS FIRST), 'unfollow')
), periods AS (
    SELECT follower_id, followee_id, op, happened AS valid_from, lead(happened) OVER (PARTITION BY follower_id, followee_id ORDER BY happened NULLS FIRST) AS valid_to
    FROM turns
)
SELECT follower_id, followee_id,
       CAST(row_number() OVER (PARTITION BY follower_id, followee_id ORDER BY valid_from NULLS FIRST) AS INTEGER) AS period,
       valid_from, valid_to
FROM periods WHERE op = 'follow'
