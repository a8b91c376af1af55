WITH tags AS (
    SELECT user_id, CAST(date_trunc('week', created_at) AS DATE) AS week_start,
           unnest(regexp_extract_all(text, '(?:^|[^\p{L}\p{M}\p{Nd}_])#([\p{L}\p{M}\p{Nd}_]+)', 1)) AS spelt
    FROM posts
), used AS (
    SELECT week_start, nfc_normalize(lower(spelt)) AS hashtag, count(DISTINCT user_id) AS users
    FROM tags WHERE regexp_matches(spelt, '\p{L}') GROUP BY 1, 2
), risen AS (
    SELECT u.week_start, u.hashtag, u.users, u.users - coalesce(b.users, 0) AS rise
    FROM used u LEFT JOIN used b ON b.hashtag = u.hashtag AND b.week_start = u.week_start - 7
)
SELECT week_start, CAST(row_number() OVER w AS INTEGER) AS position, hashtag, users, rise
FROM risen WHERE rise > 0
WINDOW w AS (PARTITION BY week_start ORDER BY rise DESC, users DESC, hashtag)
QUALIFY row_number() OVER w <= 10
