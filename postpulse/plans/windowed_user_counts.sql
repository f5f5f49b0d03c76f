-- Rows per screen name per 10 min window starting every 10 s.
WITH u AS (
  SELECT epoch_ms(event_time) AS ms, "user".screen_name AS user_name
  FROM posts WHERE "user".screen_name IS NOT NULL
)
SELECT (ms // 10000 + i) * 10000 AS window_end, user_name, count(*) AS count
FROM u, range(1, 61) AS r(i)
GROUP BY 1, 2
