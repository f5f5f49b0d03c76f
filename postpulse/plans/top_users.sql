-- The 20 most active screen names per 10 min window starting every 10 s.
WITH u AS (
  SELECT epoch_ms(event_time) AS ms, "user".screen_name AS user_name
  FROM posts WHERE "user".screen_name IS NOT NULL
), c AS (
  SELECT (ms // 10000 + i) * 10000 AS window_end, user_name, count(*) AS count
  FROM u, range(1, 61) AS r(i)
  GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY count DESC, user_name) AS rank FROM c
)
SELECT window_end, CAST(rank AS INTEGER) AS rank, user_name, count FROM ranked WHERE rank <= 20
