-- The ten busiest 1 s windows starting every 500 ms; ties by earlier end.
WITH w AS (
  SELECT (epoch_ms(event_time) // 500 + i) * 500 AS window_end FROM posts, range(1, 3) AS r(i)
), c AS (
  SELECT window_end, count(*) AS count FROM w GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, window_end) AS INTEGER) AS rank, window_end, count
FROM c ORDER BY count DESC, window_end LIMIT 10
