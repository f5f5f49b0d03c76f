-- Rows per 1 s window starting every 500 ms, with the running peak by window end.
WITH w AS (
  SELECT (epoch_ms(event_time) // 500 + i) * 500 AS window_end
  FROM posts, range(1, 3) AS r(i)
), c AS (
  SELECT window_end, count(*) AS ratio FROM w GROUP BY 1
)
SELECT window_end, ratio,
       max(ratio) OVER (ORDER BY window_end ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max
FROM c
