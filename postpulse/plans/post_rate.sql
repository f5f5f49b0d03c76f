-- Rows per 5 s tumbling window and the per-second rate (count div 5).
SELECT (epoch_ms(event_time) // 5000 + 1) * 5000 AS window_end,
       count(*) AS count,
       count(*) // 5 AS ratio
FROM posts
GROUP BY 1
