-- Rows per 1 min tumbling window.
SELECT (epoch_ms(event_time) // 60000) * 60000 AS window_start,
       (epoch_ms(event_time) // 60000 + 1) * 60000 AS window_end,
       count(*) AS count
FROM posts
GROUP BY 1, 2
