-- Rows per hour and exact lang, with the lang's share of the hour's rows with a lang.
WITH c AS (
  SELECT (epoch_ms(event_time) // 3600000 + 1) * 3600000 AS window_end, lang, count(*) AS count
  FROM posts WHERE lang IS NOT NULL GROUP BY 1, 2
)
SELECT window_end, lang, count, count / sum(count) OVER (PARTITION BY window_end) AS share FROM c
