-- The 10 most frequent languages ('und' and null excluded) per 1 h window every minute.
WITH l AS (
  SELECT epoch_ms(event_time) AS ms, lang FROM posts WHERE lang IS NOT NULL AND lang <> 'und'
), c AS (
  SELECT (ms // 60000 + i) * 60000 AS window_end, lang, count(*) AS count
  FROM l, range(1, 61) AS r(i)
  GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY count DESC, lang) AS rank FROM c
)
SELECT window_end, CAST(rank AS INTEGER) AS rank, lang, count FROM ranked WHERE rank <= 10
