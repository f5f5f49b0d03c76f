-- Rows per language ('und' and null excluded) per 1 h window starting every minute.
WITH l AS (
  SELECT epoch_ms(event_time) AS ms, lang FROM posts WHERE lang IS NOT NULL AND lang <> 'und'
)
SELECT (ms // 60000 + i) * 60000 AS window_end, lang, count(*) AS count
FROM l, range(1, 61) AS r(i)
GROUP BY 1, 2
