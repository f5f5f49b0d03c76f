-- Per 10 min tumbling window, the 10 hashtags whose count rose most over the previous
-- window (U+0130 lower-cased as i + U+0307).
WITH occ AS (
  SELECT epoch_ms(event_time) AS ms, lower(replace(h, 'İ', 'i' || chr(775))) AS hashtag
  FROM (SELECT event_time, unnest(hashtags) AS h FROM posts)
  WHERE h IS NOT NULL
), c AS (
  SELECT (ms // 600000 + 1) * 600000 AS window_end, hashtag, count(*) AS count FROM occ GROUP BY 1, 2
), d AS (
  SELECT c.window_end, c.hashtag, c.count, coalesce(p.count, 0) AS previous, c.count - coalesce(p.count, 0) AS delta
  FROM c LEFT JOIN c AS p ON p.hashtag = c.hashtag AND p.window_end = c.window_end - 600000
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY delta DESC, hashtag) AS rank FROM d WHERE delta > 0
)
SELECT window_end, CAST(rank AS INTEGER) AS rank, hashtag, count, previous, delta FROM ranked WHERE rank <= 10
