-- The 20 most used lower-cased hashtags per 10 min window starting every 10 s.
WITH occ AS (
  SELECT epoch_ms(event_time) AS ms, lower(replace(h, 'İ', 'i' || chr(775))) AS hashtag
  FROM (SELECT event_time, unnest(hashtags) AS h FROM posts)
  WHERE h IS NOT NULL
), c AS (
  SELECT (ms // 10000 + i) * 10000 AS window_end, hashtag, count(*) AS count
  FROM occ, range(1, 61) AS r(i)
  GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY count DESC, hashtag) AS rank FROM c
)
SELECT window_end, CAST(rank AS INTEGER) AS rank, hashtag, count FROM ranked WHERE rank <= 20
