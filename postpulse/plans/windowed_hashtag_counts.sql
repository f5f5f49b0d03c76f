-- Occurrences of each lower-cased hashtag per 10 min window starting every 10 s.
-- DuckDB lower-cases U+0130 to a plain i; the full Unicode mapping gives i + U+0307.
WITH occ AS (
  SELECT epoch_ms(event_time) AS ms, lower(replace(h, 'İ', 'i' || chr(775))) AS hashtag
  FROM (SELECT event_time, unnest(hashtags) AS h FROM posts)
  WHERE h IS NOT NULL
)
SELECT (ms // 10000 + i) * 10000 AS window_end, hashtag, count(*) AS count
FROM occ, range(1, 61) AS r(i)
GROUP BY 1, 2
