-- Whole-history totals per lower-cased hashtag (U+0130 lower-cased as i + U+0307).
WITH occ AS (
  SELECT lower(replace(h, 'İ', 'i' || chr(775))) AS hashtag, id, sn
  FROM (SELECT unnest(hashtags) AS h, id, "user".screen_name AS sn FROM posts)
  WHERE h IS NOT NULL
)
SELECT hashtag, count(*) AS occurrences, count(DISTINCT id) AS posts, count(DISTINCT sn) AS authors
FROM occ GROUP BY hashtag
