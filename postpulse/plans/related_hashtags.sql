-- The ten hashtags that share most posts with each hashtag (U+0130 lower-cased as i + U+0307).
WITH used AS (
  SELECT DISTINCT id, lower(replace(h, 'İ', 'i' || chr(775))) AS hashtag
  FROM (SELECT id, unnest(hashtags) AS h FROM posts) WHERE h IS NOT NULL
), totals AS (
  SELECT hashtag, count(*) AS n FROM used GROUP BY hashtag
), pairs AS (
  SELECT a.hashtag, b.hashtag AS related, count(*) AS posts
  FROM used a JOIN used b ON a.id = b.id AND a.hashtag <> b.hashtag GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hashtag ORDER BY posts DESC, related) AS rank FROM pairs
)
SELECT hashtag, rank, related, posts, posts / n AS share FROM ranked JOIN totals USING (hashtag) WHERE rank <= 10
