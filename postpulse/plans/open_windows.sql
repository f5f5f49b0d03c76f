-- Counts so far in windows that end after a feed's largest counted event time minus its grace.
WITH names AS (
  SELECT 'hashtag-count' AS feed, epoch_ms(event_time) AS ms, lower(replace(h, 'İ', 'i' || chr(775))) AS name, 10000 AS hop, 60 AS hops, 100 AS grace
  FROM (SELECT event_time, unnest(hashtags) AS h FROM posts) WHERE h IS NOT NULL
  UNION ALL
  SELECT 'user-count', epoch_ms(event_time), "user".screen_name, 10000, 60, 100 FROM posts WHERE "user".screen_name IS NOT NULL
  UNION ALL
  SELECT 'language-count', epoch_ms(event_time), lang, 60000, 60, 500 FROM posts WHERE lang <> 'und'
), timed AS (
  SELECT *, max(ms) OVER (PARTITION BY feed) - grace AS closed FROM names
), counted AS (
  SELECT feed, closed, (ms // hop + i) * hop AS window_end, name FROM timed, range(1, 61) AS r(i) WHERE i <= hops
)
SELECT feed, window_end, name, count(*) AS count FROM counted WHERE window_end > closed GROUP BY ALL
