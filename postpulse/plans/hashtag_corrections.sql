-- Entries of the top 20 hashtags per 10 min window that change once rows too late for the live feed count.
WITH timed AS (
  SELECT *, epoch_us(event_time) AS us,
         max(epoch_us(event_time)) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset
                                         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_us
  FROM posts
), tags AS (
  SELECT us, stream_us, lower(replace(h, 'İ', 'i' || chr(775))) AS hashtag
  FROM (SELECT us, stream_us, unnest(hashtags) AS h FROM timed)
), counted AS (
  SELECT (us // 10000000 + 1 + w) * 10000 AS window_end, hashtag, stream_us
  FROM tags, range(60) t(w) WHERE hashtag IS NOT NULL
), counts AS (
  SELECT window_end, hashtag, count(*) AS corrected_count,
         count(*) FILTER (WHERE NOT coalesce(window_end * 1000 <= stream_us - 100000, false)) AS published_count
  FROM counted GROUP BY ALL
), charts AS (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY corrected_count DESC, hashtag) AS c,
         row_number() OVER (PARTITION BY window_end ORDER BY published_count DESC, hashtag) AS p
  FROM counts
), ranked AS (
  SELECT window_end, hashtag, CASE WHEN p <= 20 AND published_count > 0 THEN p END::INTEGER AS published_rank, published_count,
         CASE WHEN c <= 20 THEN c END::INTEGER AS corrected_rank, corrected_count
  FROM charts
)
SELECT * FROM ranked
WHERE (published_rank IS NOT NULL OR corrected_rank IS NOT NULL)
  AND (published_rank IS DISTINCT FROM corrected_rank OR published_count <> corrected_count)
