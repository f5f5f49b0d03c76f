-- English posts per hashtag and label of the recorded replies (U+0130 lower-cased as i + U+0307).
WITH r AS (
  SELECT reply_id, post_id, requested_at, status_code, body,
    CASE WHEN body IS NULL OR body = '' THEN 'no_body'
         WHEN NOT json_valid(body) THEN 'not_json'
         WHEN json_type(body) <> 'VARCHAR' THEN 'not_string'
         WHEN NOT json_valid(body ->> '$') OR json_type(body ->> '$') <> 'VARCHAR' THEN 'single_encoded'
         WHEN NOT json_valid((body ->> '$') ->> '$') OR json_type((body ->> '$') ->> '$') <> 'ARRAY' THEN 'not_array'
    END AS reason
  FROM sentiment_replies
), ranked AS (
  SELECT post_id, reply_id, (body ->> '$') ->> '$' AS arr,
         row_number() OVER (PARTITION BY post_id ORDER BY requested_at, reply_id) AS rn
  FROM r WHERE reason IS NULL
), first_usable AS (
  SELECT post_id, reply_id,
         CASE WHEN json_type(arr, '$[0]') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(arr ->> '$[0]' AS INTEGER) END AS class
  FROM ranked WHERE rn = 1
), labels AS (
  SELECT p.post_id, f.reply_id, f.class,
         CASE WHEN f.reply_id IS NULL THEN NULL
              WHEN coalesce(f.class = 0, false) THEN 'negative' ELSE 'positive' END AS label
  FROM (SELECT DISTINCT post_id FROM sentiment_replies) p LEFT JOIN first_usable f USING (post_id)
), used AS (
  SELECT DISTINCT id, lower(replace(h, 'İ', 'i' || chr(775))) AS hashtag
  FROM (SELECT id, unnest(hashtags) AS h FROM posts WHERE lang = 'en' AND text IS NOT NULL) WHERE h IS NOT NULL
)
SELECT hashtag, count(*) FILTER (WHERE label = 'positive') AS positive,
       count(*) FILTER (WHERE label = 'negative') AS negative,
       count(*) FILTER (WHERE label = 'negative') / count(*) AS negative_share
FROM used JOIN labels l ON used.id = l.post_id WHERE label IS NOT NULL GROUP BY hashtag
