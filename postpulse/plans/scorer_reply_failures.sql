-- Scorer replies that give no label, with the first reason that applies.
WITH r AS (
  SELECT reply_id, post_id, status_code,
    CASE WHEN body IS NULL OR body = '' THEN 'no_body'
         WHEN NOT json_valid(body) THEN 'not_json'
         WHEN json_type(body) <> 'VARCHAR' THEN 'not_string'
         WHEN NOT json_valid(body ->> '$') OR json_type(body ->> '$') <> 'VARCHAR' THEN 'single_encoded'
         WHEN NOT json_valid((body ->> '$') ->> '$') OR json_type((body ->> '$') ->> '$') <> 'ARRAY' THEN 'not_array'
    END AS reason
  FROM sentiment_replies
)
SELECT reply_id, post_id, status_code, reason FROM r WHERE reason IS NOT NULL
