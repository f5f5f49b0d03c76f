-- Whole-history spread of each retweeted root.
WITH r AS (
  SELECT retweeted.id AS root_id, count(*) AS retweets,
         count(DISTINCT "user".screen_name) AS retweeters,
         min(event_time) AS first_retweet, max(event_time) AS last_retweet
  FROM posts WHERE is_retweet AND retweeted.id IS NOT NULL
  GROUP BY 1
)
SELECT r.*, r.root_id IN (SELECT id FROM posts WHERE is_retweet = false) AS original_present
FROM r
