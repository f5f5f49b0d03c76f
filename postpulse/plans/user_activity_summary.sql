-- Whole-history activity per posting account.
SELECT "user".screen_name AS screen_name,
       count(*) AS posts,
       count(*) FILTER (WHERE is_retweet = false) AS originals,
       count(*) FILTER (WHERE is_retweet) AS retweets,
       count(DISTINCT id) AS distinct_posts,
       min(event_time) AS first_seen,
       max(event_time) AS last_seen,
       max("user".followers_count) AS max_followers,
       count(DISTINCT lang) AS languages
FROM posts
WHERE "user".screen_name IS NOT NULL
GROUP BY 1
