-- Versions of each account's profile, from every profile that a post or retweet carries.
WITH s AS (
  SELECT "user" AS u, event_time, kafka_partition AS p, kafka_offset AS o, 1 AS own FROM posts
  UNION ALL
  SELECT retweeted."user", event_time, kafka_partition, kafka_offset, 0 FROM posts
), seen AS (
  SELECT u.screen_name AS screen_name, event_time, u.verified AS verified, u.followers_count AS followers_count, u.profile_image_url AS profile_image_url
  FROM s WHERE u.screen_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY u.screen_name, event_time ORDER BY p DESC, o DESC, own DESC) = 1
), compared AS (
  SELECT *, row_number() OVER w AS n, lag(verified) OVER w AS v, lag(followers_count) OVER w AS f, lag(profile_image_url) OVER w AS i
  FROM seen WINDOW w AS (PARTITION BY screen_name ORDER BY event_time)
), versions AS (
  SELECT * FROM compared
  WHERE n = 1 OR verified IS DISTINCT FROM v OR followers_count IS DISTINCT FROM f OR profile_image_url IS DISTINCT FROM i
)
SELECT screen_name, event_time AS valid_from, lead(event_time) OVER (PARTITION BY screen_name ORDER BY event_time) AS valid_to,
       verified, followers_count, profile_image_url
FROM versions
