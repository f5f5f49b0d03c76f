-- Screen names with at least two distinct embedded profiles (posters and retweeted authors).
WITH p AS (
  SELECT DISTINCT u.screen_name, u.verified, u.followers_count, u.profile_image_url
  FROM (SELECT "user" AS u FROM posts UNION ALL SELECT retweeted."user" AS u FROM posts)
  WHERE u IS NOT NULL AND u.screen_name IS NOT NULL
)
SELECT screen_name, count(*) AS profiles, min(followers_count) AS min_followers,
       max(followers_count) AS max_followers,
       bool_or(verified) AND bool_or(NOT verified) AS verified_changes
FROM p GROUP BY screen_name HAVING count(*) >= 2
