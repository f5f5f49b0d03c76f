-- Influence leaderboard over the whole input as one window.
WITH base AS (
  SELECT CASE WHEN is_retweet THEN retweeted."user" ELSE "user" END AS a,
         CASE WHEN is_retweet THEN retweeted.id ELSE id END AS root,
         epoch_ms(event_time) AS ms, epoch_us(event_time) AS us, id, is_retweet AS rt
  FROM posts
  WHERE is_retweet IS NOT NULL
    AND (NOT is_retweet OR (retweeted IS NOT NULL AND retweeted.id IS NOT NULL))
), f AS (
  SELECT a.screen_name AS screen_name, a.verified AS verified, a.followers_count AS followers_count, a.profile_image_url AS profile_image_url, root, ms, us, id, rt
  FROM base WHERE a IS NOT NULL AND a.screen_name IS NOT NULL AND a.verified AND a.followers_count IS NOT NULL
), w AS (
  SELECT 0 AS window_end, f.* FROM f
), fo AS (
  SELECT *, min(CASE WHEN NOT rt THEN us END) OVER g AS fo_us
  FROM w WINDOW g AS (PARTITION BY window_end, screen_name, verified, followers_count, profile_image_url, root)
), fo2 AS (
  SELECT *, min(CASE WHEN NOT rt AND us = fo_us THEN id END) OVER g AS fo_id
  FROM fo WINDOW g AS (PARTITION BY window_end, screen_name, verified, followers_count, profile_image_url, root)
), per_root AS (
  SELECT window_end, screen_name, verified, followers_count, profile_image_url, root,
         count(*) FILTER (WHERE NOT rt) AS o,
         count(*) FILTER (WHERE rt) AS r,
         count(*) FILTER (WHERE rt AND (fo_us IS NULL OR us < fo_us OR (us = fo_us AND id < fo_id))) AS e
  FROM fo2 GROUP BY window_end, screen_name, verified, followers_count, profile_image_url, root
), tallied AS (
  SELECT window_end, screen_name, verified, followers_count, profile_image_url,
         CAST(sum(o + e) AS BIGINT) AS nb_tweets,
         CAST(sum(CASE WHEN o > 0 THEN r ELSE 0 END) AS BIGINT) AS nb_rt
  FROM per_root GROUP BY window_end, screen_name, verified, followers_count, profile_image_url
), scored AS (
  SELECT window_end, screen_name, profile_image_url, followers_count AS nb_followers, nb_tweets, nb_rt,
         CASE WHEN nb_tweets * followers_count = 0 THEN 0.0
              ELSE nb_rt * 1e6 / (CAST(nb_tweets AS DOUBLE) * followers_count) END AS indice_influence,
         CASE WHEN nb_tweets = 0 THEN 0.0 ELSE nb_rt / CAST(nb_tweets AS DOUBLE) END AS rt_moyen
  FROM tallied
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY indice_influence DESC, screen_name, nb_followers, nb_tweets, nb_rt) AS rank FROM scored
)
SELECT CAST(rank AS INTEGER) AS rank, screen_name, nb_followers, nb_tweets, nb_rt, indice_influence, rt_moyen
FROM ranked WHERE rank <= 30
