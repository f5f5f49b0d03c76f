-- Influence leaderboard with authors identified by screen name; followers from the
-- name's last row in the window by (event_time, id).
WITH base AS (
  SELECT CASE WHEN is_retweet THEN retweeted."user" ELSE "user" END AS a,
         CASE WHEN is_retweet THEN retweeted.id ELSE id END AS root,
         epoch_ms(event_time) AS ms, epoch_us(event_time) AS us, id, is_retweet AS rt
  FROM posts
  WHERE is_retweet IS NOT NULL
    AND (NOT is_retweet OR (retweeted IS NOT NULL AND retweeted.id IS NOT NULL))
), f AS (
  SELECT a.screen_name AS screen_name, a.followers_count AS followers_count, root, ms, us, id, rt
  FROM base WHERE a IS NOT NULL AND a.screen_name IS NOT NULL AND a.verified AND a.followers_count IS NOT NULL
), w AS (
  SELECT (ms // 30000 + i) * 30000 AS window_end, f.* FROM f, range(1, 121) AS r(i)
), fo AS (
  SELECT *, min(CASE WHEN NOT rt THEN us END) OVER g AS fo_us
  FROM w WINDOW g AS (PARTITION BY window_end, screen_name, root)
), fo2 AS (
  SELECT *, min(CASE WHEN NOT rt AND us = fo_us THEN id END) OVER g AS fo_id
  FROM fo WINDOW g AS (PARTITION BY window_end, screen_name, root)
), per_root AS (
  SELECT window_end, screen_name, root,
         count(*) FILTER (WHERE NOT rt) AS o,
         count(*) FILTER (WHERE rt) AS r,
         count(*) FILTER (WHERE rt AND (fo_us IS NULL OR us < fo_us OR (us = fo_us AND id < fo_id))) AS e
  FROM fo2 GROUP BY window_end, screen_name, root
), tallied AS (
  SELECT window_end, screen_name,
         CAST(sum(o + e) AS BIGINT) AS nb_tweets,
         CAST(sum(CASE WHEN o > 0 THEN r ELSE 0 END) AS BIGINT) AS nb_rt
  FROM per_root GROUP BY window_end, screen_name
), last_row AS (
  SELECT window_end, screen_name,
         max(us) AS last_us
  FROM w GROUP BY window_end, screen_name
), last_id AS (
  SELECT w.window_end, w.screen_name, max(w.id) AS last_id
  FROM w JOIN last_row l ON w.window_end = l.window_end AND w.screen_name = l.screen_name AND w.us = l.last_us
  GROUP BY w.window_end, w.screen_name
), followers AS (
  SELECT w.window_end, w.screen_name, max(w.followers_count) AS nb_followers
  FROM w JOIN last_row l ON w.window_end = l.window_end AND w.screen_name = l.screen_name AND w.us = l.last_us
         JOIN last_id i ON w.window_end = i.window_end AND w.screen_name = i.screen_name AND w.id = i.last_id
  GROUP BY w.window_end, w.screen_name
), scored AS (
  SELECT t.window_end, t.screen_name, f.nb_followers, t.nb_tweets, t.nb_rt,
         CASE WHEN nb_tweets * nb_followers = 0 THEN 0.0
              ELSE nb_rt * 1e6 / (CAST(nb_tweets AS DOUBLE) * nb_followers) END AS indice_influence,
         CASE WHEN nb_tweets = 0 THEN 0.0 ELSE nb_rt / CAST(nb_tweets AS DOUBLE) END AS rt_moyen
  FROM tallied t JOIN followers f ON t.window_end = f.window_end AND t.screen_name = f.screen_name
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY indice_influence DESC, screen_name, nb_followers, nb_tweets, nb_rt) AS rank FROM scored
)
SELECT window_end, CAST(rank AS INTEGER) AS rank, screen_name, nb_followers, nb_tweets, nb_rt,
       indice_influence, rt_moyen
FROM ranked WHERE rank <= 30
