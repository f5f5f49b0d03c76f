-- Rows holding nulls that a feed cannot read, with every reason, sorted.
WITH r AS (
  SELECT kafka_partition, kafka_offset, id, list_sort(list_filter([
    CASE WHEN text IS NULL THEN 'null_text' END,
    CASE WHEN lang IS NULL THEN 'null_lang' END,
    CASE WHEN is_retweet IS NULL THEN 'null_is_retweet' END,
    CASE WHEN hashtags IS NULL THEN 'null_hashtags' END,
    CASE WHEN list_count(hashtags) < len(hashtags) THEN 'null_hashtag_element' END,
    CASE WHEN "user" IS NULL OR (coalesce(is_retweet, false) AND retweeted."user" IS NULL) THEN 'null_user' END,
    CASE WHEN "user".screen_name IS NULL OR (coalesce(is_retweet, false) AND retweeted."user".screen_name IS NULL) THEN 'null_screen_name' END,
    CASE WHEN "user".verified IS NULL OR (coalesce(is_retweet, false) AND retweeted."user".verified IS NULL) THEN 'null_verified' END,
    CASE WHEN "user".followers_count IS NULL OR (coalesce(is_retweet, false) AND retweeted."user".followers_count IS NULL) THEN 'null_followers_count' END,
    CASE WHEN coalesce(is_retweet, false) AND (retweeted IS NULL OR retweeted.id IS NULL) THEN 'retweet_without_original' END,
    CASE WHEN geo IS NOT NULL AND (geo.lat IS NULL OR geo.lng IS NULL) THEN 'null_coordinate' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM posts
)
SELECT * FROM r WHERE len(reasons) > 0
