"""The eight dashboard feeds as typed batch queries, and the full windowed counts
behind them.

Each ``*_rows`` function takes a posts DataFrame and returns the feed's typed rows;
the ``(spark, folder)`` wrappers read the posts table from a folder.  The same
building blocks serve the streaming feeds in ``postpulse.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import text as tx
from postpulse.functions import time as tm
from postpulse.operators import leaders, ranking, running, sketches, windows
from postpulse.sources import tables

# Window, hop and top-N settings of the dashboard feeds.
RATE_WINDOW = "5 seconds"
GAUGE_WINDOW, GAUGE_HOP = "1 second", "500 milliseconds"
HASHTAG_WINDOW, HASHTAG_HOP, HASHTAG_TOP = "10 minutes", "10 seconds", 20
USER_WINDOW, USER_HOP, USER_TOP = "10 minutes", "10 seconds", 20
LANG_WINDOW, LANG_HOP, LANG_TOP = "1 hour", "1 minute", 10
UNDETERMINED_LANG = "und"


# ----------------------------------------------------------------------------- entities


def hashtag_rows(posts: DataFrame) -> DataFrame:
    """(event_time, hashtag): one row per non-null hashtag element, lower-cased."""
    return (
        posts.select("event_time", tx.hashtag_occurrences("hashtags").alias("hashtag"))
        .where(F.col("hashtag").isNotNull())
        .select("event_time", F.lower("hashtag").alias("hashtag"))
    )


def user_rows(posts: DataFrame) -> DataFrame:
    """(event_time, user_name): the poster's screen name, case-sensitive; nulls skipped."""
    return posts.select("event_time", F.col("user.screen_name").alias("user_name")).where(
        F.col("user_name").isNotNull()
    )


def language_rows(posts: DataFrame) -> DataFrame:
    """(event_time, lang): lang exactly as stored, without 'und' and nulls."""
    return posts.select("event_time", "lang").where(
        F.col("lang").isNotNull() & (F.col("lang") != UNDETERMINED_LANG)
    )


# ----------------------------------------------------------------------------- counts


def windowed_post_counts_rows(posts: DataFrame, size="1 minute", hop="1 minute") -> DataFrame:
    size_ms, hop_ms = tm.to_ms(size), tm.to_ms(hop)
    if size_ms % hop_ms:
        raise ValueError("the hop must divide the window size")
    counts = windows.windowed_counts(posts.select("event_time"), [], size_ms, hop_ms)
    return counts.select(
        (F.col("window_end") - F.lit(size_ms)).alias("window_start"), "window_end", "count"
    )


def windowed_hashtag_counts_rows(posts: DataFrame, size=HASHTAG_WINDOW, hop=HASHTAG_HOP) -> DataFrame:
    return windows.windowed_counts(hashtag_rows(posts), ["hashtag"], size, hop).select(
        "window_end", "hashtag", "count"
    )


def windowed_user_counts_rows(posts: DataFrame, size=USER_WINDOW, hop=USER_HOP) -> DataFrame:
    return windows.windowed_counts(user_rows(posts), ["user_name"], size, hop).select(
        "window_end", "user_name", "count"
    )


def windowed_language_counts_rows(posts: DataFrame, size=LANG_WINDOW, hop=LANG_HOP) -> DataFrame:
    return windows.windowed_counts(language_rows(posts), ["lang"], size, hop).select(
        "window_end", "lang", "count"
    )


# ----------------------------------------------------------------------------- feeds


def post_rate_rows(posts: DataFrame, size=RATE_WINDOW) -> DataFrame:
    """Posts per second over tumbling windows: count div window seconds."""
    size_ms = tm.to_ms(size)
    seconds = max(size_ms // 1000, 1)
    counts = windows.windowed_counts(posts.select("event_time"), [], size_ms, size_ms)
    return counts.select(
        "window_end", "count", F.floor(F.col("count") / F.lit(seconds)).cast("long").alias("ratio")
    )


def rate_gauge_rows(posts: DataFrame, size=GAUGE_WINDOW, hop=GAUGE_HOP) -> DataFrame:
    """Rows per sliding window with the running peak over windows ending no later."""
    counts = windows.windowed_counts(posts.select("event_time"), [], size, hop).select(
        "window_end", F.col("count").alias("ratio")
    )
    peaked = running.running_max(counts, "window_end", "ratio", "max", block=3_600_000)
    return peaked.select("window_end", "ratio", "max")


def top_of_counts(counts: DataFrame, entity: str, n: int) -> DataFrame:
    """Each window's ``n`` highest counts, ties by the entity's name."""
    ranked = ranking.top_n(counts, ["window_end"], [F.col("count").desc(), F.col(entity).asc()], n)
    return ranked.select("window_end", F.col("rank").cast("int").alias("rank"), entity, "count")


def top_of_panes(panes: DataFrame, entity: str, size, hop, n: int) -> DataFrame:
    """``top_of_counts`` of closed windows, from the pane counts that a stream emits for them."""
    found = windows.count_stretches(panes, [entity], "count", tm.to_ms(hop))
    place = F.struct((-F.col("count")).alias("count"), entity)
    ranked = ranking.top_n_of_stretches(found, [F.col("count").desc(), F.col(entity).asc()], place, n, tm.to_ms(size), tm.to_ms(hop))
    return ranked.select("window_end", F.col("rank").cast("int").alias("rank"), entity, "count")


def top_hashtags_rows(posts: DataFrame, size=HASHTAG_WINDOW, hop=HASHTAG_HOP, n=HASHTAG_TOP) -> DataFrame:
    return top_of_counts(leaders.leading_counts(hashtag_rows(posts), "hashtag", size, hop, n), "hashtag", n)


def top_users_rows(posts: DataFrame, size=USER_WINDOW, hop=USER_HOP, n=USER_TOP) -> DataFrame:
    return top_of_counts(leaders.leading_counts(user_rows(posts), "user_name", size, hop, n), "user_name", n)


def top_languages_rows(posts: DataFrame, size=LANG_WINDOW, hop=LANG_HOP, n=LANG_TOP) -> DataFrame:
    return top_of_counts(windowed_language_counts_rows(posts, size, hop), "lang", n)


def geo_markers(posts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One map marker per geotagged row (repeats kept); coordinates as Java prints doubles."""
    return posts.where(F.col("geo").isNotNull()).select(
        *(keep or []),
        "id",
        tx.java_double_text(F.col("geo.lat")).alias("lat"),
        tx.java_double_text(F.col("geo.lng")).alias("lng"),
        "text",
        F.col("user.screen_name").alias("screen_name"),
        F.col("user.profile_image_url").alias("photo"),
    )


def geo_posts_rows(posts: DataFrame) -> DataFrame:
    return geo_markers(posts)


# ----------------------------------------------------------------------------- (spark, folder)


def post_rate(spark: SparkSession, folder: str) -> DataFrame:
    return post_rate_rows(tables.read_posts(spark, folder))


def rate_gauge(spark: SparkSession, folder: str) -> DataFrame:
    return rate_gauge_rows(tables.read_posts(spark, folder))


def top_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return top_hashtags_rows(tables.read_posts(spark, folder))


def top_users(spark: SparkSession, folder: str) -> DataFrame:
    return top_users_rows(tables.read_posts(spark, folder))


def top_languages(spark: SparkSession, folder: str) -> DataFrame:
    return top_languages_rows(tables.read_posts(spark, folder))


def geo_posts(spark: SparkSession, folder: str) -> DataFrame:
    return geo_posts_rows(tables.read_posts(spark, folder))


def windowed_post_counts(spark: SparkSession, folder: str) -> DataFrame:
    return windowed_post_counts_rows(tables.read_posts(spark, folder))


def windowed_hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return windowed_hashtag_counts_rows(tables.read_posts(spark, folder))


def windowed_user_counts(spark: SparkSession, folder: str) -> DataFrame:
    return windowed_user_counts_rows(tables.read_posts(spark, folder))


def windowed_language_counts(spark: SparkSession, folder: str) -> DataFrame:
    return windowed_language_counts_rows(tables.read_posts(spark, folder))


# ----------------------------------------------------------------------------- estimated top-N


def top_hashtags_approx_rows(posts: DataFrame, size=HASHTAG_WINDOW, hop=HASHTAG_HOP, n=HASHTAG_TOP,
                             max_tracked: int = sketches.DEFAULT_MAX_TRACKED) -> DataFrame:
    return sketches.approx_top_n(hashtag_rows(posts), "hashtag", size, hop, n, max_tracked)


def top_users_approx_rows(posts: DataFrame, size=USER_WINDOW, hop=USER_HOP, n=USER_TOP,
                          max_tracked: int = sketches.DEFAULT_MAX_TRACKED) -> DataFrame:
    return sketches.approx_top_n(user_rows(posts), "user_name", size, hop, n, max_tracked)


def top_hashtags_approx(spark: SparkSession, folder: str) -> DataFrame:
    return top_hashtags_approx_rows(tables.read_posts(spark, folder))


def top_users_approx(spark: SparkSession, folder: str) -> DataFrame:
    return top_users_approx_rows(tables.read_posts(spark, folder))


# ----------------------------------------------------------------------------- trends

TREND_WINDOW, TREND_TOP = "10 minutes", 10


def trending_hashtags_rows(posts: DataFrame, size=TREND_WINDOW, n=TREND_TOP) -> DataFrame:
    """Per tumbling window, the n hashtags whose count rose most over the previous window.

    Counts come from the tumbling windowed counts; the previous window's count is
    joined on (hashtag, window end - size), both sides already aggregated, so a hot
    hashtag is one row per window.  Only rises (delta > 0) are listed; a hashtag new in
    the window rises by its whole count.
    """
    size_ms = tm.to_ms(size)
    counts = windows.windowed_counts(hashtag_rows(posts), ["hashtag"], size_ms, size_ms)
    previous = counts.select(
        (F.col("window_end") + F.lit(size_ms)).alias("window_end"), "hashtag", F.col("count").alias("previous")
    )
    joined = counts.join(previous, ["window_end", "hashtag"], "left").withColumn(
        "previous", F.coalesce(F.col("previous"), F.lit(0)).cast("long")
    )
    rising = joined.withColumn("delta", F.col("count") - F.col("previous")).where(F.col("delta") > 0)
    ranked = ranking.top_n(rising, ["window_end"], [F.col("delta").desc(), F.col("hashtag").asc()], n)
    return ranked.select("window_end", F.col("rank").cast("int").alias("rank"), "hashtag", "count", "previous", "delta")


def trending_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return trending_hashtags_rows(tables.read_posts(spark, folder))
