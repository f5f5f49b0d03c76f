"""Whole-history summaries of the posts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions import text as tx
from postpulse.operators import ranking, windows
from postpulse.plans import feeds
from postpulse.sources import tables


def hashtag_totals_rows(posts: DataFrame) -> DataFrame:
    """Per lower-cased hashtag: occurrences, distinct posts, distinct posting accounts."""
    occ = (
        posts.select(tx.hashtag_occurrences("hashtags").alias("h"), "id", F.col("user.screen_name").alias("sn"))
        .where(F.col("h").isNotNull())
        .select(F.lower("h").alias("hashtag"), "id", "sn")
    )
    return occ.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct("id").alias("posts"),
        F.countDistinct("sn").alias("authors"),
    )


def user_activity_summary_rows(posts: DataFrame) -> DataFrame:
    """Per posting account (case-sensitive name): volume, mix, time range, reach, languages."""
    sn = F.col("user.screen_name")
    return (
        posts.where(sn.isNotNull())
        .groupBy(sn.alias("screen_name"))
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_if(F.col("is_retweet") == F.lit(False)).alias("originals"),
            F.count_if(F.col("is_retweet")).alias("retweets"),
            F.countDistinct("id").alias("distinct_posts"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.max("user.followers_count").alias("max_followers"),
            F.countDistinct("lang").alias("languages"),
        )
    )


def peak_rate_windows_rows(posts: DataFrame, n: int = 10) -> DataFrame:
    """The n busiest gauge windows (1 s every 500 ms), ties by earlier end."""
    counts = windows.windowed_counts(posts.select("event_time"), [], feeds.GAUGE_WINDOW, feeds.GAUGE_HOP)
    top = ranking.top_n_global(counts, [F.col("count").desc(), F.col("window_end").asc()], n)
    return top.select(F.col("rank").cast("int").alias("rank"), "window_end", "count")


def retweet_cascades_rows(posts: DataFrame) -> DataFrame:
    """Per retweeted root id: retweet rows, distinct retweeters, first/last retweet, original present.

    Retweet rows and original markers go through one aggregation by root, so the
    presence of the original needs no join.
    """
    rts = posts.where(F.col("is_retweet") & F.col("retweeted.id").isNotNull()).select(
        F.col("retweeted.id").alias("root_id"),
        F.col("user.screen_name").alias("sn"),
        "event_time",
        F.lit(False).alias("is_original"),
    )
    originals = posts.where(F.col("is_retweet") == F.lit(False)).select(
        F.col("id").alias("root_id"),
        F.lit(None).cast("string").alias("sn"),
        F.lit(None).cast("timestamp").alias("event_time"),
        F.lit(True).alias("is_original"),
    )
    return (
        rts.unionByName(originals)
        .groupBy("root_id")
        .agg(
            F.count_if(~F.col("is_original")).alias("retweets"),
            F.countDistinct("sn").alias("retweeters"),
            F.min("event_time").alias("first_retweet"),
            F.max("event_time").alias("last_retweet"),
            F.max("is_original").alias("original_present"),
        )
        .where(F.col("retweets") > 0)
    )


def duplicate_deliveries_rows(posts: DataFrame) -> DataFrame:
    """Ids delivered more than once; replays repeat a (partition, offset) already seen."""
    return (
        posts.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.countDistinct("kafka_partition", "kafka_offset").alias("distinct_offsets"),
            F.min("event_time").alias("first_event_time"),
        )
        .where(F.col("deliveries") > 1)
        .select(
            "id",
            "deliveries",
            "distinct_offsets",
            (F.col("deliveries") - F.col("distinct_offsets")).alias("replays"),
            "first_event_time",
        )
    )


def profile_changes_rows(posts: DataFrame) -> DataFrame:
    """Screen names seen with two or more distinct embedded profiles."""
    profiles = (
        posts.select(F.explode(F.array(F.col("user"), F.col("retweeted.user"))).alias("p"))
        .where(F.col("p").isNotNull() & F.col("p.screen_name").isNotNull())
        .select("p.screen_name", "p.verified", "p.followers_count", "p.profile_image_url")
        .distinct()
    )
    return (
        profiles.groupBy("screen_name")
        .agg(
            F.count(F.lit(1)).alias("profiles"),
            F.min("followers_count").alias("min_followers"),
            F.max("followers_count").alias("max_followers"),
            ((F.count_if(F.col("verified")) > 0) & (F.count_if(~F.col("verified")) > 0)).alias("verified_changes"),
        )
        .where(F.col("profiles") >= 2)
    )


def language_by_hour_rows(posts: DataFrame) -> DataFrame:
    """Rows per hour and exact lang (all codes), with the lang's share of the hour."""
    counts = windows.windowed_counts(
        posts.select("event_time", "lang").where(F.col("lang").isNotNull()), ["lang"], "1 hour", "1 hour"
    )
    total = F.sum("count").over(Window.partitionBy("window_end"))
    return counts.select("window_end", "lang", "count", (F.col("count") / total).alias("share"))


def hashtag_totals(spark: SparkSession, folder: str) -> DataFrame:
    return hashtag_totals_rows(tables.read_posts(spark, folder))


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return user_activity_summary_rows(tables.read_posts(spark, folder))


def peak_rate_windows(spark: SparkSession, folder: str) -> DataFrame:
    return peak_rate_windows_rows(tables.read_posts(spark, folder))


def retweet_cascades(spark: SparkSession, folder: str) -> DataFrame:
    return retweet_cascades_rows(tables.read_posts(spark, folder))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_deliveries_rows(tables.read_posts(spark, folder))


def profile_changes(spark: SparkSession, folder: str) -> DataFrame:
    return profile_changes_rows(tables.read_posts(spark, folder))


def language_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return language_by_hour_rows(tables.read_posts(spark, folder))
