"""Corrections to hashtag charts that were published before late posts came in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import session as ps
from postpulse.operators import ranking
from postpulse.plans import feeds
from postpulse.sources import stream, tables
from postpulse.streaming import late_rows


def hashtag_corrections_rows(posts: DataFrame, late: DataFrame, n=feeds.HASHTAG_TOP) -> DataFrame:
    """Chart entries whose rank or count changes once the rows in ``late`` count too.

    ``late`` has one row per missed window, with window_end and hashtags.  Only windows that missed a
    hashtag are looked at.
    """
    tags = feeds.hashtag_rows(late.select(F.col("window_end").alias("event_time"), "hashtags"))
    missed = ps.stored(tags.groupBy(F.col("event_time").alias("window_end"), "hashtag").agg(F.count("*").alias("missed")), "missed-hashtags")
    counts = feeds.windowed_hashtag_counts_rows(posts).join(missed.select("window_end").distinct(), "window_end", "left_semi")
    both = counts.join(missed, ["window_end", "hashtag"], "left").select(
        "window_end", "hashtag", F.col("count").alias("corrected_count"),
        (F.col("count") - F.coalesce("missed", F.lit(0))).alias("published_count"),
    )

    def chart(kind: str, other: str) -> DataFrame:
        listed = ranking.top_n(both.where(F.col(f"{kind}_count") > 0), ["window_end"], [F.desc(f"{kind}_count"), F.asc("hashtag")], n)
        return listed.withColumnsRenamed({"rank": f"{kind}_rank"}).withColumn(f"{other}_rank", F.lit(None).cast("int"))

    charts = chart("published", "corrected").unionByName(chart("corrected", "published"))
    columns = ["published_rank", "published_count", "corrected_rank", "corrected_count"]
    entries = charts.groupBy("window_end", "hashtag").agg(*(F.max(c).alias(c) for c in columns))
    same = F.col("published_rank").eqNullSafe(F.col("corrected_rank")) & (F.col("published_count") == F.col("corrected_count"))
    return entries.where(~same)


def hashtag_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Collect the late rows of the folder's posts from the running stream, then correct the charts."""
    base = ps.scratch_path(spark, "late-rows")
    live = stream.read_posts_stream(spark, folder)
    late_rows.start_late_rows(live, f"{base}/rows", f"{base}/checkpoint", ["id", "hashtags"], {"availableNow": True}).awaitTermination()
    return hashtag_corrections_rows(tables.read_posts(spark, folder), spark.read.parquet(f"{base}/rows"))
