"""Data-quality audits of the posts table: rows the feeds cannot read, record keys
that do not match their post, and rows the live feeds drop as too late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import session as ps
from postpulse.functions import keys, rows
from postpulse.functions import time as tm
from postpulse.operators import running
from postpulse.sources import tables

# Offsets per block of the per-partition running maximum (see operators.running).
OFFSET_BLOCK = 100_000


def quarantine_reasons() -> F.Column:
    """Sorted array of every reason a row holds nulls that a feed cannot read."""
    is_rt = F.col("is_retweet")
    rt_user = F.col("retweeted.user")

    def missing(field: str) -> F.Column:
        return F.col("user." + field).isNull() | (F.coalesce(is_rt, F.lit(False)) & rt_user[field].isNull())

    checks = [
        ("null_text", F.col("text").isNull()),
        ("null_lang", F.col("lang").isNull()),
        ("null_is_retweet", is_rt.isNull()),
        ("null_hashtags", F.col("hashtags").isNull()),
        ("null_hashtag_element", F.coalesce(F.exists("hashtags", lambda h: h.isNull()), F.lit(False))),
        ("null_user", F.col("user").isNull() | (F.coalesce(is_rt, F.lit(False)) & rt_user.isNull())),
        ("null_screen_name", missing("screen_name")),
        ("null_verified", missing("verified")),
        ("null_followers_count", missing("followers_count")),
        (
            "retweet_without_original",
            F.coalesce(is_rt, F.lit(False)) & (F.col("retweeted").isNull() | F.col("retweeted.id").isNull()),
        ),
        (
            "null_coordinate",
            F.col("geo").isNotNull() & (F.col("geo.lat").isNull() | F.col("geo.lng").isNull()),
        ),
    ]
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.array_sort(F.array_compact(flags))


def invalid_posts_quarantine_rows(posts: DataFrame) -> DataFrame:
    flagged = posts.select("kafka_partition", "kafka_offset", "id", quarantine_reasons().alias("reasons"))
    return flagged.where(F.size("reasons") > 0)


def record_key_audit_rows(posts: DataFrame) -> DataFrame:
    """Rows whose key does not decode to their own id, with the problem."""
    decoded = keys.with_decoded_record_key(posts.select("kafka_partition", "kafka_offset", "id", "key"))
    st = F.col("key_decoded.status")
    problem = (
        F.when(st == "ok", F.when(F.col("key_decoded.id") != F.col("id"), F.lit("mismatch")))
        .when(st == "null_id", F.lit("null_key_id"))
        .otherwise(st)
    )
    checked = rows.fence(
        decoded.select(
            "kafka_partition", "kafka_offset", "id", F.col("key_decoded.id").alias("key_id"), problem.alias("problem")
        )
    )
    return checked.where(F.col("problem").isNotNull())


def stream_time(posts: DataFrame) -> DataFrame:
    """Add ``stream_time_us``: the largest event time among earlier offsets of the row's partition."""
    rows = posts.withColumn("_us", tm.epoch_us("event_time"))
    return running.running_max(
        rows, "kafka_offset", "_us", "stream_time_us", block=OFFSET_BLOCK,
        partition_cols=["kafka_partition"], strict=True,
    )


def late_rows_dropped_rows(posts: DataFrame, size="10 minutes", hop="10 seconds", grace="100 milliseconds") -> DataFrame:
    """(row, window) pairs a live feed drops: window end <= partition stream time - grace."""
    rows = stream_time(posts.select("kafka_partition", "kafka_offset", "id", "event_time"))
    return missed_windows(rows.drop("_us"), size, hop, grace)


def missed_windows(rows: DataFrame, size, hop, grace) -> DataFrame:
    """One row per window that had closed when a row with its ``stream_time_us`` arrived; other columns stay."""
    size_us, hop_us, grace_us = (tm.to_ms(x) * 1000 for x in (size, hop, grace))
    if size_us % hop_us:
        raise ValueError("the hop must divide the window size")
    t = tm.epoch_us("event_time")
    first_end = tm.floor_to(t, hop_us) + F.lit(hop_us)
    last_end = tm.floor_to(t, hop_us) + F.lit(size_us)
    limit = tm.floor_to(F.col("stream_time_us") - F.lit(grace_us), hop_us)
    upper = F.least(last_end, limit)
    late = rows.where(F.col("stream_time_us").isNotNull() & (first_end <= upper))
    kept = [c for c in rows.columns if c != "stream_time_us"]
    return late.select(*kept, F.explode(F.sequence(first_end, upper, F.lit(hop_us))).alias("_end_us")).select(
        *kept, F.expr("_end_us div 1000").alias("window_end")
    )


def invalid_posts_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the posts that the feeds cannot read, with every reason, to a quarantine folder and return them."""
    path = ps.scratch_path(spark, "posts-quarantine")
    invalid_posts_quarantine_rows(tables.read_posts(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def record_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    return record_key_audit_rows(tables.read_posts(spark, folder))


def late_rows_dropped(spark: SparkSession, folder: str) -> DataFrame:
    return late_rows_dropped_rows(tables.read_posts(spark, folder))
