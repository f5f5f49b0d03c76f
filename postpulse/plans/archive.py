"""A stored history of the posts stream that holds each post once.

Posts arrive repeatedly and late.  Of several deliveries of a post the earliest counts: the one with
the smallest event time, then partition, then offset.  The history only ever grows: a delivery that
beats a stored one is appended with a note of the row that it replaces, and readers leave replaced
rows out.  One write thus does both, so a stop at any point leaves a history that the repeated
micro-batch completes.  Which deliveries came together, and in which order, makes no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postpulse import schema as S
from postpulse import session as ps
from postpulse.operators import ranking
from postpulse.sources import files, stream

DELIVERY = ["event_time", "kafka_partition", "kafka_offset"]
HOUR = "event_hour"
HISTORY = T.StructType([*S.POSTS.fields, T.StructField(HOUR, T.TimestampType())])
_STORED = T.StructType([
    *S.POSTS.fields,
    T.StructField("replaces", T.StructType([S.POSTS[c] for c in DELIVERY])),
    HISTORY[HOUR],
])


def _rows(spark: SparkSession, path: str) -> DataFrame:
    if not files.exists(spark, path):
        return spark.createDataFrame([], _STORED)
    return spark.read.schema(_STORED).parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Each post of the history once, with ``event_hour``, the hour that its partition is named after."""
    rows = _rows(spark, path)
    replaced = rows.where(F.col("replaces").isNotNull()).select("id", "replaces.*")
    return rows.join(replaced, ["id", *DELIVERY], "left_anti").select(HISTORY.names)


def add_deliveries(posts: DataFrame, path: str) -> None:
    """Add posts to the history at ``path``, which is made if it is missing.

    Only posts that are new or beat their stored delivery are written.  Stored ids are looked up between
    the smallest and largest id that arrived; ids lie close together in each file, so files without
    any are skipped.
    """
    spark = posts.sparkSession
    arrived = ranking.top_n(posts, ["id"], [F.col(c) for c in DELIVERY], 1).select(S.POSTS.names).persist()
    lowest, highest = arrived.agg(F.min("id"), F.max("id")).first()
    if lowest is not None:
        known = _rows(spark, path).where(F.col("id").between(lowest, highest)).select("id", F.struct(DELIVERY).alias("known"))
        known = known.join(arrived.select("id"), "id", "left_semi").groupBy("id").agg(F.min("known").alias("replaces"))
        better = F.col("replaces").isNull() | (F.struct(DELIVERY) < F.col("replaces"))
        hour = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 3600) * 3600)
        new = arrived.join(known, "id", "left").where(better).withColumn(HOUR, hour).select(_STORED.names)
        (new.repartitionByRange(HOUR, "id").sortWithinPartitions(HOUR, "id")
         .write.mode("append").partitionBy(HOUR).parquet(path))
    arrived.unpersist()


def start_history(posts: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the history at ``path`` up to date with a stream of posts."""
    def add(batch: DataFrame, _: int) -> None:
        add_deliveries(batch, path)

    return posts.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger or {"processingTime": "1 minute"}).foreachBatch(add).start()


def posts_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's posts into a fresh history and return it."""
    base = ps.scratch_path(spark, "history")
    start_history(stream.read_posts_stream(spark, folder), f"{base}/posts", f"{base}/checkpoint", {"availableNow": True}).awaitTermination()
    return read_history(spark, f"{base}/posts")
