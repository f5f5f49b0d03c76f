"""Running feeds continuously.

Every feed runs as its own streaming query with its own checkpoint, so stopping,
failing or restarting one feed never changes another's output, and each resumes
from its checkpoint without loss or repeats.  Messages of all feeds go to one
dashboard destination: one Kafka topic, or one folder with a subfolder per feed
(a file sink owns its folder's commit log).  Typed result rows go to one table
folder per feed.  Feeds that rank entities write each micro-batch of closed windows under
its number, so that a repeated one replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse import schema as S
from postpulse.functions import time as tm
from postpulse.streaming import gauge
from postpulse.streaming import messages as M
from postpulse.streaming.feeds import BY_QUERY, FEEDS, Feed, RankedFeed
from postpulse.streaming.handover import Handover

BATCH = "micro_batch"  # partition column of the tables of ranked feeds


def _watermarked(posts: DataFrame, feed: Feed) -> DataFrame:
    return posts.withWatermark("event_time", tm.interval_text(feed.grace_ms))


def _writer(df: DataFrame, name: str, checkpoint: str, trigger: dict, sink: str, options: dict):
    w = df.writeStream.queryName(name).outputMode("append").option("checkpointLocation", checkpoint)
    for k, v in options.items():
        w = w.option(k, v)
    w = w.trigger(**trigger)
    return w.format(sink)


def _start(feed: Feed, posts: DataFrame, as_messages: bool, name: str, checkpoint: str, trigger: dict, sink: str,
           options: dict, handover: Handover | None = None, **labelling) -> StreamingQuery:
    live = _watermarked(handover.carried_into(posts, feed.reach_ms, checkpoint) if handover else posts, feed)
    if not isinstance(feed, RankedFeed):
        rows = (feed.messages if as_messages else feed.typed)(live, handover=handover, **labelling)
        return _writer(_for_sink(rows, sink), name, checkpoint, trigger, sink, options).start()

    def write(closed: DataFrame, batch: int) -> None:
        closed.persist()  # the ranking reads it twice
        try:
            ranked = feed.rank(closed)
            publish(handover.published(ranked) if handover else ranked, batch)
        finally:
            closed.unpersist()

    def publish(ranked: DataFrame, batch: int) -> None:
        rows = _for_sink(feed.publish(ranked) if as_messages else ranked, sink)
        if sink == "kafka":
            rows.write.format(sink).options(**options).save()
        else:  # a repeated micro-batch replaces what it wrote before
            (rows.withColumn(BATCH, F.lit(batch)).write.format(sink).partitionBy(BATCH).mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").options(**options).save())

    counted = feed.closed(live).writeStream.queryName(name).outputMode("append")
    return counted.option("checkpointLocation", checkpoint).trigger(**trigger).foreachBatch(write).start()


def _for_sink(rows: DataFrame, sink: str) -> DataFrame:
    return rows.select("key", "value") if sink == "kafka" else rows


def start_dashboard(
    posts: DataFrame,
    output: str,
    checkpoint_root: str,
    labels: list[str] | None = None,
    replies: DataFrame | None = None,
    trigger: dict | None = None,
    sink: str = "parquet",
    sink_options: dict | None = None,
    scorer=None,
    handover: Handover | None = None,
) -> dict[str, StreamingQuery]:
    """Start the chosen feeds (all by default) writing (label, key, value) messages.

    ``output`` is a folder for file sinks (one subfolder per feed) or ignored for
    ``sink='kafka'``, where ``sink_options`` carries the broker and topic.  The
    sentiment feed labels posts with ``scorer`` when given, else with ``replies``.  With a
    ``handover``, at a full hour, the feeds go on from stored history: windows open at that moment count
    its posts too.
    """
    gauge.use_rocksdb(posts.sparkSession)
    trigger = trigger or {"processingTime": "1 second"}
    started = {}
    for label in labels or list(FEEDS):
        feed = FEEDS[label]
        opts = dict(sink_options or {})
        if sink != "kafka":
            opts["path"] = f"{output}/{label}"
        started[label] = _start(feed, posts, True, f"dashboard-{label}", f"{checkpoint_root}/{label}", trigger, sink, opts,
                                handover, replies=replies, scorer=scorer)
    return started


def start_typed_tables(
    posts: DataFrame,
    output: str,
    checkpoint_root: str,
    queries: list[str] | None = None,
    replies: DataFrame | None = None,
    trigger: dict | None = None,
    sink: str = "parquet",
    scorer=None,
) -> dict[str, StreamingQuery]:
    """Start the chosen feeds (all by default) appending typed rows to ``output/<query>``."""
    gauge.use_rocksdb(posts.sparkSession)
    trigger = trigger or {"processingTime": "1 second"}
    started = {}
    for query in queries or list(BY_QUERY):
        feed = BY_QUERY[query]
        started[query] = _start(feed, posts, False, f"table-{query}", f"{checkpoint_root}/{query}", trigger, sink,
                                {"path": f"{output}/{query}"}, replies=replies, scorer=scorer)
    return started


def start_custom_feed(
    posts: DataFrame,
    transform,
    label: str,
    output: str,
    checkpoint: str,
    grace: str = "0 milliseconds",
    key=None,
    trigger: dict | None = None,
    sink: str = "parquet",
    sink_options: dict | None = None,
) -> StreamingQuery:
    """Publish ``transform(watermarked posts)`` as a new feed: each result row becomes
    a message ``{"label": label, "data": {column: value, ...}}``; ``key`` is an
    optional column expression for the message key."""
    rows = transform(posts.withWatermark("event_time", tm.interval_text(tm.to_ms(grace))))
    data = F.struct(*[F.col(c) for c in rows.columns])
    msgs = rows.select(
        F.lit(label).alias("label"),
        (key if key is not None else F.lit(None).cast("binary")).alias("key"),
        M.envelope(label, data).alias("value"),
    )
    opts = dict(sink_options or {})
    if sink != "kafka":
        opts["path"] = output
    return _writer(_for_sink(msgs, sink), f"dashboard-{label}", checkpoint, trigger or {"processingTime": "1 second"}, sink, opts).start()


def await_all(queries: dict[str, StreamingQuery] | list[StreamingQuery]) -> None:
    for q in (queries.values() if isinstance(queries, dict) else queries):
        q.awaitTermination()


def read_dashboard(spark: SparkSession, output: str, labels: list[str] | None = None) -> DataFrame:
    """All messages written to a dashboard folder (the union of its feed subfolders)."""
    frames = [
        spark.read.schema("label string, key binary, value string").parquet(f"{output}/{label}").select(M.MESSAGE_COLUMNS)
        for label in labels or list(FEEDS)
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_typed(spark: SparkSession, output: str, query: str) -> DataFrame:
    """The typed rows that a feed wrote below ``output``."""
    feed, path = BY_QUERY[query], f"{output}/{query}"
    if not isinstance(feed, RankedFeed):
        return spark.read.parquet(path)
    rows = feed.typed(spark.createDataFrame([], S.POSTS))  # names the columns even if no window closed
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


def batch_dashboard(posts: DataFrame, labels: list[str] | None = None, replies: DataFrame | None = None,
                    scorer=None) -> DataFrame:
    """Messages of the chosen feeds over a batch of history; every window counts as closed."""
    frames = [FEEDS[label].messages(posts, replies=replies, scorer=scorer) for label in labels or list(FEEDS)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
