"""Rows that live feeds drop as too late, written to a table while the feeds run.

A partition's stream time is the largest event time among the rows before, by offset.  It is kept
in checkpointed state, so it is exact across micro-batches and restarts.  Offsets must not go back from
one micro-batch to the next, as with a topic; copies of a row come with it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from postpulse.functions import time as tm
from postpulse.plans.audit import missed_windows
from postpulse.streaming import gauge


def stream_clock() -> StatefulProcessor:
    """A processor that emits the rows behind their partition's stream time, with that time.

    The class is built inside this function so that it is shipped to the Python workers by value.
    """

    class StreamClock(StatefulProcessor):
        def init(self, handle: StatefulProcessorHandle) -> None:
            self.latest = handle.getValueState("latest", "us long")

        def handleInputRows(self, key, rows, timerValues):
            batch = pd.concat(list(rows), ignore_index=True)
            before = int(self.latest.get()[0]) if self.latest.exists() else -(2**63)
            reached = batch.groupby("kafka_offset")["us"].max().cummax().clip(lower=before)
            self.latest.update((int(reached.iloc[-1]),))
            batch["stream_time_us"] = batch["kafka_offset"].map(reached.shift(fill_value=before))
            yield batch[batch["us"] < batch["stream_time_us"]]

        def close(self) -> None:
            pass

    return StreamClock()


def rows_behind(posts: DataFrame, keep: list[str]) -> DataFrame:
    """The stream's rows that arrive behind their partition's stream time: ``keep``, event_time and stream_time_us."""
    fields = [posts.schema[c] for c in ("kafka_partition", "kafka_offset", *keep)]
    rows = posts.select(*(f.name for f in fields), tm.epoch_us("event_time").alias("us"))
    behind = rows.groupBy("kafka_partition").transformWithStateInPandas(
        statefulProcessor=stream_clock(), outputMode="Append", timeMode="None",
        outputStructType=T.StructType([*fields, T.StructField("us", T.LongType()), T.StructField("stream_time_us", T.LongType())]),
    )
    return behind.withColumn("event_time", F.timestamp_micros("us")).drop("us")


def start_late_rows(posts: DataFrame, output: str, checkpoint: str, keep: list[str], trigger: dict | None = None,
                    size="10 minutes", hop="10 seconds", grace="100 milliseconds") -> StreamingQuery:
    """Append each row that a feed of these windows drops to the table at ``output``, once per missed ``window_end``."""
    gauge.use_rocksdb(posts.sparkSession)
    missed = missed_windows(rows_behind(posts, keep), size, hop, grace)
    return (missed.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger or {"processingTime": "10 seconds"})
            .format("parquet").start(output))
