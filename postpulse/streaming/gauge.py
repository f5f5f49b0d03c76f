"""Running peak of a stream of closed windows, kept in checkpointed state.

Closed windows arrive in micro-batches; within a batch they are sorted by end, the
running maximum continues from the value stored in state, and the new peak is
written back.  The state lives in the query's checkpoint, so the published peak
never falls after a restart.  All windows share one key: the stream carries one
row per closed window (two per second of event time for the gauge), not raw posts.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb(spark: SparkSession) -> None:
    """Keep the state of new queries in RocksDB: large window state stays off the JVM heap, and stateful
    processors require it.  Its files take disk only as they fill: each feed has a store per partition, and
    reserving space for all of them takes far more than small states need."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "") != ROCKSDB_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")


def running_peak_processor() -> StatefulProcessor:
    """A processor emitting (window_end, ratio, max), max = peak of ratio so far.

    The class is built inside this function so that it is shipped to the Python
    workers by value: they need pandas and PySpark, not this package.
    """

    class RunningPeak(StatefulProcessor):
        def init(self, handle: StatefulProcessorHandle) -> None:
            self.peak = handle.getValueState("peak", T.StructType([T.StructField("value", T.LongType())]))

        def handleInitialState(self, key, initialState, timerValues):
            self.peak.update((int(initialState["ratio"].iloc[0]),))

        def handleInputRows(self, key, rows, timerValues):
            batch = pd.concat(list(rows), ignore_index=True).sort_values("window_end", kind="stable")
            before = int(self.peak.get()[0]) if self.peak.exists() else 0
            peaks = batch["ratio"].astype("int64").cummax().clip(lower=before)
            self.peak.update((int(peaks.iloc[-1]),))
            yield pd.DataFrame(
                {"window_end": batch["window_end"].astype("int64"), "ratio": batch["ratio"].astype("int64"),
                 "max": peaks.astype("int64")}
            )

        def close(self) -> None:
            pass

    return RunningPeak()


def running_peak_stream(counts: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """(window_end, ratio) closed-window stream -> (window_end, ratio, max).

    ``before`` is a table of earlier windows (ratio), whose peak the stream starts from.
    """
    start = None
    if before is not None:
        peak = before.agg(F.max("ratio").alias("ratio")).where(F.col("ratio").isNotNull())
        start = peak.select(F.lit(0).alias("_k"), "ratio").groupBy("_k")
    keyed = counts.select(F.lit(0).alias("_k"), "window_end", "ratio")
    return keyed.groupBy("_k").transformWithStateInPandas(
        statefulProcessor=running_peak_processor(),
        outputStructType="window_end long, ratio long, max long",
        outputMode="Append",
        timeMode="None",
        initialState=start,
    )
