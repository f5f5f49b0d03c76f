"""Live counts per name whose state holds every pane once.

A ten-minute window that starts every ten seconds shares its rows with 59 others.  So rows are counted
per name and pane, not per name and window.  Panes lie in buckets, dealt by name and pane, so that
a very frequent name spreads over all buckets.  When windows close, a bucket emits each of their panes once,
with the windows that it counts in.  A late row joins its pane and counts in every window still open.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from postpulse.functions import time as tm
from postpulse.streaming.open_panes import pane_keeper

COUNTS = "pane array<long>, name array<string>, count array<long>"
CLOSED = "first_end long, last_end long, name string, count long"


def name_counter(size_ms: int, hop_ms: int) -> StatefulProcessor:
    """A processor that emits the counts of each pane in the windows that close."""
    columns = ["pane", "name", "count"]

    class NameCounter(pane_keeper(size_ms, hop_ms)):
        def init(self, handle: StatefulProcessorHandle) -> None:
            super().init(handle)
            self.counts = handle.getListState("counts", COUNTS)

        def handleInputRows(self, key, rows, timerValues):
            first = None
            for batch in rows:
                counts = batch.groupby(["pane", "name"], as_index=False).size()
                self.counts.appendValue(tuple(counts[c].tolist() for c in ("pane", "name", "size")))
                earliest = int(counts["pane"].min())
                first = earliest if first is None else min(first, earliest)
            self.wake(first, timerValues.getCurrentWatermarkInMs())
            yield pd.DataFrame()

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
            watermark, due = self.woken(timerValues)
            stored = pd.concat([pd.DataFrame(dict(zip(columns, part))) for part in self.counts.get()])
            counts = stored.groupby(["pane", "name"], as_index=False)["count"].sum()
            needed = counts[self.needed(counts["pane"], watermark)]
            if len(needed):
                if 2 * len(needed) < len(stored):  # rewritten rarely, so each count is written about twice
                    self.counts.put([tuple(needed[c].tolist() for c in columns)])
                self.wake(int(needed["pane"].min()), watermark)
            else:
                self.counts.clear()
            yield self.closed(counts, due, watermark)[["first_end", "last_end", "name", "count"]]

    return NameCounter()


def closed_counts(rows: DataFrame, name: str, size, hop, buckets: int = 64) -> DataFrame:
    """(first_end, last_end, name, count): what each pane adds to the windows that close.

    ``rows`` is a watermarked stream of (event_time, name).  ``buckets`` spreads the state; it must stay the
    same for a checkpoint, so choose some times the cores that the feed will ever have.
    """
    size_ms, hop_ms = tm.to_ms(size), tm.to_ms(hop)
    pane = tm.floor_to(tm.epoch_ms("event_time"), tm.pane_size(size_ms, hop_ms))
    dealt = rows.select(pane.alias("pane"), F.col(name).alias("name")).withColumn("bucket", F.pmod(F.xxhash64("name", "pane"), F.lit(buckets)))
    return dealt.groupBy("bucket").transformWithStateInPandas(
        statefulProcessor=name_counter(size_ms, hop_ms), outputStructType=CLOSED, outputMode="Append", timeMode="EventTime",
    ).withColumnRenamed("name", name)
