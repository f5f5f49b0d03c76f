"""Live tweet and retweet counts whose state holds every post once.

Sliding windows overlap: a one-hour window that starts every 30 seconds shares its posts with 119
others.  Here a post is stored once, not once per window.  Posts lie in buckets, dealt by root and
pane, so that a viral post's retweets spread over all buckets.  A timer wakes a bucket when a window
ends.  The bucket then counts the posts of closed windows pane by pane, each pane once for all of them,
and forgets posts that no open window needs.  A late post joins the others and counts in every window still open.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from postpulse.functions import time as tm
from postpulse.operators import tally
from postpulse.streaming.open_panes import pane_keeper

POST = "author string, root long, us long, id long, is_rt boolean"
PANES = "first_end long, last_end long, author string, root long, pane long, o long, r long, early long"


def pane_counter(size_ms: int, hop_ms: int) -> StatefulProcessor:
    """A processor that emits the counts per author and root of each pane in the windows that close."""
    pane_ms = tm.pane_size(size_ms, hop_ms)

    class PaneCounter(pane_keeper(size_ms, hop_ms)):
        def init(self, handle: StatefulProcessorHandle) -> None:
            super().init(handle)
            self.posts = handle.getListState("posts", POST)

        def handleInputRows(self, key, rows, timerValues):
            first = None
            for batch in rows:
                batch = batch[["author", "root", "us", "id", "is_rt"]]
                self.posts.appendList(list(batch.itertuples(index=False, name=None)))
                earliest = int(batch["us"].min()) // 1000 // pane_ms * pane_ms
                first = earliest if first is None else min(first, earliest)
            self.wake(first, timerValues.getCurrentWatermarkInMs())
            yield pd.DataFrame()

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
            watermark, due = self.woken(timerValues)
            posts = pd.DataFrame(list(self.posts.get()), columns=["author", "root", "us", "id", "is_rt"])
            posts["pane"] = posts["us"] // 1000 // pane_ms * pane_ms
            needed = self.needed(posts["pane"], watermark)
            if needed.any():
                if 2 * needed.sum() < len(posts):  # rewritten rarely, so each post is written about twice
                    kept = posts.loc[needed, ["author", "root", "us", "id", "is_rt"]]
                    self.posts.put(list(kept.itertuples(index=False, name=None)))
                self.wake(int(posts.loc[needed, "pane"].min()), watermark)
            else:
                self.posts.clear()

            pane = ["author", "root", "pane"]
            posts = posts.sort_values(["us", "id", "is_rt"])  # an original stands before retweets of its instant and id
            posts["o"] = (~posts["is_rt"]).astype("int64")
            posts["r"] = 1 - posts["o"]
            posts["early"] = posts["r"].where(posts.groupby(pane)["o"].cumsum() == 0, 0)
            counts = posts.groupby(pane, as_index=False)[["o", "r", "early"]].sum()
            yield self.closed(counts, due, watermark)[["first_end", "last_end", *pane, "o", "r", "early"]]

    return PaneCounter()


def closed_panes(posts: DataFrame, size="1 hour", hop="30 seconds", verified_only: bool = False, buckets: int = 64) -> DataFrame:
    """The pane counts of the windows that close, ready for ``tally.tally_of_panes``.

    ``posts`` is a watermarked stream.  ``buckets`` spreads the state; it must stay the same for a
    checkpoint, so choose some times the cores that the feed will ever have.
    """
    size_ms, hop_ms = tm.to_ms(size), tm.to_ms(hop)
    rows = tally.credited_rows(posts, "profile", verified_only)
    author = F.to_json(F.struct(*tally.PROFILE_FIELDS))
    rows = rows.select(author.alias("author"), "root", tm.epoch_us("event_time").alias("us"), "id", "is_rt")
    pane = tm.floor_to(F.floor(F.col("us") / 1000).cast("long"), tm.pane_size(size_ms, hop_ms))
    return rows.withColumn("bucket", F.pmod(F.xxhash64("root", pane), F.lit(buckets))).groupBy("bucket").transformWithStateInPandas(
        statefulProcessor=pane_counter(size_ms, hop_ms), outputStructType=PANES, outputMode="Append", timeMode="EventTime",
    )
