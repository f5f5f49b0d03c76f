"""What running feeds have counted so far in windows that they have not published yet.

The counts come from the feeds' own checkpointed state, which is only read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import session as ps
from postpulse.functions import time as tm
from postpulse.operators import windows
from postpulse.plans import feeds as bf
from postpulse.sources import stream
from postpulse.streaming import messages as M
from postpulse.streaming import runner

COUNTING_FEEDS = {
    M.HASHTAG_COUNT: (bf.HASHTAG_WINDOW, bf.HASHTAG_HOP), M.USER_COUNT: (bf.USER_WINDOW, bf.USER_HOP), M.LANGUAGE_COUNT: (bf.LANG_WINDOW, bf.LANG_HOP),
}


def read_open_windows(spark: SparkSession, checkpoint_root: str, labels: list[str] | None = None) -> DataFrame:
    """(feed, window_end, name, count) of the hashtag, user and language feeds started with this checkpoint folder."""
    def counts(label: str) -> DataFrame:
        size_ms, hop_ms = map(tm.to_ms, COUNTING_FEEDS[label])
        counted, due = (spark.read.format("statestore").option("stateVarName", v).load(f"{checkpoint_root}/{label}") for v in ("counts", "due"))
        held = counted.select("key", F.inline(F.arrays_zip("list_element.pane", "list_element.name", "list_element.count")))
        # A bucket has published the windows before the one that it waits for.
        first = F.greatest(tm.first_window_end(F.col("pane"), size_ms, hop_ms), F.col("value.at"))
        panes = held.join(due.select("key", "value"), "key").select(
            first.alias("first_end"), tm.last_window_end(F.col("pane"), size_ms, hop_ms).alias("last_end"), "name", "count")
        found = windows.each_window(windows.count_stretches(panes, ["name"], "count", hop_ms), hop_ms)
        return found.select(F.lit(label).alias("feed"), "window_end", "name", "count")

    return reduce(DataFrame.unionByName, map(counts, labels or COUNTING_FEEDS))


def open_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Let the three feeds read the folder's posts, then show what they hold."""
    base = ps.scratch_path(spark, "open-windows")
    posts = stream.read_posts_stream(spark, folder)
    feeds = runner.start_dashboard(posts, f"{base}/messages", f"{base}/checkpoints", list(COUNTING_FEEDS), trigger={"processingTime": "0 seconds"})
    for feed in feeds.values():
        feed.processAllAvailable()
        feed.stop()
    return read_open_windows(spark, f"{base}/checkpoints")
