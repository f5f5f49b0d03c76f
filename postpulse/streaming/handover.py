"""Starting live feeds from stored history.

Up to the moment of the handover posts come from a table, afterwards from a stream.  Windows that are open at
that moment need posts of both: each feed gets the history's last posts as a second stream, as far back as its
windows reach.  They are copied once, beside the feed's checkpoint, so a restarted feed finds them again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse import session as ps
from postpulse.functions import time as tm
from postpulse.sources import files, stream


@dataclass(frozen=True)
class Handover:
    """``history`` holds the posts before ``at_ms`` (epoch ms); the stream brings all others."""

    history: DataFrame
    at_ms: int

    def carried_into(self, posts: DataFrame, reach_ms: int, checkpoint: str) -> DataFrame:
        """The stream ``posts`` with the history's posts of the last ``reach_ms``."""
        if not reach_ms:
            return posts
        spark, path = posts.sparkSession, f"{checkpoint}-history"
        if not files.exists(spark, path):
            draft = ps.scratch_path(spark, "history-draft")
            self.history.where(tm.epoch_ms("event_time") >= self.at_ms - reach_ms).write.parquet(draft)
            files.make_folder(spark, path.rpartition("/")[0])
            files.publish(spark, draft, path)
        return posts.unionByName(stream.read_posts_stream(spark, path, file_glob="*.parquet"))

    def published(self, windows: DataFrame) -> DataFrame:
        """The windows that end after the handover; the others were published before."""
        return windows.where(F.col("window_end") > self.at_ms)
