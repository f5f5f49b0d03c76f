"""From the raw ingestion topic to the dashboard in one start.

Records are decoded once and land as a posts table; the feeds stream from that table.  So a
record that cannot be decoded reaches the quarantine and no feed, and each part resumes from its
own checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from postpulse.plans.ingest import IngestJob, run_ingest
from postpulse.sources import files, stream
from postpulse.streaming import runner


@dataclass
class TopicJob:
    ingest: IngestJob
    feeds: dict[str, StreamingQuery]

    def await_termination(self) -> None:
        self.ingest.await_termination()
        runner.await_all(self.feeds)


def messages_folder(output: str) -> str:
    return f"{output}/messages"


def start_topic(raw: DataFrame, decode: Callable[[DataFrame], DataFrame], output: str, checkpoints: str,
                available_now: bool = False, seconds: float = 1.0, **dashboard) -> TopicJob:
    """Decode ``raw`` with ``decode`` and publish the feeds of the decoded posts.

    ``output`` receives the folders ``posts.parquet``, ``quarantine`` and ``messages``.  Further
    arguments are those of ``runner.start_dashboard``, such as the sentiment feed's scorer.  With
    ``available_now``, everything that has arrived is decoded, then published, then all parts stop.
    """
    spark = raw.sparkSession
    posts = f"{output}/posts.parquet"
    trigger = {"availableNow": True} if available_now else {"processingTime": f"{seconds} seconds"}
    files.make_folder(spark, posts)  # the feeds may look before the first records land
    ingest = run_ingest(raw, posts, f"{output}/quarantine", f"{checkpoints}/ingest", available_now,
                        trigger.get("processingTime"), decode)
    if available_now:
        ingest.await_termination()
    feeds = runner.start_dashboard(stream.read_posts_stream(spark, output), messages_folder(output),
                                   f"{checkpoints}/feeds", trigger=trigger, **dashboard)
    return TopicJob(ingest, feeds)
