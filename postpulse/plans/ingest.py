"""Landing the raw ingestion topic as a posts table, with a quarantine.

``run_ingest`` starts two continuous queries over the same raw stream: decoded
records append to the posts folder, undecodable ones to the quarantine folder.
Each has its own checkpoint, so a stopped or failed job resumes where it left off
and the file sinks commit every micro-batch exactly once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postpulse import schema as S
from postpulse import session as ps
from postpulse.sources import avro, posts_json, stream, tables, wire


@dataclass
class IngestJob:
    posts: StreamingQuery
    quarantine: StreamingQuery

    def await_termination(self, timeout: float | None = None) -> None:
        for q in (self.posts, self.quarantine):
            q.awaitTermination(timeout) if timeout else q.awaitTermination()

    def stop(self) -> None:
        for q in (self.posts, self.quarantine):
            q.stop()


def run_ingest(
    raw: DataFrame,
    posts_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
    decode: Callable[[DataFrame], DataFrame] = wire.decode_records,
) -> IngestJob:
    """Start the ingest of a raw record stream (status_wire shape); ``decode`` reads JSON values by default."""
    decoded = decode(raw)

    def start(df: DataFrame, path: str, name: str) -> StreamingQuery:
        w = df.writeStream.format("parquet").outputMode("append").option(
            "checkpointLocation", f"{checkpoint_path}/{name}"
        )
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "10 seconds")
        return w.start(path)

    return IngestJob(
        posts=start(wire.accepted(decoded), posts_path, "posts"),
        quarantine=start(wire.rejected(decoded), quarantine_path, "quarantine"),
    )


def read_landed_posts(spark: SparkSession, posts_path: str) -> DataFrame:
    return spark.read.schema(S.POSTS).parquet(posts_path)


def ingest_status_wire(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the folder's raw topic capture through the streaming ingest; return the landed posts."""
    return _landed(spark, stream.read_status_wire_stream(spark, folder), wire.decode_records)


def ingest_status_avro(spark: SparkSession, folder: str) -> DataFrame:
    """Land the Avro topic of the folder as posts, each record read with its writer's schema; return the landed posts."""
    schemas = tables.read_table(spark, folder, "status_schemas")
    raw = stream.read_table_stream(spark, folder, "status_avro")
    return _landed(spark, raw, lambda records: avro.decode_records(records, schemas))


def _landed(spark: SparkSession, raw: DataFrame, decode: Callable[[DataFrame], DataFrame]) -> DataFrame:
    base = ps.scratch_path(spark, "ingest")
    job = run_ingest(raw, f"{base}/posts", f"{base}/quarantine", f"{base}/_checkpoints", decode=decode)
    job.await_termination()
    return read_landed_posts(spark, f"{base}/posts")


def wire_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the undecodable records of the raw capture to a quarantine folder and return them."""
    path = ps.scratch_path(spark, "wire-quarantine")
    wire.quarantined_records(tables.read_status_wire(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def posts_json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Export posts as JSON lines to a fresh folder and reload them with the declared schema."""
    path = ps.scratch_path(spark, "posts-json")
    posts_json.export_posts_json(tables.read_posts(spark, folder), path)
    return posts_json.load_posts_json(spark, path)
