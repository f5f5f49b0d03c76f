"""Streaming readers with declared schemas.

Files: a folder that receives Parquet (or JSON) files, optionally narrowed with a
file-name glob, read with the table's declared schema (no inference).  Kafka: the
ingestion topic read with ``format('kafka')``; it needs the Kafka connector on the
classpath, and its raw records go through ``sources.wire`` like the file form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import schema as S
from postpulse.sources import files


def read_table_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    fmt: str = "parquet",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files of ``folder`` (matching ``file_glob``, default ``<table>.<fmt>``
    and ``<table>-*.<fmt>``) with the declared schema of ``table``.

    If ``<folder>/<table>.<fmt>`` is itself a folder of part files, these are streamed."""
    reader = spark.readStream.schema(S.TABLES[table]).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    parts = f"{folder.rstrip('/')}/{table}.{fmt}"
    if not file_glob and files.is_folder(spark, parts):
        return reader.load(parts)
    return reader.option("pathGlobFilter", file_glob or f"{{{table}.{fmt},{table}-*.{fmt}}}").load(folder)


def read_posts_stream(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return read_table_stream(spark, folder, "posts", **kw)


def read_status_wire_stream(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return read_table_stream(spark, folder, "status_wire", **kw)


def read_kafka_status_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                             starting_offsets: str = "latest", **options) -> DataFrame:
    """Raw records of a Kafka topic in the shape of ``status_wire``.

    Starts at the latest offset when the query has no checkpoint, like a new
    consumer group.  Requires the spark-sql-kafka connector.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        "key",
        "value",
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("record_ts"),
    )
