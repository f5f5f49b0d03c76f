"""Batch readers for the Parquet tables the jobs consume.

Every reader takes the folder that holds the tables and reads one table with its
declared schema, so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse import schema as S


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; known tables get their declared schema."""
    reader = spark.read
    if name in S.TABLES:
        reader = reader.schema(S.TABLES[name])
    return reader.parquet(table_path(folder, name))


def read_posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "posts")


def read_status_wire(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "status_wire")


def read_sentiment_replies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sentiment_replies")


def read_sentiment_train(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sentiment_train")


def read_sentiment_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sentiment_lexicon")
