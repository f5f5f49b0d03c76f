"""Typed result tables as JSON lines and back.

Export writes one object per row (nulls left out, times as ISO-8601 with an offset,
binary as base64); reload reads with the declared schema and fails on a malformed
line rather than turning it into nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).option("timestampFormat", TIMESTAMP_FORMAT).json(path)


def load_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").option("timestampFormat", TIMESTAMP_FORMAT).json(path)
