"""Posts as JSON lines and back.

Export writes one JSON object per row: nested structs as objects, arrays as
arrays, ``event_time`` as ISO-8601 text with an offset, the binary key as base64,
null fields left out.  Reload parses every line with the declared posts schema and
fails on a malformed line instead of producing nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse import schema as S
from postpulse.sources import json_tables


def export_posts_json(posts: DataFrame, path: str, mode: str = "errorifexists") -> None:
    json_tables.export_json(posts, path, mode)


def load_posts_json(spark: SparkSession, path: str) -> DataFrame:
    return json_tables.load_json(spark, path, S.POSTS)
