"""Decoding raw Avro records of the ingestion topic into typed posts rows.

A record value is framed as byte 0, a 4-byte big-endian schema id and one status in Avro binary
encoding, written with that schema of the registry.  Producers may write with different schemas
side by side.  Records that do not decode keep their value and the first reason that applies:
``null_value``, ``bad_frame``, ``unknown_schema``, ``bad_body`` or ``no_id``.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from postpulse import schema as S
from postpulse.functions import avro
from postpulse.functions import rows
from postpulse.sources.wire import posts_columns

FRAME = 5  # bytes before the body


def _conformed(value: object, kind: pa.DataType) -> object:
    """The value as ``kind``; null where a writer's schema has something else in its place."""
    if pa.types.is_struct(kind):
        return {f.name: _conformed(value.get(f.name), f.type) for f in kind} if isinstance(value, dict) else None
    if pa.types.is_list(kind):
        return [_conformed(v, kind.value_type) for v in value] if isinstance(value, list) else None
    if pa.types.is_boolean(kind) or isinstance(value, bool):
        return value if pa.types.is_boolean(kind) and isinstance(value, bool) else None
    if pa.types.is_integer(kind):
        return value if isinstance(value, int) else None
    if pa.types.is_floating(kind):
        return float(value) if isinstance(value, (int, float)) else None
    return value if isinstance(value, str) else None


@F.arrow_udf(S.STATUS_VALUE)
def _status(schema: pa.Array, value: pa.Array) -> pa.Array:
    """The status of each framed value, read with its writer's schema; null if there is none."""
    kind = to_arrow_type(S.STATUS_VALUE)
    statuses = [
        None if s is None or v is None else _conformed(avro.read(s, v, FRAME), kind)
        for s, v in zip(schema.to_pylist(), value.to_pylist())
    ]
    return pa.array(statuses, kind)


def _schema_id(value: Column) -> Column:
    """The schema id of a framed value, or null without a frame."""
    framed = (F.octet_length(value) >= FRAME) & (F.substring(value, 1, 1) == F.lit(b"\x00"))
    return F.when(framed, F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long"))


def decode_records(raw: DataFrame, schemas: DataFrame) -> DataFrame:
    """Every record with ``reason`` (null when it decodes), the posts columns and ``raw_value``.

    ``schemas`` has one row per ``schema_id`` with its ``schema`` as JSON.
    """
    known = schemas.select(F.col("schema_id").alias("_schema_id"), F.col("schema").alias("_schema"))
    framed = raw.withColumn("_schema_id", _schema_id(F.col("value"))).join(known, "_schema_id", "left")
    read = framed.withColumn("_w_value", _status("_schema", "value"))
    status = F.col("_w_value")
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(F.col("_schema_id").isNull(), "bad_frame")
        .when(F.col("_schema").isNull(), "unknown_schema")
        .when(status.isNull(), "bad_body")
        .when(status["Id"].isNull(), "no_id")
    )
    return rows.fence(read.select(reason.alias("reason"), F.col("value").alias("raw_value"), *posts_columns()))
