"""Record keys: the dashboard's windowed message keys and the topic's framed Avro keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def long_be_bytes(x: Column) -> Column:
    """8-byte big-endian two's-complement encoding of a long."""
    return F.unhex(F.lpad(F.hex(x.cast("long")), 16, "0"))


def windowed_key(label: str | None, window_start_ms: Column) -> Column:
    """UTF-8 bytes of ``label`` followed by the window start as 8 big-endian bytes."""
    tail = long_be_bytes(window_start_ms)
    if label is None:
        return tail
    return F.concat(F.encode(F.lit(label), "UTF-8"), tail)


def byte_values(b: Column) -> Column:
    """Array of the unsigned byte values of a binary column."""
    h = F.hex(b)
    n = F.length(b)
    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(idx, lambda i: F.conv(F.substring(h, i * 2 + 1, 2), 16, 10).cast("int"))


def _varint_sql(bytes_col: str, start: str) -> str:
    """SQL for decoding a zig-zag varint beginning at 0-based ``start`` of ``bytes_col``.

    Yields struct(value, end, ok): ``end`` is the index after its last byte; ``ok``
    is false if the bytes run out before a byte below 0x80 (at most 10 bytes are read).
    """
    return f"""aggregate(
        slice({bytes_col}, {start} + 1, 10),
        named_struct('v', 0L, 'shift', 0, 'done', false, 'used', 0),
        (acc, x) -> IF(acc.done, acc, named_struct(
            'v', acc.v | shiftleft(cast(x & 127 AS BIGINT), acc.shift),
            'shift', acc.shift + 7,
            'done', x < 128,
            'used', acc.used + 1)),
        acc -> named_struct(
            'value', shiftrightunsigned(acc.v, 1) ^ (-(acc.v & 1L)),
            'end', {start} + acc.used,
            'ok', acc.done))"""


def with_decoded_record_key(df: DataFrame, key_col: str = "key", out: str = "key_decoded") -> DataFrame:
    """Add ``out`` = struct(status, id) decoding a framed Avro key.

    The frame is byte 0, four bytes of schema id, then the Avro binary of a
    union(null, long): the branch index and, for long, the value, both zig-zag
    varints, with no bytes left over.  status is 'null_key' (key null), 'bad_frame',
    'null_id' (the null branch) or 'ok'; id is the decoded long when 'ok'.
    """
    kb = "_key_bytes"
    framed = df.withColumn(kb, byte_values(F.col(key_col)))
    framed = framed.withColumn("_branch", F.expr(_varint_sql(kb, "5")))
    framed = framed.withColumn("_value", F.expr(_varint_sql(kb, "_branch.end")))
    b, br, val = F.col(kb), F.col("_branch"), F.col("_value")
    n = F.size(b)
    good_frame = (n >= 6) & (F.element_at(b, 1) == 0) & br["ok"]
    status = (
        F.when(F.col(key_col).isNull(), F.lit("null_key"))
        .when(~good_frame, F.lit("bad_frame"))
        .when((br["value"] == 0) & (br["end"] == n), F.lit("null_id"))
        .when((br["value"] == 1) & val["ok"] & (val["end"] == n), F.lit("ok"))
        .otherwise(F.lit("bad_frame"))
    )
    decoded = F.struct(status.alias("status"), F.when(status == "ok", val["value"]).alias("id"))
    return framed.withColumn(out, decoded).drop(kb, "_branch", "_value")
