"""Avro values read back from hand-encoded bytes, and framed records decoded into posts."""

import datetime as dt
import json
import struct

import pytest
from hypothesis import given
from hypothesis import strategies as st

from postpulse import schema as S
from postpulse.functions import avro
from postpulse.plans import ingest
from postpulse.sources import avro as records
from postpulse.sources import tables, wire


def number(value: int) -> bytes:
    raw, out = (value << 1) ^ (value >> 63), b""
    raw &= (1 << 64) - 1
    while raw > 0x7F:
        out += bytes([raw & 0x7F | 0x80])
        raw >>= 7
    return out + bytes([raw])


def text(value: str) -> bytes:
    return number(len(value.encode())) + value.encode()


@given(st.integers(-(2**63), 2**63 - 1), st.text(), st.floats(allow_nan=False))
def test_values_round_trip(n, s, x):
    fields = [{"name": "n", "type": "long"}, {"name": "s", "type": ["null", "string"]}, {"name": "x", "type": "double"}]
    schema = json.dumps({"type": "record", "name": "R", "fields": fields})
    data = number(n) + b"\x02" + text(s) + struct.pack("<d", x)
    assert avro.read(schema, data + b"more") == {"n": n, "s": s, "x": x}
    assert avro.read(schema, data[:-1]) is None


@pytest.mark.parametrize("schema, data, value", [
    ({"type": "array", "items": "int"}, number(2) + b"\x02\x04" + number(-1) + number(1) + b"\x06\x00", [1, 2, 3]),
    ({"type": "map", "values": "boolean"}, b"\x02" + text("k") + b"\x01\x00", [("k", True)]),
    ({"type": "enum", "name": "E", "symbols": ["A", "B"]}, b"\x02", "B"),
    ({"type": "enum", "name": "E", "symbols": ["A", "B"]}, b"\x04", None),
    ({"type": "fixed", "name": "F", "size": 2}, b"ab", b"ab"),
    ({"type": "long", "logicalType": "timestamp-millis"}, b"\x02", 1),
    (["null", "string"], b"\x04", None),
    ("string", number(-1), None),
    ("string", number(1) + b"\xff", None),
    ("long", b"\xff" * 11, None),
])
def test_kinds_and_malformed_bytes(schema, data, value):
    assert avro.read(json.dumps(schema), data) == value


def test_a_record_may_hold_its_own_kind():
    fields = [{"name": "v", "type": "int"}, {"name": "next", "type": ["null", "Node"]}]
    schema = json.dumps({"type": "record", "name": "Node", "namespace": "a.b", "fields": fields})
    assert avro.read(schema, b"\x02\x02\x04\x00") == {"v": 1, "next": {"v": 2, "next": None}}


def test_reasons_and_missing_fields(spark):
    fields = [{"name": "Text", "type": "string"}, {"name": "Id", "type": ["null", "long"]}]
    schemas = spark.createDataFrame([(7, json.dumps({"type": "record", "name": "S", "fields": fields}))], S.STATUS_SCHEMAS)
    frame = b"\x00" + (7).to_bytes(4, "big")
    values = {
        "null_value": None, "bad_frame": b"\x00\x00\x00\x07", "unknown_schema": b"\x00\xff\xff\xff\xff",
        "bad_body": frame + text("cut")[:-1], "no_id": frame + text("x") + b"\x00", None: frame + text(" x ") + b"\x02\x12",
    }
    at = dt.datetime(2024, 1, 1)
    rows = [(None, v, "t", 0, i, at) for i, v in enumerate(values.values())] + [(None, b"{}{}{}", "t", 0, 9, at)]
    decoded = records.decode_records(spark.createDataFrame(rows, S.STATUS_WIRE), schemas)
    reasons = dict(decoded.select("kafka_offset", "reason").collect())
    assert reasons == dict(enumerate(values)) | {9: "bad_frame"}
    [post] = wire.accepted(decoded).collect()
    assert (post.id, post.text, post.lang, post.user, post.hashtags) == (9, " x ", None, None, None)


def test_odd_schemas_stop_no_other_record(spark):
    # Made-up registry entries: an id as text, a text as a number, no record at all, and schemas that are none.
    def record(*fields):
        return json.dumps({"type": "record", "name": "S", "fields": [{"name": n, "type": t} for n, t in fields]})

    odd = ["", "{", '"status"', "[]", '{"type": "record", "name": "S", "fields": [{"name": "Id"}]}', '{"type": "array", "items": "long"}',
           record(("Id", "string")), record(("Id", "long"), ("Text", "long"), ("User", "string"), ("HashtagEntities", "long")), record(("Id", "long"))]
    schemas = spark.createDataFrame(list(enumerate(odd)), S.STATUS_SCHEMAS)
    bodies = [b"\x02"] * 5 + [b"\x00", text("12"), b"\x0e\x02" + text("u") + b"\x02", b"\x10"]
    at = dt.datetime(2024, 1, 1)
    rows = [(None, b"\x00" + i.to_bytes(4, "big") + body, "t", 0, i, at) for i, body in enumerate(bodies)]
    decoded = records.decode_records(spark.createDataFrame(rows, S.STATUS_WIRE), schemas)
    assert [r[0] for r in decoded.orderBy("kafka_offset").select("reason").collect()] == ["bad_body"] * 6 + ["no_id", None, None]
    posts = wire.accepted(decoded).orderBy("id").select("id", "text", "user", "hashtags").collect()
    assert [tuple(p) for p in posts] == [(7, None, None, None), (8, None, None, None)]


def test_every_record_lands_or_is_quarantined(spark, sf001):
    raw, schemas = (tables.read_table(spark, sf001, t) for t in ("status_avro", "status_schemas"))
    landed = ingest.ingest_status_avro(spark, sf001)
    kept_out = wire.rejected(records.decode_records(raw, schemas))
    places = ["kafka_partition", "kafka_offset"]
    assert landed.select(places).unionAll(kept_out.select(places)).exceptAll(raw.select(places)).isEmpty()
    assert landed.count() + kept_out.count() == raw.count()
