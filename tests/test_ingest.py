"""Raw-topic decoding against a plain Python decoder; streaming ingest resumes
without loss or repeats; the posts JSON round trip is exact."""

import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from postpulse import schema as S
from postpulse.plans import ingest
from postpulse.sources import posts_json, stream, tables, wire


def _is_int(x):
    return isinstance(x, int) and not isinstance(x, bool)


def _is_num(x):
    return (isinstance(x, (int, float))) and not isinstance(x, bool)


def _ok(x, test):
    return x is None or test(x)


def _user_ok(u):
    return u is None or (
        isinstance(u, dict)
        and _ok(u.get("ScreenName"), lambda v: isinstance(v, str))
        and _ok(u.get("Verified"), lambda v: isinstance(v, bool))
        and _ok(u.get("FollowersCount"), _is_int)
        and _ok(u.get("ProfileImageURL"), lambda v: isinstance(v, str))
    )


def plain_decode(value):
    """Reason a raw value fails to decode, or None."""
    if value is None:
        return "null_value"
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "not_json"
    if not isinstance(obj, dict):
        return "not_json"
    if not _is_int(obj.get("Id")):
        return "no_id"
    rs, geo, tags = obj.get("RetweetedStatus"), obj.get("GeoLocation"), obj.get("HashtagEntities")
    fine = (
        _ok(obj.get("Text"), lambda v: isinstance(v, str))
        and _ok(obj.get("Lang"), lambda v: isinstance(v, str))
        and _ok(obj.get("Retweet"), lambda v: isinstance(v, bool))
        and _user_ok(obj.get("User"))
        and (rs is None or (isinstance(rs, dict) and _ok(rs.get("Id"), _is_int) and _user_ok(rs.get("User"))))
        and (tags is None or (isinstance(tags, list) and all(
            e is None or (isinstance(e, dict) and _ok(e.get("Text"), lambda v: isinstance(v, str))) for e in tags)))
        and (geo is None or (isinstance(geo, dict) and _ok(geo.get("Latitude"), _is_num)
                             and _ok(geo.get("Longitude"), _is_num)))
    )
    return None if fine else "bad_type"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_decoding_matches_plain_decoder(spark, request, folder):
    path = request.getfixturevalue(folder)
    raw = pq.read_table(f"{path}/status_wire.parquet").to_pylist()
    expected_bad = sorted((r["kafka_partition"], r["kafka_offset"], plain_decode(r["value"]))
                          for r in raw if plain_decode(r["value"]))
    w = tables.read_status_wire(spark, path)
    got_bad = sorted(tuple(r) for r in wire.quarantined_records(w).select(
        "kafka_partition", "kafka_offset", "reason").collect())
    assert got_bad == expected_bad
    good = {(r["kafka_partition"], r["kafka_offset"]): json.loads(bytes(r["value"]).decode())
            for r in raw if not plain_decode(r["value"])}
    decoded = wire.decoded_posts(w).collect()
    assert len(decoded) == len([r for r in raw if not plain_decode(r["value"])])
    for row in decoded:
        obj = good[(row["kafka_partition"], row["kafka_offset"])]
        assert row["id"] == obj["Id"]
        assert row["text"] == obj.get("Text")
        assert row["lang"] == obj.get("Lang")
        user = obj.get("User")
        assert (row["user"] is None) == (user is None)
        if user is not None:
            assert row["user"]["followers_count"] == user.get("FollowersCount")
            assert row["user"]["screen_name"] == user.get("ScreenName")
        tags = obj.get("HashtagEntities")
        assert row["hashtags"] == (None if tags is None else [None if e is None else e.get("Text") for e in tags])
        geo = obj.get("GeoLocation")
        if geo is None:
            assert row["geo"] is None
        else:
            assert (row["geo"]["lat"], row["geo"]["lng"]) == (geo.get("Latitude"), geo.get("Longitude"))


def test_quarantine_and_posts_partition_the_input(spark, sf001):
    w = tables.read_status_wire(spark, sf001)
    n_good = wire.decoded_posts(w).count()
    n_bad = wire.quarantined_records(w).count()
    assert n_good + n_bad == w.count()


def test_streaming_ingest_resumes_without_loss_or_repeats(spark, sf001):
    table = pq.read_table(f"{sf001}/status_wire.parquet")
    src = tempfile.mkdtemp(prefix="wire-src-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="wire-out-", dir="/tmp")
    third = table.num_rows // 3
    chunks = [table.slice(0, third), table.slice(third, third), table.slice(2 * third)]
    for i, chunk in enumerate(chunks[:2]):
        pq.write_table(chunk, f"{src}/status_wire-{i}.parquet")
    args = (f"{out}/posts", f"{out}/quarantine", f"{out}/checkpoints")
    ingest.run_ingest(stream.read_status_wire_stream(spark, src), *args).await_termination()
    first = ingest.read_landed_posts(spark, f"{out}/posts").count()
    pq.write_table(chunks[2], f"{src}/status_wire-2.parquet")
    ingest.run_ingest(stream.read_status_wire_stream(spark, src), *args).await_termination()
    landed = ingest.read_landed_posts(spark, f"{out}/posts")
    expected = wire.decoded_posts(tables.read_status_wire(spark, sf001))
    assert 0 < first < landed.count()
    assert landed.count() == expected.count()
    assert landed.exceptAll(expected).count() == 0 and expected.exceptAll(landed).count() == 0
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert quarantined.count() == wire.quarantined_records(tables.read_status_wire(spark, sf001)).count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_posts_json_roundtrip_is_exact(spark, request, folder):
    path = request.getfixturevalue(folder)
    original = tables.read_posts(spark, path)
    back = ingest.posts_json_roundtrip(spark, path)
    assert back.schema == S.POSTS
    assert back.count() == original.count()
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_malformed_json_line_fails(spark):
    folder = tempfile.mkdtemp(prefix="bad-json-", dir="/tmp")
    with open(os.path.join(folder, "part-0.json"), "w") as f:
        # A made-up valid line followed by a deliberately truncated one.
        f.write('{"id": 1, "event_time": "2025-06-14T08:00:00.000000Z"}\n')
        f.write('{"id": 2, "event_time": "2025-06-14T08:00:0\n')
    with pytest.raises(Exception):
        posts_json.load_posts_json(spark, folder).collect()


def test_exactly_one_json_value_decodes(spark):
    from postpulse.functions.json_value import one_json_value

    # Deliberately malformed JSON, made up for the test.
    bad = ['{"Id":1} trailing', '{"Id":1}{"Id":2}', '{"Id":1},{"Id":2}', '{"Id":1}]', '{"Id":1}],[1', "", "{", None]
    good = ['{"Id":1}', ' {"a":[1,{"b":null}]} ', "[4]", '"x"', "0"]
    found = spark.createDataFrame([(t,) for t in bad + good], "t string").select("t", one_json_value(F.col("t")).isNotNull().alias("ok"))
    assert {r["t"]: r["ok"] for r in found.collect()} == dict.fromkeys(bad, False) | dict.fromkeys(good, True)


def test_raw_stream_reads_a_table_of_part_files(spark, sf0001, tmp_path):
    from postpulse.sources.stream import read_status_wire_stream

    raw = spark.read.parquet(f"{sf0001}/status_wire.parquet")
    raw.repartition(3).write.parquet(f"{tmp_path}/in/status_wire.parquet")
    stream = read_status_wire_stream(spark, f"{tmp_path}/in").writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/c")
    stream.trigger(availableNow=True).start(f"{tmp_path}/out").awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/out").count() == raw.count()
