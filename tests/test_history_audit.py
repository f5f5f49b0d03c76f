"""Whole-history summaries and audits against their reference SQL; record keys
against a plain Python decoder."""

import pytest

from postpulse.functions import keys
from postpulse.plans import audit, history, sql
from tests.helpers import assert_same_rows, duck

CASES = {
    "hashtag_totals": (history.hashtag_totals, []),
    "user_activity_summary": (history.user_activity_summary, []),
    "peak_rate_windows": (history.peak_rate_windows, []),
    "retweet_cascades": (history.retweet_cascades, []),
    "duplicate_deliveries": (history.duplicate_deliveries, []),
    "profile_changes": (history.profile_changes, []),
    "language_by_hour": (history.language_by_hour, ["share"]),
    "invalid_posts_quarantine": (audit.invalid_posts_quarantine, []),
    "late_rows_dropped": (audit.late_rows_dropped, []),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    fn, float_cols = CASES[name]
    actual = fn(spark, path).toPandas()
    expected = duck(path).execute(sql.text(name)).df()
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected, float_cols=float_cols)


def _zigzag_varint(data: bytes, pos: int):
    value, shift = 0, 0
    for i in range(pos, min(pos + 10, len(data))):
        b = data[i]
        value |= (b & 0x7F) << shift
        shift += 7
        if b < 0x80:
            value &= (1 << 64) - 1
            value = (value >> 1) ^ -(value & 1)
            return value, i + 1
    return None, None


def _decode(key):
    """Plain decoder of a framed key: ('null_key'|'bad_frame'|'null_id'|'ok', id)."""
    if key is None:
        return "null_key", None
    key = bytes(key)
    if len(key) < 6 or key[0] != 0:
        return "bad_frame", None
    branch, end = _zigzag_varint(key, 5)
    if branch is None:
        return "bad_frame", None
    if branch == 0 and end == len(key):
        return "null_id", None
    if branch == 1:
        v, end2 = _zigzag_varint(key, end)
        if v is not None and end2 == len(key):
            return "ok", v
    return "bad_frame", None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_record_key_audit_matches_plain_decoder(spark, request, folder):
    path = request.getfixturevalue(folder)
    posts = duck(path).execute("SELECT kafka_partition, kafka_offset, id, key FROM posts").fetchall()
    expected = []
    for part, off, pid, key in posts:
        status, kid = _decode(key)
        problem = {"ok": "mismatch" if kid != pid else None, "null_id": "null_key_id"}.get(status, status)
        if problem:
            expected.append((part, off, pid, kid, problem))
    actual = [tuple(r) for r in audit.record_key_audit(spark, path).collect()]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_key_decoder_edge_cases(spark):
    # Made-up keys: a good frame, the null branch, trailing bytes, a short frame, negatives.
    def frame(*body):
        return bytes([0, 0, 0, 0, 7, *body])

    cases = {
        "good": frame(2, 0x02),            # long 1
        "negative": frame(2, 0x01),        # long -1
        "null": frame(0),
        "trailing": frame(0, 5),
        "short": bytes([0, 0, 0]),
        "bad_magic": bytes([1, 0, 0, 0, 7, 2, 2]),
        "unterminated": frame(2, 0x80, 0x80),
        "big": frame(2, *[0xFE, 0xFF, 0xFF, 0xFF, 0xFF, 0xFF, 0xFF, 0xFF, 0xFF, 0x01]),
    }
    df = spark.createDataFrame([(k, v) for k, v in cases.items()], "name string, key binary")
    got = {r["name"]: (r["d"]["status"], r["d"]["id"])
           for r in keys.with_decoded_record_key(df, "key", "d").collect()}
    for name, key in cases.items():
        assert got[name] == _decode(key), name
