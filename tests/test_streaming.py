"""Streaming feeds: late data, restart from checkpoints, batch equals stream, and
custom feeds.  Inputs are small files the tests write, one file per micro-batch."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from postpulse import schema as S
from postpulse.sources import stream, tables
from postpulse.streaming import messages as M
from postpulse.streaming import runner

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
BASE_MS = int(T0.timestamp() * 1000)
END_OF_INPUT = T0 + dt.timedelta(days=30)


def _row(i, ms, user="u1"):
    """A made-up English original post at ``ms`` after the base time."""
    t = T0 + dt.timedelta(milliseconds=ms) if isinstance(ms, int) else ms
    return (i, t, "hello", "en", False, (user, True, 10, None), None, ["tag"], None, None, 0, i)


def _write_batches(spark, folder, batches):
    """One Parquet file per batch, written in order (file order = batch order)."""
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, S.POSTS).coalesce(1).write.mode("append").parquet(folder)


def _end_of_input(i):
    # Two rows far in the future close every earlier window; their own windows stay open.
    return [[_row(i, END_OF_INPUT)], [_row(i + 1, END_OF_INPUT)]]


def _stream(spark, folder):
    return stream.read_posts_stream(spark, folder, file_glob="*.parquet", max_files_per_trigger=1)


def _typed(spark, folder, queries):
    out = tempfile.mkdtemp(prefix="typed-", dir="/tmp")
    started = runner.start_typed_tables(_stream(spark, folder), f"{out}/t", f"{out}/c", queries,
                                        trigger={"availableNow": True})
    runner.await_all(started)
    return {q: runner.read_typed(spark, f"{out}/t", q) for q in queries}


def test_late_rows_are_dropped_from_closed_windows_only(spark):
    src = tempfile.mkdtemp(prefix="late-", dir="/tmp")
    batches = [[_row(1, 1000), _row(2, 6000)], [_row(3, 7000)], [_row(4, 2000), _row(5, 5500)]]
    _write_batches(spark, src, batches + _end_of_input(100))
    rows = _typed(spark, src, ["post_rate"])["post_rate"].orderBy("window_end").collect()
    assert [(r["window_end"] - BASE_MS, r["count"]) for r in rows] == [(5000, 1), (10000, 3)]


def test_late_row_still_counts_while_its_window_is_open(spark):
    src = tempfile.mkdtemp(prefix="late2-", dir="/tmp")
    _write_batches(spark, src, [[_row(1, 1000), _row(2, 6000)], [_row(3, 2000)]] + _end_of_input(100))
    rows = _typed(spark, src, ["post_rate"])["post_rate"].orderBy("window_end").collect()
    assert [(r["window_end"] - BASE_MS, r["count"]) for r in rows] == [(5000, 2), (10000, 1)]


def test_late_retweet_counts_in_open_influence_windows(spark):
    # Made-up posts of one verified author; the retweet of post 1 comes ten minutes late.
    def original(i, seconds):
        return _row(i, seconds * 1000)

    retweet = spark.createDataFrame([original(50, 60)], S.POSTS).select(
        "*", F.struct(F.lit(1).cast("long").alias("id"), F.col("user")).alias("of")
    )
    retweeted = S.POSTS["retweeted"].dataType
    parts = {f.name: F.col(f"of.{f.name}") if f.name in ("id", "user") else F.lit(None).cast(f.dataType) for f in retweeted.fields}
    retweet = retweet.withColumns({"is_retweet": F.lit(True), "retweeted": F.struct(*(c.alias(n) for n, c in parts.items()))}).drop("of")
    src = tempfile.mkdtemp(prefix="late-rt-", dir="/tmp")
    _write_batches(spark, src, [[original(1, 0), original(2, 600)], [original(3, 660)], [original(4, 720)]])
    retweet.coalesce(1).write.mode("append").parquet(src)
    _write_batches(spark, src, [[original(5, 780)]] + _end_of_input(100))
    rows = _typed(spark, src, ["influential_users"])["influential_users"]
    hour = rows.where(F.col("window_end") == BASE_MS + 3_600_000).collect()
    assert [(r["nb_tweets"], r["nb_rt"]) for r in hour] == [(5, 1)]


def test_gauge_peak_survives_restart_and_stream_equals_batch(spark, sf0001):
    posts = tables.read_posts(spark, sf0001)
    ordered = posts.orderBy("event_time")
    src = tempfile.mkdtemp(prefix="gauge-src-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="gauge-out-", dir="/tmp")
    middle = posts.select(F.percentile_approx(F.unix_micros("event_time"), 0.5).alias("m")).first()["m"]
    first_half = ordered.where(F.unix_micros("event_time") <= middle)
    second_half = ordered.where(F.unix_micros("event_time") > middle)
    first_half.coalesce(1).write.mode("append").parquet(src)
    labels = [M.TWEET_COUNT_GAUGE, M.HASHTAG_COUNT]

    def run():
        started = runner.start_dashboard(_stream(spark, src), f"{out}/m", f"{out}/c", labels,
                                         trigger={"availableNow": True})
        runner.await_all(started)
        return runner.read_dashboard(spark, f"{out}/m", labels)

    first = [json.loads(r["value"]) for r in run().where(F.col("label") == M.TWEET_COUNT_GAUGE).collect()]
    assert first
    peak_before = max(m["data"][0]["max"] for m in first)
    second_half.coalesce(1).write.mode("append").parquet(src)
    last = posts.agg(F.max("event_time")).first()[0]
    for i in range(2):
        spark.createDataFrame([_row(-1 - i, last + dt.timedelta(days=1))], S.POSTS).coalesce(1).write.mode(
            "append").parquet(src)
    got = run()
    later = [json.loads(r["value"]) for r in got.where(F.col("label") == M.TWEET_COUNT_GAUGE).collect()]
    assert all(m["data"][0]["max"] >= peak_before for m in later if m not in first)

    def norm(rows):
        return sorted((r["label"], bytes(r["key"]), json.dumps(json.loads(r["value"]), sort_keys=True)) for r in rows)

    expected = runner.batch_dashboard(posts, labels)
    assert norm(got.collect()) == norm(expected.collect())


def test_custom_feed_publishes_its_own_envelope(spark):
    src = tempfile.mkdtemp(prefix="custom-", dir="/tmp")
    _write_batches(spark, src, [[_row(1, 1000), _row(2, 2000, "u2"), _row(3, 61000)]] + _end_of_input(100))
    out = tempfile.mkdtemp(prefix="custom-out-", dir="/tmp")

    def per_minute(posts):
        w = F.window("event_time", "1 minute")
        return posts.groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("posts")).select(
            F.unix_millis("w.end").alias("timestamp"), "posts")

    q = runner.start_custom_feed(_stream(spark, src), per_minute, "per-minute", f"{out}/m", f"{out}/c",
                                 trigger={"availableNow": True})
    q.awaitTermination()
    values = sorted(json.loads(r["value"])["data"]["timestamp"] - BASE_MS
                    for r in spark.read.parquet(f"{out}/m").collect())
    labels = {json.loads(r["value"])["label"] for r in spark.read.parquet(f"{out}/m").collect()}
    assert values == [60000, 120000] and labels == {"per-minute"}


@pytest.mark.parametrize("label", [M.TWEET_COUNT, M.USER_COUNT, M.LANGUAGE_COUNT, M.INFLUENCIAL_USERS,
                                   M.TWEET_LOCATION])
def test_feed_stream_equals_batch_on_ordered_input(spark, sf0001, label):
    posts = tables.read_posts(spark, sf0001)
    src = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    posts.orderBy("event_time").coalesce(1).write.mode("append").parquet(src)
    last = posts.agg(F.max("event_time")).first()[0]
    for i in range(2):
        spark.createDataFrame([_row(-1 - i, last + dt.timedelta(days=1))], S.POSTS).coalesce(1).write.mode(
            "append").parquet(src)
    out = tempfile.mkdtemp(prefix="feed-out-", dir="/tmp")
    started = runner.start_dashboard(_stream(spark, src), f"{out}/m", f"{out}/c", [label],
                                     trigger={"availableNow": True})
    runner.await_all(started)

    def norm(rows):
        return sorted((r["label"], None if r["key"] is None else bytes(r["key"]),
                       json.dumps(json.loads(r["value"]), sort_keys=True)) for r in rows)

    got = runner.read_dashboard(spark, f"{out}/m", [label]).collect()
    assert norm(got) == norm(runner.batch_dashboard(posts, [label]).collect())


def test_live_sentiment_with_word_list_scorer_equals_batch(spark, sf0001):
    from postpulse.operators import sentiment as sn
    from postpulse.plans import sentiment as sp

    posts = tables.read_posts(spark, sf0001)
    scorer = sn.lexicon_scorer(tables.read_sentiment_lexicon(spark, sf0001))
    src = tempfile.mkdtemp(prefix="senti-", dir="/tmp")
    posts.orderBy("event_time").coalesce(1).write.mode("append").parquet(src)
    last = posts.agg(F.max("event_time")).first()[0]
    for i in range(2):
        spark.createDataFrame([_row(-1 - i, last + dt.timedelta(days=1))], S.POSTS).coalesce(1).write.mode(
            "append").parquet(src)
    out = tempfile.mkdtemp(prefix="senti-out-", dir="/tmp")
    started = runner.start_typed_tables(_stream(spark, src), f"{out}/t", f"{out}/c", ["sentiment_counts"],
                                        trigger={"availableNow": True}, scorer=scorer)
    runner.await_all(started)
    got = sorted(tuple(r) for r in spark.read.parquet(f"{out}/t/sentiment_counts").collect())
    expected = sorted(tuple(r) for r in sp.sentiment_counts_lexicon_rows(
        posts, tables.read_sentiment_lexicon(spark, sf0001)).collect())
    assert got == expected
