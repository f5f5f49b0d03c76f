"""What live feeds keep between micro-batches: posts that wait for replies, and posts of open windows."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from postpulse import schema as S
from postpulse.operators import tally
from postpulse.sources import stream, tables
from postpulse.streaming import gauge, live_replies, open_posts, runner
from tests.test_streaming import BASE_MS, END_OF_INPUT, T0, _row, _write_batches


def _reply(i, post, seconds, body='"\\"[0]\\""'):
    """A made-up reply of the scorer."""
    return (i, post, T0 + dt.timedelta(seconds=seconds), 200, body, 1)


def test_later_reply_labels_its_post(spark):
    base = tempfile.mkdtemp(prefix="replies-", dir="/tmp")
    _write_batches(spark, f"{base}/posts", [[_row(1, 1000), _row(1, 1000), _row(2, 2000), _row(3, 3000)], [_row(4, 12_000)], [_row(5, 13_000)],
                                            [_row(90, END_OF_INPUT)], [_row(91, END_OF_INPUT)]])
    late = (END_OF_INPUT - T0).total_seconds()
    for replies in ([_reply(1, 99, 1)], [_reply(2, 4, 11)], [_reply(3, 1, 50), _reply(4, 1, 40, '"\\"[4]\\""'), _reply(5, 1, 30, "no reply"), _reply(6, 2, 62), _reply(7, 3, 64)],
                    [_reply(90, 90, late)], [_reply(91, 90, late)]):
        spark.createDataFrame(replies, S.SENTIMENT_REPLIES).coalesce(1).write.mode("append").parquet(f"{base}/replies")

    posts = stream.read_posts_stream(spark, f"{base}/posts", max_files_per_trigger=1, file_glob="*.parquet").withWatermark("event_time", "0 seconds")
    replies = stream.read_table_stream(spark, f"{base}/replies", "sentiment_replies", max_files_per_trigger=1, file_glob="*.parquet").withWatermark("requested_at", "0 seconds")
    counts = live_replies.live_sentiment_counts(posts, replies)
    counts.writeStream.option("checkpointLocation", f"{base}/c").trigger(availableNow=True).start(f"{base}/out", "parquet").awaitTermination()
    found = spark.read.parquet(f"{base}/out").orderBy("window_end").collect()
    # Post 1 was delivered twice; its first usable reply is positive.  Post 3's reply came too late.
    assert [(r["window_end"] - BASE_MS, r["positive"], r["negative"], r["unlabelled"]) for r in found] == [(10_000, 2, 1, 1), (20_000, 0, 0, 2)]


def test_influence_feed_stores_each_post_once(spark, sf0001):
    base = tempfile.mkdtemp(prefix="open-posts-", dir="/tmp")
    posts = tables.read_posts(spark, sf0001)
    last = posts.agg(F.max("event_time")).first()[0]
    recent = posts.where(F.col("event_time") > last - dt.timedelta(minutes=59))  # all of them lie in open windows
    recent.repartition(3).write.parquet(f"{base}/posts")
    live = stream.read_posts_stream(spark, f"{base}/posts", max_files_per_trigger=1, file_glob="*.parquet")
    runner.await_all(runner.start_dashboard(live, f"{base}/m", f"{base}/c", ["influencial-users"], trigger={"availableNow": True}))
    state = spark.read.format("statestore").option("stateVarName", "posts").load(f"{base}/c/influencial-users")
    assert state.count() == tally.credited_rows(recent, "profile", verified_only=True).count() > 0


def test_counting_feed_stores_each_pane_once(spark):
    base = tempfile.mkdtemp(prefix="open-counts-", dir="/tmp")
    _write_batches(spark, f"{base}/posts", [[_row(1, 1000), _row(2, 1500), _row(3, 11_000)], [_row(4, 12_000)]])
    live = stream.read_posts_stream(spark, f"{base}/posts", max_files_per_trigger=1, file_glob="*.parquet")
    runner.await_all(runner.start_dashboard(live, f"{base}/m", f"{base}/c", ["language-count"], trigger={"availableNow": True}))
    state = spark.read.format("statestore").option("stateVarName", "counts").load(f"{base}/c/language-count")
    held = state.select(F.inline(F.arrays_zip("list_element.pane", "list_element.name", "list_element.count")))
    # Each post lies in 60 windows; the state holds one entry per pane, language and micro-batch.
    assert held.count() == 2
    assert held.agg(F.sum("count")).first()[0] == 4


def test_influence_feed_emits_a_pane_once_for_all_windows_that_close_together(spark, sf0001):
    base = tempfile.mkdtemp(prefix="closed-panes-", dir="/tmp")
    posts = tables.read_posts(spark, sf0001)
    posts.coalesce(1).write.parquet(f"{base}/posts")
    end = posts.agg(F.max("event_time")).first()[0] + dt.timedelta(days=1)
    _write_batches(spark, f"{base}/posts", [[_row(90, end)], [_row(91, end)]])
    live = stream.read_posts_stream(spark, f"{base}/posts", max_files_per_trigger=1, file_glob="*.parquet").withWatermark("event_time", "1 second")
    gauge.use_rocksdb(spark)
    panes = open_posts.closed_panes(live, verified_only=True)
    panes.writeStream.option("checkpointLocation", f"{base}/c").trigger(availableNow=True).start(f"{base}/out", "parquet").awaitTermination()
    found = spark.read.parquet(f"{base}/out")
    # The windows close in two micro-batches, the last ones at the end of the input.
    assert found.groupBy("author", "root", "pane").count().where("count > 2").isEmpty()
    counted = found.agg(F.sum((F.col("o") + F.col("r")) * ((F.col("last_end") - F.col("first_end")) / 30_000 + 1))).first()[0]
    assert counted == 120 * tally.credited_rows(posts, "profile", verified_only=True).count() > 0


def test_state_stores_reserve_no_disk(spark):
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "true")
    gauge.use_rocksdb(spark)
    assert spark.conf.get("spark.sql.streaming.stateStore.rocksdb.allowFAllocate") == "false"
