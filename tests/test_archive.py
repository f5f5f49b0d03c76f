"""The stored history: against its reference SQL, in parts and any order, and after a stop."""

import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from postpulse.plans import archive, sql
from postpulse.sources import stream, tables
from tests.helpers import assert_same_rows, duck


def _expected(folder):
    return duck(folder).execute(sql.text("posts_history")).df()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(archive.posts_history(spark, path).toPandas(), _expected(path))


@pytest.mark.parametrize("order", ["id % 7", "-kafka_offset % 5"])
def test_parts_in_any_order_give_the_same_history(spark, odd, order):
    path = tempfile.mkdtemp(prefix="history-", dir="/tmp") + "/posts"
    posts = tables.read_posts(spark, odd).withColumn("part", F.expr(order))
    for part in sorted(r[0] for r in posts.select("part").distinct().collect()):
        archive.add_deliveries(posts.where(F.col("part") == part).drop("part"), path)
    archive.add_deliveries(posts.where("id % 3 = 0").drop("part"), path)  # a part again
    assert_same_rows(archive.read_history(spark, path).toPandas(), _expected(odd))


def test_earlier_delivery_moves_a_post_to_its_own_hour(spark, odd):
    path = tempfile.mkdtemp(prefix="history-", dir="/tmp") + "/posts"
    post = tables.read_posts(spark, odd).where("text IS NOT NULL").limit(1).cache()
    for hours in (5, 9, 2, 2, 3):
        archive.add_deliveries(post.withColumn("event_time", F.expr(f"timestamp'2025-01-01 00:30:00' + interval {hours} hours")), path)
        archive.read_history(spark, path).collect()
    rows = archive.read_history(spark, path).select(F.hour("event_hour")).collect()
    assert [r[0] for r in rows] == [2]


def test_a_stop_between_write_and_commit_changes_nothing(spark, odd, monkeypatch):
    base = tempfile.mkdtemp(prefix="history-", dir="/tmp")
    write = archive.add_deliveries

    def run():
        posts = stream.read_posts_stream(spark, odd)
        archive.start_history(posts, f"{base}/posts", f"{base}/checkpoint", {"availableNow": True}).awaitTermination()

    def stopped(posts, path):
        write(posts.where("id % 2 = 0"), path)  # half of the files are there
        raise RuntimeError("stopped before the commit")

    monkeypatch.setattr(archive, "add_deliveries", stopped)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.setattr(archive, "add_deliveries", write)
    for _ in range(2):
        run()
        assert_same_rows(archive.read_history(spark, f"{base}/posts").toPandas(), _expected(odd))
