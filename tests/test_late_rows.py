"""Late rows collected by a running stream, and the chart corrections made from them."""

import tempfile

import pytest
from pyspark.sql import functions as F

from postpulse.plans import audit, corrections, sql
from postpulse.sources import stream, tables
from postpulse.streaming import late_rows
from tests.helpers import assert_same_rows, duck


def test_several_micro_batches_equal_the_batch_report(spark, sf001):
    base = tempfile.mkdtemp(prefix="late-rows-", dir="/tmp")
    posts = tables.read_posts(spark, sf001)
    for part in range(4):  # offsets arrive in order, with a restart halfway
        posts.where(F.floor(F.col("kafka_offset") / 700) == part if part < 3 else F.col("kafka_offset") >= 2100).coalesce(1).write.mode("append").parquet(f"{base}/posts")
        if part % 2:
            live = stream.read_posts_stream(spark, f"{base}/posts", max_files_per_trigger=1, file_glob="*.parquet")
            late_rows.start_late_rows(live, f"{base}/late", f"{base}/c", ["id"], {"availableNow": True}).awaitTermination()
    expected = audit.late_rows_dropped_rows(posts).toPandas()
    assert len(expected)
    assert_same_rows(spark.read.parquet(f"{base}/late").toPandas(), expected)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_corrections_match_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(corrections.hashtag_corrections(spark, path).toPandas(), duck(path).execute(sql.text("hashtag_corrections")).df())
