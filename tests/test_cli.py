"""The command line, run in-process against the test session."""

import tempfile

from postpulse import cli
from postpulse.plans import feeds


def test_run_writes_the_query_result(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp") + "/top"
    assert cli.main(["run", "top_hashtags", "--tables", sf0001, "--out", out], spark=spark) == 0
    written = spark.read.parquet(out)
    expected = feeds.top_hashtags(spark, sf0001)
    assert written.count() == expected.count()
    assert written.exceptAll(expected).count() == 0


def test_list_names_every_batch_query(capsys):
    assert cli.main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "influential_users" in names and "top_hashtags" in names
