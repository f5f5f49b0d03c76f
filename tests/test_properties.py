"""Properties of the windowed operators and checks on the physical plans."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.functions import time as tm
from postpulse.operators import running, windows
from postpulse.plans import feeds, history, influence, sentiment

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

times = st.lists(st.integers(min_value=-3_600_000, max_value=3_600_000), min_size=1, max_size=60)
shapes = st.sampled_from([(1000, 500), (5000, 5000), (60_000, 10_000), (30_000, 20_000), (3_600_000, 60_000)])


def _frame(spark, ms_list, keys=None):
    rows = [(T0 + dt.timedelta(milliseconds=m), (keys[i % len(keys)] if keys else "k")) for i, m in enumerate(ms_list)]
    return spark.createDataFrame(rows, "event_time timestamp, key string")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ms=times, shape=shapes)
def test_pane_counts_equal_direct_windows_and_sum_law(spark, ms, shape):
    size, hop = shape
    df = _frame(spark, ms, keys=["a", "b", "c"])
    panes = {(r["window_end"], r["key"]): r["count"] for r in
             windows.windowed_counts(df, ["key"], size, hop).collect()}
    direct = df.groupBy(F.window("event_time", f"{size} milliseconds", f"{hop} milliseconds").alias("w"), "key").count()
    expected = {(r["e"], r["key"]): r["count"] for r in
                direct.select(tm.epoch_ms(F.col("w.end")).alias("e"), "key", "count").collect()}
    assert panes == expected
    if size % hop == 0:
        assert sum(panes.values()) == len(ms) * size // hop


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ms=times, parts=st.integers(min_value=1, max_value=7))
def test_results_do_not_depend_on_partitioning(spark, ms, parts):
    df = _frame(spark, ms)
    a = sorted(tuple(r) for r in windows.windowed_counts(df, ["key"], 60_000, 10_000).collect())
    b = sorted(tuple(r) for r in windows.windowed_counts(df.repartition(parts), ["key"], 60_000, 10_000).collect())
    assert a == b


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(min_value=0, max_value=50), min_size=1, max_size=40),
       block=st.sampled_from([1, 3, 10, 1000]))
def test_blocked_running_max_equals_plain_running_max(spark, values, block):
    df = spark.createDataFrame([(i * 7, v) for i, v in enumerate(values)], "o long, v long")
    got = [r["m"] for r in running.running_max(df, "o", "v", "m", block=block).orderBy("o").collect()]
    expect, peak = [], None
    for v in values:
        peak = v if peak is None else max(peak, v)
        expect.append(peak)
    assert got == expect
    strict = [r["m"] for r in running.running_max(df, "o", "v", "m", block=block, strict=True).orderBy("o").collect()]
    assert strict == [None] + expect[:-1]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [
    feeds.post_rate, feeds.rate_gauge, feeds.top_hashtags, feeds.top_users, feeds.top_languages, feeds.geo_posts,
    feeds.top_hashtags_approx, influence.influential_users, influence.retweet_tally, history.hashtag_totals,
    sentiment.sentiment_counts, sentiment.sentiment_counts_lexicon,
])
def test_batch_plans_stay_in_the_jvm(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


@pytest.mark.parametrize("fn", [feeds.post_rate, feeds.top_hashtags, feeds.windowed_user_counts,
                                history.hashtag_totals])
def test_counts_combine_before_the_first_shuffle(spark, sf001, fn):
    df = fn(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan()
    text = plan.toString()
    # The scan's rows are partially aggregated before any exchange moves them.
    first_exchange = text.rfind("Exchange")
    assert "HashAggregate" in text[first_exchange:]
    assert "partial_" in text[first_exchange:]
