"""Estimated top-N per window: error and coverage bounds against exact counts."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.plans import feeds
from postpulse.sources import tables


def _check_bounds(approx_rows, exact_counts, entity, n):
    exact = {}
    for r in exact_counts:
        exact.setdefault(r["window_end"], {})[r[entity]] = r["count"]
    got = {}
    for r in approx_rows:
        got.setdefault(r["window_end"], []).append((r["rank"], r[entity], r["count"]))
    assert set(got) == set(exact), "every window with an occurrence has rows"
    for w, counts in exact.items():
        total = sum(counts.values())
        rows = sorted(got[w])
        assert len(rows) <= n
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
        names = [r[1] for r in rows]
        assert len(names) == len(set(names))
        for _, name, est in rows:
            assert abs(est - counts.get(name, 0)) <= 0.001 * total
        ordered = sorted(counts.values(), reverse=True)
        nth = ordered[n - 1] if len(ordered) >= n else 0
        for name, c in counts.items():
            if c > nth + 0.002 * total:
                assert name in names, (w, name)
        keyed = [(-r[2], r[1]) for r in rows]
        assert keyed == sorted(keyed)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_hashtags_within_bounds(spark, request, folder):
    posts = tables.read_posts(spark, request.getfixturevalue(folder))
    approx = feeds.top_hashtags_approx_rows(posts).collect()
    exact = feeds.windowed_hashtag_counts_rows(posts).collect()
    _check_bounds(approx, exact, "hashtag", 20)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_users_within_bounds(spark, request, folder):
    posts = tables.read_posts(spark, request.getfixturevalue(folder))
    approx = feeds.top_users_approx_rows(posts).collect()
    exact = feeds.windowed_user_counts_rows(posts).collect()
    _check_bounds(approx, exact, "user_name", 20)


def test_small_sketch_still_finds_heavy_hitters(spark):
    # Made-up skewed stream: one heavy name, a few medium ones, many singletons.
    rows = [("heavy",)] * 3000 + [(f"m{i}",) for i in range(10) for _ in range(200)] + [(f"s{i}",) for i in range(5000)]
    df = spark.createDataFrame(rows, "user_name string").withColumn(
        "event_time", F.lit("2025-06-14 08:00:00").cast("timestamp"))
    from postpulse.operators import sketches
    out = sketches.approx_top_n(df, "user_name", "10 seconds", "10 seconds", 5, max_tracked=2048).collect()
    names = [r["user_name"] for r in sorted(out, key=lambda r: r["rank"])]
    assert names[0] == "heavy"
    total = 3000 + 2000 + 5000
    heavy = [r["count"] for r in out if r["user_name"] == "heavy"][0]
    assert abs(heavy - 3000) <= 0.002 * total


def test_exact_counts_when_the_sketch_holds_every_item(spark, sf001):
    # Counts are exact; names may differ only among items tied at the window's cut.
    posts = tables.read_posts(spark, sf001)

    def by_window(rows):
        out = {}
        for r in rows:
            out.setdefault(r["window_end"], []).append((r["rank"], r["count"], r["hashtag"]))
        return {w: sorted(v) for w, v in out.items()}

    approx = by_window(feeds.top_hashtags_approx_rows(posts).collect())
    exact = by_window(feeds.top_hashtags_rows(posts).collect())
    assert approx.keys() == exact.keys()
    for w in exact:
        assert [c for _, c, _ in approx[w]] == [c for _, c, _ in exact[w]]
        cut = exact[w][-1][1]
        assert [h for _, c, h in approx[w] if c > cut] == [h for _, c, h in exact[w] if c > cut]



@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    ms=st.lists(st.tuples(st.integers(0, 400_000), st.sampled_from(["a", "b", "c", "d", "e"])), min_size=1,
                max_size=80),
    shape=st.sampled_from([(60_000, 10_000), (30_000, 20_000), (100_000, 5_000), (20_000, 20_000)]),
)
def test_block_decomposition_counts_each_pane_once(spark, ms, shape):
    from postpulse.operators import ranking, sketches, windows

    size, hop = shape
    rows = [(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=t), k) for t, k in ms]
    df = spark.createDataFrame(rows, "event_time timestamp, user_name string")
    approx = sorted(tuple(r) for r in sketches.approx_top_n(df, "user_name", size, hop, 3).collect())
    counts = windows.windowed_counts(df, ["user_name"], size, hop)
    exact = ranking.top_n(counts, ["window_end"], [F.col("count").desc(), F.col("user_name").asc()], 3)
    expected = sorted(tuple(r) for r in exact.select("window_end", F.col("rank").cast("int"), "user_name",
                                                     "count").collect())
    assert approx == expected


def test_a_window_of_equally_rare_names_is_kept(spark):
    from postpulse.operators.sketches import approx_top_n

    rows = spark.range(60_000).selectExpr("timestamp'2025-06-14 08:00:01' AS event_time", "concat('name', id) AS name")
    found = approx_top_n(rows, "name", "10 seconds", "10 seconds", 20).collect()
    assert found and all(r["name"].startswith("name") and 1 <= r["count"] < 60 for r in found)
