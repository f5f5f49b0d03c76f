"""Retweet tally and influence leaderboards against their reference SQL and
hand-traced cases."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from postpulse import schema as S
from postpulse.operators import ranking, tally
from postpulse.plans import influence
from postpulse.sources import tables
from tests.helpers import assert_same_rows

SCORE_COLS = ["indice_influence", "rt_moyen"]
CASES = {
    "retweet_tally": (influence.retweet_tally, []),
    "retweet_tally_originals_only": (influence.retweet_tally_originals_only, []),
    "influence_scores": (influence.influence_scores, SCORE_COLS),
    "influential_users": (influence.influential_users, SCORE_COLS),
    "influential_users_originals_only": (influence.influential_users_originals_only, SCORE_COLS),
    "influence_by_screen_name": (influence.influence_by_screen_name, SCORE_COLS),
    "influence_leaderboard_total": (influence.influence_leaderboard_total, SCORE_COLS),
}


T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
AUTHOR = ("alice", True, 1000, "https://img.invalid/a.png")


def _post(i, ms, rid=None, author=AUTHOR, poster=("bob", False, 5, None)):
    """A made-up post: an original by ``author`` or, with ``rid``, a retweet of ``rid``."""
    t = T0 + dt.timedelta(milliseconds=ms)
    if rid is None:
        return (i, t, "x", "en", False, author, None, [], None, None, 0, i)
    return (i, t, "RT x", "en", True, poster, (rid, author), [], None, None, 0, i)


def _tally(spark, rows, ordered=True, identity="profile"):
    df = spark.createDataFrame(rows, S.POSTS)
    out = tally.retweet_tally(df, None, None, identity=identity, ordered=ordered).collect()
    return {(r["screen_name"]): (r["nb_tweets"], r["nb_rt"]) for r in out}


# Arrival orders of one original O1 (id 1) and its retweets R1 (ids 10, 11), R9 (id 20,
# retweet of an absent post 9); all within one window, event times in arrival order.
TRACES = {
    "O1": ([_post(1, 0)], (1, 0), (1, 0)),
    "O1 R1 R1": ([_post(1, 0), _post(10, 10, 1), _post(11, 20, 1)], (1, 2), (1, 2)),
    "R1 O1": ([_post(10, 0, 1), _post(1, 10)], (2, 1), (1, 1)),
    "R9 R9": ([_post(20, 0, 9), _post(21, 10, 9)], (2, 0), (0, 0)),
    "R1 O1 R1 R9": ([_post(10, 0, 1), _post(1, 10), _post(11, 20, 1), _post(20, 30, 9)], (3, 2), (1, 2)),
    "O1 O1 R1": ([_post(1, 0), _post(1, 0), _post(10, 10, 1)], (2, 1), (2, 1)),
    "R1 | O1 across panes": ([_post(10, 0, 1), _post(1, 70_000), _post(11, 130_000, 1)], (2, 2), (1, 2)),
}


@pytest.mark.parametrize("trace", sorted(TRACES))
def test_hand_traced_tally(spark, trace):
    rows, ordered_expect, free_expect = TRACES[trace]
    assert _tally(spark, rows)["alice"] == ordered_expect
    assert _tally(spark, rows, ordered=False)["alice"] == free_expect


def test_profile_change_splits_author(spark):
    other = ("alice", True, 1001, "https://img.invalid/a.png")
    rows = [_post(1, 0), _post(10, 10, 1, author=other)]
    df = spark.createDataFrame(rows, S.POSTS)
    out = sorted(
        (r["followers_count"], r["nb_tweets"], r["nb_rt"])
        for r in tally.retweet_tally(df, None, None).collect()
    )
    assert out == [(1000, 1, 0), (1001, 1, 0)]


def test_sliding_windows_see_partial_histories(spark):
    # R1 at 0 s, O1 at 40 s, R1 at 70 s; 60 s windows every 30 s.
    rows = [_post(10, 0, 1), _post(1, 40_000), _post(11, 70_000, 1)]
    df = spark.createDataFrame(rows, S.POSTS)
    out = {
        r["window_end"]: (r["nb_tweets"], r["nb_rt"])
        for r in tally.retweet_tally(df, "60 seconds", "30 seconds").where(F.col("screen_name") == "alice").collect()
    }
    base = int(T0.timestamp() * 1000)
    assert out == {
        base + 30_000: (1, 0),   # [-30, 30): R1 alone
        base + 60_000: (2, 1),   # [0, 60): R1 before O1
        base + 90_000: (1, 1),   # [30, 90): O1 then R1
        base + 120_000: (1, 0),  # [60, 120): R1 alone
    }


def test_a_viral_post_keeps_its_order_across_slices(spark):
    # 600 retweets 1 ms apart in one pane; the original arrives at 250 ms, before the retweet of that time.
    rows = [_post(100 + ms, ms, 1) for ms in range(600)] + [_post(1, 250)]
    assert _tally(spark, rows)["alice"] == (251, 600)
    assert _tally(spark, rows, ordered=False)["alice"] == (1, 600)


@pytest.mark.parametrize("ordered", [True, False])
def test_nothing_is_shuffled_once_per_window(spark, sf001, ordered):
    rows = influence.retweet_tally_rows(tables.read_posts(spark, sf001), ordered=ordered)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    steps = re.findall(r"Exchange|Generate explode", plan)
    assert steps[:2] == ["Generate explode", "Exchange"]  # the last step stands first


@pytest.mark.parametrize("size,hop,ordered", [
    ("1 hour", "30 seconds", True), ("1 hour", "30 seconds", False), ("50 seconds", "20 seconds", True),
    ("1 minute", "1 minute", True), ("10 seconds", "25 seconds", True),
])
def test_leaderboards_rank_all_scores(spark, sf001, size, hop, ordered):
    posts = tables.read_posts(spark, sf001)
    scores = influence.influence_scores_rows(posts, size, hop, ordered)
    ranked = ranking.top_n(scores, ["window_end"], influence.leaderboard_order(), 5).drop("profile_image_url")
    found = influence.influential_users_rows(posts, size, hop, 5, ordered)
    assert_same_rows(found.toPandas(), ranked.select(found.columns).toPandas())
