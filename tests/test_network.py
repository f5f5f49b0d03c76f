"""Related hashtags and hashtag sentiment against their reference SQL; influence against a dense solution."""

import numpy as np
import pytest

from postpulse.plans import network, sql
from postpulse.sources import tables
from tests.helpers import assert_same_rows, duck

CASES = {"related_hashtags": (network.related_hashtags, "share"), "hashtag_sentiment": (network.hashtag_sentiment, "negative_share")}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    query, share = CASES[name]
    expected = duck(path).execute(sql.text(name)).df()
    assert_same_rows(query(spark, path).toPandas(), expected, float_cols=[share])


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_influence_solves_the_network(spark, request, folder):
    path = request.getfixturevalue(folder)
    links = duck(path).execute("""
        SELECT "user".screen_name AS a, retweeted."user".screen_name AS b, count(DISTINCT retweeted.id) AS w
        FROM posts WHERE is_retweet AND retweeted.id IS NOT NULL AND a <> b GROUP BY ALL""").fetchall()
    names = sorted({x for a, b, _ in links for x in (a, b)})
    at = {name: i for i, name in enumerate(names)}
    flow = np.zeros((len(names), len(names)))
    for a, b, w in links:
        flow[at[b], at[a]] = w
    given = flow.sum(axis=0)
    flow = np.where(given > 0, flow / np.where(given > 0, given, 1), 1 / len(names))
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * flow, np.full(len(names), 0.15 / len(names)))
    got = network.retweet_influence_rank_rows(tables.read_posts(spark, path)).collect()
    assert sorted(r.screen_name for r in got) == names
    assert np.allclose([r.influence for r in got], [exact[at[r.screen_name]] for r in got], rtol=1e-4, atol=0)
    assert {r.screen_name: r.retweeters for r in got} == {n: sum(b == n for _, b, _ in links) for n in names}


def test_no_retweets_give_no_accounts(spark, sf0001):
    nothing = tables.read_posts(spark, sf0001).where("false")
    assert network.retweet_influence_rank_rows(nothing).isEmpty()


def test_accounts_that_only_retweet_leave_after_the_first_round(spark, monkeypatch):
    # Made-up accounts: a and b retweet each other, the others only retweet a.
    links = [("a", "b", 1), ("b", "a", 1), *((f"fan{i}", "a", 1) for i in range(5))]
    monkeypatch.setattr(network, "retweet_links", lambda posts: spark.createDataFrame(posts, "retweeter string, author string, weight long"))
    sizes, store = [], network.stored

    def stored(df, name):
        kept = store(df, name)
        if name == "influence":
            sizes.append(kept.count())
        return kept

    monkeypatch.setattr(network, "stored", stored)
    got = {r.screen_name: r.influence for r in network.retweet_influence_rank_rows(links).collect()}
    assert len(sizes) > 3 and set(sizes[:-1]) == {2} and sizes[-1] == 7
    a, b = np.linalg.solve([[1, -0.85], [-0.85, 1]], [1 + 5 * 0.85, 1])
    assert np.allclose([got["a"], got["b"], got["fan0"]], np.array([a, b, 1]) / (a + b + 5), rtol=1e-4)
