"""Small hand-traced cases of the feeds' semantics, on rows the tests build."""

import datetime as dt
import json

from pyspark.sql import functions as F

from postpulse import schema as S
from postpulse.plans import feeds, influence
from postpulse.streaming import messages as M
from postpulse.streaming import runner

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
BASE = int(T0.timestamp() * 1000)
VERIFIED = ("star", True, 1000, "https://img.invalid/star.png")
PLAIN = ("fan", False, 10, "https://img.invalid/fan.png")


def post(i, ms, user=PLAIN, lang="en", tags=(), rt_of=None, geo=None, text="made-up text"):
    """A made-up post; ``rt_of`` = (original id, original author) makes it a retweet."""
    t = T0 + dt.timedelta(milliseconds=ms)
    retweeted = None if rt_of is None else (rt_of[0], rt_of[1])
    return (i, t, text, lang, rt_of is not None, user, retweeted, list(tags), geo, None, 0, i)


def frame(spark, rows):
    return spark.createDataFrame(rows, S.POSTS)


def test_rate_window_edge(spark):
    rows = [post(i, i * 300) for i in range(14)] + [post(99, 5000)]
    got = [(r["window_end"] - BASE, r["count"], r["ratio"]) for r in
           feeds.post_rate_rows(frame(spark, rows)).orderBy("window_end").collect()]
    assert got == [(5000, 14, 2), (10000, 1, 0)]


def test_gauge_example(spark):
    rows = [post(1, 100), post(2, 200), post(3, 700), post(4, 2100)]
    got = [(r["window_end"] - BASE, r["ratio"], r["max"]) for r in
           feeds.rate_gauge_rows(frame(spark, rows)).orderBy("window_end").collect()]
    assert got == [(500, 2, 2), (1000, 3, 3), (1500, 1, 3), (2500, 1, 3), (3000, 1, 3)]


def test_hashtags_fold_case_and_count_every_occurrence(spark):
    rows = [post(1, 0, tags=["Spark", "spark"]), post(2, 0, tags=["SPARK", "data"]), post(3, 0, tags=[])]
    got = feeds.top_hashtags_rows(frame(spark, rows)).collect()
    windows = {r["window_end"] for r in got}
    assert len(windows) == 60
    assert {(r["hashtag"], r["count"], r["rank"]) for r in got} == {("spark", 3, 1), ("data", 1, 2)}


def test_tie_at_the_cut_keeps_the_first_names(spark):
    rows = [post(i, 0, tags=[f"t{i:02d}"]) for i in range(1, 22)]
    got = feeds.top_hashtags_rows(frame(spark, rows)).where(F.col("window_end") == BASE + 10_000).collect()
    assert sorted(r["hashtag"] for r in got) == [f"t{i:02d}" for i in range(1, 21)]


def test_user_names_are_case_sensitive_and_languages_skip_und(spark):
    rows = [post(1, 0, user=("Ab", False, 1, None), lang="en"), post(2, 0, user=("ab", False, 1, None), lang="en"),
            post(3, 0, lang="fr"), post(4, 0, lang="und")]
    users = {r["user_name"]: r["count"] for r in feeds.top_users_rows(frame(spark, rows)).collect()}
    assert users == {"Ab": 1, "ab": 1, "fan": 2}
    langs = {(r["lang"], r["count"]) for r in feeds.top_languages_rows(frame(spark, rows)).collect()}
    assert langs == {("en", 2), ("fr", 1)}


def test_verified_author_rules(spark):
    # An unverified account retweets a verified one: kept under the original author.
    # A verified account retweets an unverified one: dropped.
    rows = [post(10, 0, user=PLAIN, rt_of=(1, VERIFIED)), post(11, 0, user=VERIFIED, rt_of=(2, PLAIN))]
    got = influence.influence_scores_rows(frame(spark, rows)).collect()
    assert {r["screen_name"] for r in got} == {"star"}


def test_no_followers_scores_zero(spark):
    nobody = ("nobody", True, 0, None)
    rows = [post(1, 0, user=nobody), post(10, 10, user=PLAIN, rt_of=(1, nobody))]
    got = influence.influence_scores_rows(frame(spark, rows)).collect()
    assert {(r["indice_influence"], r["rt_moyen"]) for r in got} == {(0.0, 1.0)}


def test_location_message_keeps_coordinates_as_text(spark):
    rows = [post(1, 0, geo=(48.0, 2.35)), post(2, 0)]
    msgs = runner.batch_dashboard(frame(spark, rows), [M.TWEET_LOCATION]).collect()
    assert len(msgs) == 1
    data = json.loads(msgs[0]["value"])
    assert data["label"] == "tweet-location"
    assert data["data"]["lat"] == "48.0" and data["data"]["lng"] == "2.35"


def test_rate_message_shape_and_key(spark):
    rows = [post(i, i * 300) for i in range(14)]
    msg = runner.batch_dashboard(frame(spark, rows), [M.TWEET_COUNT]).collect()[0]
    assert json.loads(msg["value"]) == {"label": "tweet-count", "data": [{"ratio": 2, "timestamp": BASE + 5000}]}
    assert bytes(msg["key"]) == b"tweets" + BASE.to_bytes(8, "big")


def test_influence_message_floors_mean_retweets(spark):
    rows = [post(10, 0, rt_of=(1, VERIFIED)), post(1, 10, user=VERIFIED), post(11, 20, rt_of=(1, VERIFIED))]
    msgs = runner.batch_dashboard(frame(spark, rows), [M.INFLUENCIAL_USERS]).collect()
    entry = json.loads(msgs[0]["value"])["data"][0]
    # R1 O1 R1: 2 tweets, 2 retweets, mean 1.0; index 2 * 1e6 / (2 * 1000) = 1000.
    assert (entry["nb_tweets"], entry["nb_rt"], entry["rt_moyen"], entry["indice_influence"]) == (2, 2, 1.0, 1000.0)
    assert len(bytes(msgs[0]["key"])) == 8
