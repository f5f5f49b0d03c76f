"""Influence leaderboard of original authors and the tallies behind it.

The leaderboard ranks verified original authors by the retweets their posts draw
per tweet and per million followers, per one-hour window advancing by 30 seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import scores
from postpulse.functions import time as tm
from postpulse.operators import ranking, tally, windows
from postpulse.sources import tables

INFLUENCE_WINDOW, INFLUENCE_HOP, INFLUENCE_TOP = "1 hour", "30 seconds", 30

LEADERBOARD_COLUMNS = ["screen_name", "nb_followers", "nb_tweets", "nb_rt", "indice_influence", "rt_moyen"]


def _scored(tallied: DataFrame, followers: str) -> DataFrame:
    return tallied.withColumn("nb_followers", F.col(followers)).withColumn(
        "indice_influence", scores.influence_index(F.col("nb_rt"), F.col("nb_tweets"), F.col("nb_followers"))
    ).withColumn("rt_moyen", scores.mean_retweets(F.col("nb_rt"), F.col("nb_tweets")))


def leaderboard_order() -> list:
    return [
        F.col("indice_influence").desc(),
        F.col("screen_name").asc(),
        F.col("nb_followers").asc(),
        F.col("nb_tweets").asc(),
        F.col("nb_rt").asc(),
    ]


def _board(ranked: DataFrame) -> DataFrame:
    return ranked.select("window_end", F.col("rank").cast("int").alias("rank"), *LEADERBOARD_COLUMNS)


def _cut_stretches(scored: DataFrame, n: int, size, hop) -> DataFrame:
    """Leaderboards per window, from scores that hold for stretches of windows."""
    place = F.struct((F.lit(0.0) - F.col("indice_influence")).alias("index"), "screen_name", "nb_followers", "nb_tweets", "nb_rt")
    return _board(ranking.top_n_of_stretches(scored, leaderboard_order(), place, n, tm.to_ms(size), tm.to_ms(hop)))


def retweet_tally_rows(posts: DataFrame, size=INFLUENCE_WINDOW, hop=INFLUENCE_HOP, ordered=True) -> DataFrame:
    """Tally for every original author (verified or not), author = whole profile."""
    t = tally.retweet_tally(posts, size, hop, identity="profile", verified_only=False, ordered=ordered)
    return t.select("window_end", *tally.PROFILE_FIELDS, "nb_tweets", "nb_rt")


def influence_scores_rows(posts: DataFrame, size=INFLUENCE_WINDOW, hop=INFLUENCE_HOP, ordered=True) -> DataFrame:
    """Scores of every verified original author profile per window, before the cut."""
    scored = _scored(tally.tally_stretches(posts, size, hop, verified_only=True, ordered=ordered), "followers_count")
    return windows.each_window(scored, tm.to_ms(hop)).select("window_end", "screen_name", "profile_image_url", *LEADERBOARD_COLUMNS[1:])


def influential_users_of_panes(panes: DataFrame, n=INFLUENCE_TOP) -> DataFrame:
    """Leaderboards of closed windows, from the pane counts that a stream emits for them."""
    scored = _scored(tally.tally_of_panes(panes, tm.to_ms(INFLUENCE_HOP)), "followers_count")
    return _cut_stretches(scored, n, INFLUENCE_WINDOW, INFLUENCE_HOP)


def influential_users_rows(posts: DataFrame, size=INFLUENCE_WINDOW, hop=INFLUENCE_HOP,
                           n=INFLUENCE_TOP, ordered=True) -> DataFrame:
    t = tally.tally_stretches(posts, size, hop, verified_only=True, ordered=ordered)
    return _cut_stretches(_scored(t, "followers_count"), n, size, hop)


def influence_by_screen_name_rows(posts: DataFrame, size=INFLUENCE_WINDOW, hop=INFLUENCE_HOP,
                                  n=INFLUENCE_TOP) -> DataFrame:
    """Leaderboard with authors identified by screen name; followers of the last row."""
    t = tally.tally_stretches(posts, size, hop, identity="screen_name", verified_only=True)
    return _cut_stretches(_scored(t, "nb_followers"), n, size, hop)


def influence_leaderboard_total_rows(posts: DataFrame, n=INFLUENCE_TOP) -> DataFrame:
    """Leaderboard over the whole input as a single window.

    The cut is a global top-k (each partition keeps its first n, then they merge),
    so no task ever holds all authors.
    """
    t = tally.retweet_tally(posts, None, None, identity="profile", verified_only=True, ordered=True)
    scored = _scored(t, "followers_count")
    return ranking.top_n_global(scored, leaderboard_order(), n).select(
        F.col("rank").cast("int").alias("rank"), *LEADERBOARD_COLUMNS
    )


def retweet_tally(spark: SparkSession, folder: str) -> DataFrame:
    return retweet_tally_rows(tables.read_posts(spark, folder))


def retweet_tally_originals_only(spark: SparkSession, folder: str) -> DataFrame:
    return retweet_tally_rows(tables.read_posts(spark, folder), ordered=False)


def influence_scores(spark: SparkSession, folder: str) -> DataFrame:
    return influence_scores_rows(tables.read_posts(spark, folder))


def influential_users(spark: SparkSession, folder: str) -> DataFrame:
    return influential_users_rows(tables.read_posts(spark, folder))


def influential_users_originals_only(spark: SparkSession, folder: str) -> DataFrame:
    return influential_users_rows(tables.read_posts(spark, folder), ordered=False)


def influence_by_screen_name(spark: SparkSession, folder: str) -> DataFrame:
    return influence_by_screen_name_rows(tables.read_posts(spark, folder))


def influence_leaderboard_total(spark: SparkSession, folder: str) -> DataFrame:
    return influence_leaderboard_total_rows(tables.read_posts(spark, folder))
