"""Dashboard messages: ``label``, ``key`` and a JSON ``value`` of the form
``{"label": ..., "data": ...}`` for each feed.

Keys are what the dashboard expects: windowed feeds use UTF-8 text followed by the
window start as 8 big-endian bytes ('tweets' for the rate, 'all' for the gauge and
the top lists, 'en' for sentiment); the influence feed uses the window end alone;
map markers keep the post's record key.  The builders work on batch and streaming
frames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import keys as k

TWEET_COUNT = "tweet-count"
TWEET_COUNT_GAUGE = "tweet-count-gauge"
HASHTAG_COUNT = "hashtag-count"
USER_COUNT = "user-count"
LANGUAGE_COUNT = "language-count"
INFLUENCIAL_USERS = "influencial-users"
SENTIMENT_ANALYSIS = "sentiment-analysis"
TWEET_LOCATION = "tweet-location"

MESSAGE_COLUMNS = ["label", "key", "value"]


def envelope(label: str, data: Column) -> Column:
    return F.to_json(F.struct(F.lit(label).alias("label"), data.alias("data")))


def _message(df: DataFrame, label: str, key: Column, data: Column) -> DataFrame:
    return df.select(F.lit(label).alias("label"), key.alias("key"), envelope(label, data).alias("value"))


def rate_messages(rows: DataFrame, size_ms: int) -> DataFrame:
    """From (window_end, ratio): [{ratio, timestamp}] keyed 'tweets' + window start."""
    data = F.array(F.struct(F.col("ratio"), F.col("window_end").alias("timestamp")))
    return _message(rows, TWEET_COUNT, k.windowed_key("tweets", F.col("window_end") - F.lit(size_ms)), data)


def gauge_messages(rows: DataFrame, size_ms: int) -> DataFrame:
    """From (window_end, ratio, max): [{ratio, timestamp, max}] keyed 'all' + window start."""
    data = F.array(F.struct(F.col("ratio"), F.col("window_end").alias("timestamp"), F.col("max")))
    return _message(rows, TWEET_COUNT_GAUGE, k.windowed_key("all", F.col("window_end") - F.lit(size_ms)), data)


def top_messages(arrays: DataFrame, label: str, size_ms: int, top_col: str = "top") -> DataFrame:
    """From (window_end, top: array of entries in rank order): the entries as data."""
    return _message(arrays, label, k.windowed_key("all", F.col("window_end") - F.lit(size_ms)), F.col(top_col))


def influence_messages(arrays: DataFrame, top_col: str = "top") -> DataFrame:
    """From (window_end, top): leaderboard entries with rt_moyen published floored."""
    entries = F.transform(
        F.col(top_col),
        lambda e: F.struct(
            e["screen_name"].alias("screen_name"),
            e["nb_followers"].alias("nb_followers"),
            e["nb_tweets"].alias("nb_tweets"),
            e["nb_rt"].alias("nb_rt"),
            e["indice_influence"].alias("indice_influence"),
            F.floor(e["rt_moyen"]).cast("double").alias("rt_moyen"),
        ),
    )
    return _message(arrays, INFLUENCIAL_USERS, k.long_be_bytes(F.col("window_end")), entries)


def sentiment_messages(rows: DataFrame, size_ms: int) -> DataFrame:
    """From (window_end, positive, negative): [{positive, negative, timestamp}] keyed 'en' + start."""
    data = F.array(F.struct(F.col("positive"), F.col("negative"), F.col("window_end").alias("timestamp")))
    return _message(rows, SENTIMENT_ANALYSIS, k.windowed_key("en", F.col("window_end") - F.lit(size_ms)), data)


def location_messages(markers: DataFrame) -> DataFrame:
    """From geo rows (key, lat, lng, text, screen_name, photo): one object per marker."""
    data = F.struct("lat", "lng", "text", "screen_name", "photo")
    return _message(markers, TWEET_LOCATION, F.col("key"), data)


def ranked_to_arrays(ranked: DataFrame, fields: list[str], group: str = "window_end", rank_col: str = "rank",
                     top_col: str = "top") -> DataFrame:
    """Batch: gather ranked rows (at most N per group) into one rank-ordered array per group."""
    gathered = ranked.groupBy(group).agg(
        F.array_sort(F.collect_list(F.struct(F.col(rank_col).alias("_rank"), *[F.col(f) for f in fields]))).alias("_a")
    )
    return gathered.select(group, F.transform("_a", lambda e: F.struct(*[e[f].alias(f) for f in fields])).alias(top_col))
