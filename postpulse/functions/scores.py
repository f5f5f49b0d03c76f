"""Influence scores of an author in a window."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def influence_index(nb_rt: Column, nb_tweets: Column, nb_followers: Column) -> Column:
    """Retweets per tweet per million followers: nb_rt * 1e6 / (nb_tweets * nb_followers), 0 if that is 0/0."""
    denom = nb_tweets.cast("double") * nb_followers.cast("double")
    return F.when(F.coalesce(denom, F.lit(0.0)) == 0.0, F.lit(0.0)).otherwise(
        nb_rt.cast("double") * F.lit(1e6) / denom
    )


def mean_retweets(nb_rt: Column, nb_tweets: Column) -> Column:
    """Retweets per tweet, 0 without tweets."""
    return F.when(F.coalesce(nb_tweets, F.lit(0)) == 0, F.lit(0.0)).otherwise(
        nb_rt.cast("double") / nb_tweets.cast("double")
    )
