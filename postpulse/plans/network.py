"""What connects hashtags and accounts over the whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.operators import sentiment as sn
from postpulse.plans.sentiment import labels_of_replies
from postpulse.session import stored
from postpulse.sources import tables

DAMPING = 0.85
TOLERANCE = 1e-6  # largest relative step of an account's influence at which the ranking stops


def _hashtags_of_posts(posts: DataFrame) -> DataFrame:
    """(id, hashtag): each lower-cased hashtag once per post, however often the post was delivered."""
    used = posts.select("id", F.explode("hashtags").alias("hashtag")).where(F.col("hashtag").isNotNull())
    return used.select("id", F.lower("hashtag").alias("hashtag")).distinct()


def hashtag_sentiment_rows(posts: DataFrame, replies: DataFrame) -> DataFrame:
    """Positive and negative English posts per hashtag, by the scorer's recorded replies."""
    labelled = labels_of_replies(replies).where(F.col("label").isNotNull())
    counts = _hashtags_of_posts(sn.english_rows(posts)).join(labelled, "id").groupBy("hashtag").agg(
        F.count_if(F.col("label") == "positive").alias("positive"),
        F.count_if(F.col("label") == "negative").alias("negative"),
    )
    return counts.withColumn("negative_share", F.col("negative") / (F.col("positive") + F.col("negative")))


def related_hashtags_rows(posts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` hashtags that share most posts with each hashtag.

    Posts with the same set of hashtags are counted first, so an account that repeats its hashtags
    adds one set.  Pairs arise only within a post's own set.
    """
    sets = _hashtags_of_posts(posts).groupBy("id").agg(F.sort_array(F.collect_set("hashtag")).alias("tags"))
    counted = sets.groupBy("tags").agg(F.count(F.lit(1)).alias("posts"))
    one = counted.select("tags", "posts", F.explode("tags").alias("hashtag"))
    totals = one.groupBy("hashtag").agg(F.sum("posts").alias("_all"))
    pairs = one.select("hashtag", "posts", F.explode("tags").alias("related")).where("hashtag != related")
    shared = pairs.groupBy("hashtag", "related").agg(F.sum("posts").alias("posts"))
    order = Window.partitionBy("hashtag").orderBy(F.desc("posts"), "related")
    top = shared.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return top.join(totals, "hashtag").select(
        "hashtag", "rank", "related", "posts", (F.col("posts") / F.col("_all")).alias("share")
    )


def retweet_links(posts: DataFrame) -> DataFrame:
    """(retweeter, author, weight): how many different posts of ``author`` the retweeter passed on."""
    retweets = posts.where("is_retweet").select(
        F.col("user.screen_name").alias("retweeter"), F.col("retweeted.user.screen_name").alias("author"),
        F.col("retweeted.id").alias("post"),
    )
    known = retweets.where("post IS NOT NULL AND retweeter != author").distinct()
    return known.groupBy("retweeter", "author").agg(F.count(F.lit(1)).alias("weight"))


def retweet_influence_rank_rows(posts: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """PageRank of the accounts in the retweet network: (screen_name, influence, retweeters).

    Accounts that retweet nobody spread their influence evenly over all.  That adds the same amount
    to every account, so influence is proportional to the solution without it: each account starts
    with 1 and passes ``damping`` of what arrives on to those it retweets.  Each round passes on only
    what arrived in the round before, and is written so that a lost executor repeats one round.
    Nothing arrives at accounts that only retweet others, so they and their links leave after the first round.
    """
    links = stored(retweet_links(posts), "retweet-links")
    given = links.groupBy("retweeter").agg(F.sum("weight").alias("given"))
    shares = stored(links.join(given, "retweeter").select(
        "retweeter", "author", (F.lit(damping) * F.col("weight") / F.col("given")).alias("share")
    ), "retweet-shares")
    first = shares.groupBy(F.col("author").alias("screen_name")).agg(F.sum("share").alias("arrived"))
    state = stored(first.select("screen_name", (1 + F.col("arrived")).alias("influence"), "arrived"), "influence")
    retweeted = state.select("screen_name")
    only_retweet = links.select(F.col("retweeter").alias("screen_name")).distinct().join(retweeted, "screen_name", "left_anti")
    shares = stored(shares.join(retweeted, F.col("retweeter") == F.col("screen_name"), "left_semi"), "retweet-shares")
    while not state.where(F.col("arrived") > tolerance * F.col("influence")).isEmpty():
        sent = state.where("arrived > 0").join(shares, F.col("screen_name") == F.col("retweeter")).select(
            F.col("author").alias("screen_name"), (F.col("arrived") * F.col("share")).alias("arrived")
        )
        arrivals = sent.select("screen_name", F.col("arrived").alias("influence"), "arrived")
        before = state.select("screen_name", "influence", F.lit(0.0).alias("arrived"))
        state = stored(before.unionByName(arrivals).groupBy("screen_name").agg(
            F.sum("influence").alias("influence"), F.sum("arrived").alias("arrived")), "influence")
    state = stored(state.select("screen_name", "influence").unionByName(only_retweet.withColumn("influence", F.lit(1.0))), "influence")
    retweeters = links.groupBy(F.col("author").alias("screen_name")).agg(F.count(F.lit(1)).alias("retweeters"))
    total = state.agg(F.sum("influence")).first()[0]
    return state.join(retweeters, "screen_name", "left").select(
        "screen_name", (F.col("influence") / F.lit(total).cast("double")).alias("influence"),
        F.coalesce("retweeters", F.lit(0)).cast("long").alias("retweeters"),
    )


def hashtag_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return hashtag_sentiment_rows(tables.read_posts(spark, folder), tables.read_sentiment_replies(spark, folder))


def related_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    return related_hashtags_rows(tables.read_posts(spark, folder))


def retweet_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    return retweet_influence_rank_rows(tables.read_posts(spark, folder))
