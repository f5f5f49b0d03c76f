"""Tweet and retweet tally per original author and window.

A post is credited to its *original author*: the retweeted post's author for a
retweet, otherwise the poster.  Its *root* is the retweeted id for a retweet and its
own id otherwise.  Per window, author and root, with rows ordered by
(event_time, id): ``o`` originals, ``r`` retweets and ``e`` retweets ordered before
the first original (all of them if there is none).  Then

* ordered tally:     nb_tweets = sum(o + e), nb_rt = sum(r where o > 0)
* originals only:    nb_tweets = sum(o),     nb_rt = sum(r where o > 0)

Plan, designed so that no group of raw rows is bounded only by the data size:

1. Rows are reduced to panes of gcd(size, hop): per (author, root, pane) the counts
   o, r and the pane-local ``early`` (retweets before the pane's first original).  Rows
   are put in order only within slices of a few milliseconds, so a viral root is split by time.
2. What a root adds to its author's tally changes only at windows where one of its panes enters
   or leaves.  With prefix(p) the retweets of the root before pane p, prefix(p) + early(p) is
   non-decreasing over the panes holding an original; hence
   e = (prefix + early) of the first such pane still in the window - retweets that have left it.
3. The changes are summed per author and window end, then added up in order of time.  That gives
   stretches of neighbouring windows with one tally (``windows.stretches``).  They become one row per
   window last, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse import schema as S
from postpulse.functions import time as tm
from postpulse.operators import windows

PROFILE_FIELDS = ["screen_name", "verified", "followers_count", "profile_image_url"]
TOTAL_PANE_MS = 60_000
SLICE_MS = 10  # rows of one root are put in order only within so many milliseconds


def credited_rows(posts: DataFrame, identity: str = "profile", verified_only: bool = False) -> DataFrame:
    """Rows that the tally reads, with the original author's identity and the root.

    Dropped: null is_retweet; retweets without retweeted or retweeted.id; null
    authors or screen names; with ``verified_only`` also authors not verified or
    with a null follower count.
    """
    is_rt = F.col("is_retweet")
    author = F.when(is_rt, F.col("retweeted.user")).otherwise(F.col("user"))
    root = F.when(is_rt, F.col("retweeted.id")).otherwise(F.col("id"))
    kept = posts.where(
        is_rt.isNotNull() & (~is_rt | (F.col("retweeted").isNotNull() & F.col("retweeted.id").isNotNull()))
    ).select(author.alias("_a"), root.alias("root"), "event_time", "id", is_rt.alias("is_rt"))
    cond = F.col("_a").isNotNull() & F.col("_a.screen_name").isNotNull()
    if verified_only:
        cond = cond & F.coalesce(F.col("_a.verified"), F.lit(False)) & F.col("_a.followers_count").isNotNull()
    kept = kept.where(cond)
    if identity == "profile":
        fields = [F.col("_a." + k).alias(k) for k in PROFILE_FIELDS]
    elif identity == "screen_name":
        fields = [F.col("_a.screen_name").alias("screen_name"),
                  F.col("_a.followers_count").alias("_followers")]
    else:
        raise ValueError(f"unknown identity {identity!r}")
    return kept.select(*fields, "root", "event_time", "id", "is_rt")


def identity_keys(identity: str) -> list[str]:
    return list(PROFILE_FIELDS) if identity == "profile" else ["screen_name"]


def _panes_by_slices(rows: DataFrame, pane: list[str], aggs: list[Column]) -> DataFrame:
    """``aggs`` per pane of a root, with ``early``: its retweets before its first original.

    Rows are put in order only within short slices of time, so the rows of a viral post spread over
    many tasks.  What remains of a pane is one row per slice, however many rows arrive.
    """
    orig = ~F.col("is_rt")
    slice_of = [*pane, "_slice"]
    rows = rows.withColumn("_slice", tm.floor_to(tm.epoch_ms("event_time"), SLICE_MS))
    rows = rows.withColumn("_fo", F.min(F.when(orig, F.col("_ord"))).over(Window.partitionBy(*slice_of)))
    early = F.count_if(F.col("is_rt") & (F.col("_fo").isNull() | (F.col("_ord") < F.col("_fo"))))
    slices = rows.groupBy(*slice_of).agg(*aggs, early.alias("early"))
    slices = slices.withColumn(
        "_first", F.min(F.when(F.col("o") > 0, F.col("_slice"))).over(Window.partitionBy(*pane))
    )
    # Slices after the first original have none; slices before it hold retweets only, all early.
    counted = F.when(F.col("_first").isNull() | (F.col("_slice") <= F.col("_first")), F.col("early")).otherwise(0)
    last = [F.max("last").alias("last")] if "last" in slices.columns else []
    return slices.groupBy(*pane).agg(
        F.sum("o").alias("o"), F.sum("r").alias("r"), F.sum(counted).alias("early"), *last
    )


def _panes(posts: DataFrame, pane_ms: int, identity: str, verified_only: bool, ordered: bool) -> DataFrame:
    """o, r[, early, tweets_before][, last] per author, root and pane.

    ``tweets_before``, of panes with an original, counts the root's retweets before it in the whole history.
    """
    keys = identity_keys(identity)
    rows = credited_rows(posts, identity, verified_only)
    us = tm.epoch_us("event_time")
    rows = rows.withColumn("pane", tm.floor_to(tm.epoch_ms("event_time"), pane_ms)).withColumn(
        "_ord", F.struct(us.alias("us"), F.col("id"))
    )
    aggs = [F.count_if(~F.col("is_rt")).alias("o"), F.count_if(F.col("is_rt")).alias("r")]
    if identity == "screen_name":
        aggs.append(F.max(F.struct(us.alias("us"), F.col("id"), F.col("_followers").alias("f"))).alias("last"))
    pane = ["root", *keys, "pane"]
    if not ordered:
        return rows.groupBy(*pane).agg(*aggs)
    before = Window.partitionBy("root", *keys).orderBy("pane").rowsBetween(Window.unboundedPreceding, -1)
    tweets_before = F.coalesce(F.sum("r").over(before), F.lit(0)) + F.col("early")
    return _panes_by_slices(rows, pane, aggs).withColumn("tweets_before", F.when(F.col("o") > 0, tweets_before))


def tally_stretches(
    posts: DataFrame, size="1 hour", hop="30 seconds", identity: str = "profile", verified_only: bool = False, ordered: bool = True
) -> DataFrame:
    """The tally of ``retweet_tally``, with one row for neighbouring windows in which an author's is the same.

    ``first_end`` and ``last_end`` are the ends of the first and the last of these windows.
    """
    keys, size_ms, hop_ms = identity_keys(identity), tm.to_ms(size), tm.to_ms(hop)
    panes = _panes(posts, tm.pane_size(size_ms, hop_ms), identity, verified_only, ordered)
    last = [c for c in panes.columns if c == "last"]
    enters, leaves = tm.first_window_end(F.col("pane"), size_ms, hop_ms), tm.last_window_end(F.col("pane"), size_ms, hop_ms) + F.lit(hop_ms)
    changes = _changes(panes, keys, enters, leaves, ordered, last)
    found = windows.stretches(changes, keys, ["nb_tweets", "nb_rt"], "rows", hop_ms, last)
    return found.withColumn("nb_followers", F.col("last.f")).drop("last") if last else found


def _changes(panes: DataFrame, keys: list[str], enters: Column, leaves: Column, ordered: bool, last: list[str]) -> DataFrame:
    """By how much each root changes its author's tally, at the window ends where a pane enters or leaves."""
    entering = {"window_end": enters, "o": F.col("o"), "r": F.col("r")} | {c: F.col(c) for c in last}
    leaving = {"window_end": leaves, "o": -F.col("o"), "r": -F.col("r")} | {c: F.lit(None).cast(panes.schema[c].dataType) for c in last}
    if ordered:
        entering |= {"left": F.lit(0).cast("long"), "tweets_before": F.lit(None).cast("long")}
        leaving |= {"left": F.col("r"), "tweets_before": F.col("tweets_before")}
    both = F.array(*(F.struct(*(value.alias(name) for name, value in event.items())) for event in (entering, leaving)))
    events = panes.where(enters < leaves).select("root", *keys, F.inline(both))

    # Events of one window end count together.  The root comes first, because numbers sort faster than names.
    root = Window.partitionBy("root", *keys)
    in_time = root.orderBy("window_end")
    upto = in_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    originals, retweets = F.sum("o").over(upto), F.sum("r").over(upto)
    early = []
    if ordered:
        later = root.orderBy(F.desc("window_end")).rangeBetween(Window.unboundedPreceding, -1)
        events = events.withColumn("_first", F.min("tweets_before").over(later))
        early = [(F.col("_first") - F.sum("left").over(upto)).alias("early")]
    held = events.select("root", *keys, "window_end", (F.col("o") + F.col("r")).alias("rows"), *last, originals.alias("o"), retweets.alias("r"), *early)
    present = F.col("o") > 0
    tweets = F.when(present, F.col("o") + F.col("early")).otherwise(F.col("r")) if ordered else F.col("o")
    held = held.withColumn("nb_tweets", tweets).withColumn("nb_rt", F.when(present, F.col("r")).otherwise(0))
    change = [(F.col(c) - F.lag(c, 1, 0).over(in_time)).alias(c) for c in ("nb_tweets", "nb_rt")]
    return held.select(*keys, "window_end", "rows", *last, *change)


def retweet_tally(
    posts: DataFrame,
    size="1 hour",
    hop="30 seconds",
    identity: str = "profile",
    verified_only: bool = False,
    ordered: bool = True,
) -> DataFrame:
    """(window_end, *author keys, nb_tweets, nb_rt[, nb_followers]) per window and author.

    ``size=None`` tallies the whole input as one window (window_end is null).
    ``identity='screen_name'`` identifies authors by name alone and adds
    nb_followers, the follower count of the name's last row in the window.
    """
    if size is not None:
        return windows.each_window(tally_stretches(posts, size, hop, identity, verified_only, ordered), tm.to_ms(hop))

    keys = identity_keys(identity)
    panes = _panes(posts, TOTAL_PANE_MS, identity, verified_only, ordered)
    last = [F.max(c).alias(c) for c in panes.columns if c == "last"]
    first = [F.min("tweets_before").alias("early")] if ordered else []
    roots = panes.groupBy("root", *keys).agg(F.sum("o").alias("o"), F.sum("r").alias("r"), *first, *last)
    tweets = F.col("o") + F.coalesce("early", "r") if ordered else F.col("o")
    tallied = roots.groupBy(*keys).agg(
        F.sum(tweets).alias("nb_tweets"), F.sum(F.when(F.col("o") > 0, F.col("r")).otherwise(0)).alias("nb_rt"), *last
    )
    followers = [F.col("last.f").alias("nb_followers")] if last else []
    return tallied.select(F.lit(None).cast("long").alias("window_end"), *keys, "nb_tweets", "nb_rt", *followers)


def tally_of_panes(panes: DataFrame, hop_ms: int) -> DataFrame:
    """The ordered tally of ``tally_stretches`` per author profile, from the pane counts of closed windows.

    ``panes`` has first_end, last_end, author (a profile as JSON), root, pane, o, r and early, as
    ``streaming.open_posts`` emits them.
    """
    before = Window.partitionBy("root", "author").orderBy("pane").rowsBetween(Window.unboundedPreceding, -1)
    tweets_before = F.coalesce(F.sum("r").over(before), F.lit(0)) + F.col("early")
    panes = panes.withColumn("tweets_before", F.when(F.col("o") > 0, tweets_before))
    changes = _changes(panes, ["author"], F.col("first_end"), F.col("last_end") + F.lit(hop_ms), True, [])
    found = windows.stretches(changes, ["author"], ["nb_tweets", "nb_rt"], "rows", hop_ms)
    return found.withColumn("a", F.from_json("author", S.USER)).select("first_end", "last_end", "a.*", "nb_tweets", "nb_rt")
