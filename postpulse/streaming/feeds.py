"""The eight dashboard feeds, each as typed rows and as dashboard messages, for a
posts DataFrame that is either a batch over history or a watermarked stream.

Batch forms reuse the plans in ``postpulse.plans``; stream forms use window()
aggregations in append mode, so each window is published once, when the watermark
(event time minus the feed's grace) passes its end.  Feeds that rank entities keep panes
in their state, not windows (``closed``).  All panes of a window leave it in the micro-batch that closes
the window, and are ranked there (``rank``).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import time as tm
from postpulse.operators import sentiment, windows
from postpulse.plans import feeds as bf
from postpulse.plans import influence as inf
from postpulse.plans import sentiment as sp
from postpulse.session import stored
from postpulse.streaming.handover import Handover
from postpulse.streaming import gauge, live_replies, messages as M, open_counts, open_posts

REPLY_DELAY = "5 seconds"  # how late a scorer's reply may arrive in the stream of replies


@dataclass(frozen=True)
class Feed:
    label: str
    query: str
    grace_ms: int
    typed: Callable[..., DataFrame]
    messages: Callable[..., DataFrame]
    needs_replies: bool = False
    reach_ms: int = 0  # how far before a moment the windows open at it begin; 0 if none is open at a full hour


# ----------------------------------------------------------------------------- rate


def rate_typed(posts: DataFrame, **_) -> DataFrame:
    if not posts.isStreaming:
        return bf.post_rate_rows(posts)
    size_ms = tm.to_ms(bf.RATE_WINDOW)
    counts = windows.windowed_counts(posts.select("event_time"), [], size_ms, size_ms)
    return counts.select("window_end", "count", F.floor(F.col("count") / (size_ms // 1000)).cast("long").alias("ratio"))


def rate_messages(posts: DataFrame, **_) -> DataFrame:
    return M.rate_messages(rate_typed(posts), tm.to_ms(bf.RATE_WINDOW))


# ----------------------------------------------------------------------------- gauge


def gauge_typed(posts: DataFrame, handover: Handover | None = None, **_) -> DataFrame:
    """Windows with the running peak; after a ``handover`` the peak starts from the stored history's."""
    if not posts.isStreaming:
        return bf.rate_gauge_rows(posts)

    def counted(rows: DataFrame) -> DataFrame:
        counts = windows.windowed_counts(rows.select("event_time"), [], bf.GAUGE_WINDOW, bf.GAUGE_HOP)
        return counts.select("window_end", F.col("count").alias("ratio"))

    if handover is None:
        return gauge.running_peak_stream(counted(posts))
    before = counted(handover.history).where(F.col("window_end") <= handover.at_ms)
    return gauge.running_peak_stream(handover.published(counted(posts)), before)


def gauge_messages(posts: DataFrame, handover: Handover | None = None, **_) -> DataFrame:
    return M.gauge_messages(gauge_typed(posts, handover), tm.to_ms(bf.GAUGE_WINDOW))


# ----------------------------------------------------------------------------- ranked feeds


@dataclass(frozen=True)
class RankedFeed(Feed):
    """A feed of lists per window; ``typed`` and ``messages`` are its batch forms."""

    closed: Callable[[DataFrame], DataFrame] | None = None
    rank: Callable[[DataFrame], DataFrame] | None = None
    publish: Callable[[DataFrame], DataFrame] | None = None


def _ranked(label: str, query: str, grace_ms: int, typed, closed, rank, publish, size) -> RankedFeed:
    return RankedFeed(
        label, query, grace_ms, lambda posts, **_: typed(posts), lambda posts, **_: publish(typed(posts)),
        reach_ms=tm.to_ms(size), closed=closed, rank=rank, publish=publish,
    )


def _top_feed(label: str, query: str, grace_ms: int, entity: str, typed, rows, size, hop, n: int) -> RankedFeed:
    def closed(posts: DataFrame) -> DataFrame:
        return open_counts.closed_counts(rows(posts), entity, size, hop)

    def rank(panes: DataFrame) -> DataFrame:
        return bf.top_of_panes(panes, entity, size, hop, n)

    def publish(rows: DataFrame) -> DataFrame:
        return M.top_messages(M.ranked_to_arrays(rows, [entity, "count"]), label, tm.to_ms(size))

    return _ranked(label, query, grace_ms, typed, closed, rank, publish, size)


def _influence_feed() -> RankedFeed:
    def closed(posts: DataFrame) -> DataFrame:
        return open_posts.closed_panes(posts, inf.INFLUENCE_WINDOW, inf.INFLUENCE_HOP, verified_only=True)

    def publish(rows: DataFrame) -> DataFrame:
        return M.influence_messages(M.ranked_to_arrays(rows, inf.LEADERBOARD_COLUMNS))

    return _ranked(M.INFLUENCIAL_USERS, "influential_users", 1000, inf.influential_users_rows, closed,
                   inf.influential_users_of_panes, publish, inf.INFLUENCE_WINDOW)


# ----------------------------------------------------------------------------- sentiment


def sentiment_typed(posts: DataFrame, replies: DataFrame | None = None, scorer=None, **_) -> DataFrame:
    """Positive/negative English rows per window.

    Labels come from ``scorer`` (a function adding ``label`` to English rows: the word
    list, the trained model or a remote client, all applied row by row with no join)
    or, without one, from the scorer's ``replies`` joined on post id.  These are a stream of their
    own, or a table of recorded replies, which a stream of posts decodes once, when it starts.
    """
    if scorer is None and replies is not None and replies.isStreaming:
        late = replies.withWatermark("requested_at", REPLY_DELAY)
        return live_replies.live_sentiment_counts(posts, late, sp.SENTIMENT_WINDOW).select("window_end", "positive", "negative")
    if scorer is not None:
        labelled = scorer(sentiment.english_rows(posts).select("id", "event_time", "text"))
    elif replies is not None:
        labels = sp.labels_of_replies(replies)
        labelled = sp.label_posts(posts, stored(labels, "reply-labels") if posts.isStreaming else labels)
    else:
        raise ValueError("the sentiment feed needs a scorer or the recorded scorer replies")
    return sentiment.class_tally(labelled, sp.SENTIMENT_WINDOW).select("window_end", "positive", "negative")


def sentiment_messages(posts: DataFrame, replies: DataFrame | None = None, scorer=None, **_) -> DataFrame:
    return M.sentiment_messages(sentiment_typed(posts, replies, scorer), tm.to_ms(sp.SENTIMENT_WINDOW))


# ----------------------------------------------------------------------------- locations


def location_typed(posts: DataFrame, **_) -> DataFrame:
    return bf.geo_posts_rows(posts)


def location_messages(posts: DataFrame, **_) -> DataFrame:
    return M.location_messages(bf.geo_markers(posts, keep=["key"]))


FEEDS: dict[str, Feed] = {
    f.label: f
    for f in [
        Feed(M.TWEET_COUNT, "post_rate", 0, rate_typed, rate_messages),
        Feed(M.TWEET_COUNT_GAUGE, "rate_gauge", 0, gauge_typed, gauge_messages, reach_ms=tm.to_ms(bf.GAUGE_WINDOW)),
        _top_feed(M.HASHTAG_COUNT, "top_hashtags", 100, "hashtag", bf.top_hashtags_rows, bf.hashtag_rows, bf.HASHTAG_WINDOW, bf.HASHTAG_HOP, bf.HASHTAG_TOP),
        _top_feed(M.USER_COUNT, "top_users", 100, "user_name", bf.top_users_rows, bf.user_rows, bf.USER_WINDOW, bf.USER_HOP, bf.USER_TOP),
        _top_feed(M.LANGUAGE_COUNT, "top_languages", 500, "lang", bf.top_languages_rows, bf.language_rows, bf.LANG_WINDOW, bf.LANG_HOP, bf.LANG_TOP),
        _influence_feed(),
        Feed(M.SENTIMENT_ANALYSIS, "sentiment_counts", 500, sentiment_typed, sentiment_messages, needs_replies=True),
        Feed(M.TWEET_LOCATION, "geo_posts", 0, location_typed, location_messages),
    ]
}

BY_QUERY: dict[str, Feed] = {f.query: f for f in FEEDS.values()}
