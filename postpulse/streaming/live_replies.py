"""Sentiment of posts whose scorer replies arrive later, as a stream of their own.

A post waits for replies requested within a given time after it.  The join of both streams keeps posts and
replies only as long as they can still match.  A post leaves it with each fitting reply, or alone once none
can come.  The same code runs over stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import replies as rp
from postpulse.functions import rows
from postpulse.functions import time as tm
from postpulse.operators.sentiment import english_rows

WAIT = "60 seconds"


def usable_replies(replies: DataFrame) -> DataFrame:
    """(post_id, requested_at, reply_id, label) of the replies that give a label."""
    decoded = rp.with_reply_layers(replies.select("post_id", "requested_at", "reply_id", "body")).select(
        "post_id", "requested_at", "reply_id", rp.class_label(rp.reply_class()).alias("label"),
        rp.failure_reason(F.col("body")).isNull().alias("usable"),
    )
    return rows.fence(decoded).where("usable").drop("usable")


def live_sentiment_counts(posts: DataFrame, replies: DataFrame, size="10 seconds", wait=WAIT) -> DataFrame:
    """(window_end, positive, negative, unlabelled): English posts per window by the label of their first fitting reply.

    A reply fits if it was requested between the post's event time and ``wait`` later.  Streams need
    watermarks on ``event_time`` and ``requested_at``.  Each delivery of a post counts.
    """
    length = tm.interval_text(tm.to_ms(size))
    until = F.col("event_time") + F.expr(f"interval {tm.interval_text(tm.to_ms(wait))}")
    fits = (F.col("id") == F.col("post_id")) & F.col("requested_at").between(F.col("event_time"), until)
    matched = english_rows(posts).select("id", "event_time").join(usable_replies(replies), fits, "left")

    # Every delivery meets the same replies, so the rows divide evenly by the number of replies.
    first = F.min(F.when(F.col("reply_id").isNotNull(), F.struct("requested_at", "reply_id", "label")))
    each = matched.groupBy(F.window("event_time", length).alias("window"), tm.epoch_us("event_time").alias("us"), "id").agg(
        first.getField("label").alias("label"),
        (F.count("*") / F.greatest(F.size(F.collect_set("reply_id")), F.lit(1))).cast("long").alias("copies"),
    )
    counts = {
        "positive": F.col("label") == rp.POSITIVE, "negative": F.col("label") == rp.NEGATIVE, "unlabelled": F.col("label").isNull(),
    }
    return each.groupBy(F.window(F.window_time("window"), length).alias("window")).agg(
        *(F.sum(F.when(is_one, F.col("copies")).otherwise(0)).alias(name) for name, is_one in counts.items())
    ).select(tm.epoch_ms(F.col("window.end")).alias("window_end"), *counts)
