"""Sentiment labelling: recorded scorer replies, the word-list scorer, and the
per-window class tally."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import replies as rp
from postpulse.functions import rows
from postpulse.functions import text as tx
from postpulse.functions import time as tm

ENGLISH = "en"


def english_rows(posts: DataFrame) -> DataFrame:
    """Rows scored for sentiment: lang exactly 'en' and a text."""
    return posts.where((F.col("lang") == ENGLISH) & F.col("text").isNotNull())


def reply_labels(replies: DataFrame) -> DataFrame:
    """One row per post_id: its earliest usable reply (by requested_at, reply_id),
    class and label; nulls when the post has no usable reply."""
    layered = rp.with_reply_layers(replies.select("post_id", "reply_id", "requested_at", "body"))
    decoded = layered.select(
        "post_id",
        "reply_id",
        "requested_at",
        rp.failure_reason(F.col("body")).isNull().alias("usable"),
        rp.reply_class().alias("class"),
    )
    pick = F.when(F.col("usable"), F.struct("requested_at", "reply_id", "class"))
    best = decoded.groupBy("post_id").agg(F.min(pick).alias("b"))
    return best.select(
        "post_id",
        F.col("b.reply_id").alias("reply_id"),
        F.col("b.class").alias("class"),
        F.when(F.col("b").isNotNull(), rp.class_label(F.col("b.class"))).alias("label"),
    )


def reply_failures(replies: DataFrame) -> DataFrame:
    layered = rp.with_reply_layers(replies)
    reason = rp.failure_reason(F.col("body"))
    checked = rows.fence(layered.select("reply_id", "post_id", "status_code", reason.alias("reason")))
    return checked.where(F.col("reason").isNotNull())


def lexicon_words(lexicon: DataFrame) -> DataFrame:
    """(word, positive, negative): trimmed, lower-cased, one row per word."""
    word = F.lower(F.regexp_replace(F.col("word"), r"(?U)^\s+|\s+$", ""))
    return lexicon.groupBy(word.alias("word")).agg(
        F.max(F.col("polarity") == "positive").alias("positive"),
        F.max(F.col("polarity") == "negative").alias("negative"),
    )


def _scored(df: DataFrame, pos_words: Column, neg_words: Column) -> DataFrame:
    cls = F.when(neg_words > pos_words, F.lit(0)).otherwise(F.lit(4))
    return (
        df.withColumn("positive_words", pos_words.cast("int"))
        .withColumn("negative_words", neg_words.cast("int"))
        .withColumn("class", cls)
        .withColumn("label", F.when(cls == 0, F.lit(rp.NEGATIVE)).otherwise(F.lit(rp.POSITIVE)))
    )


def score_with_lexicon(df: DataFrame, lexicon: DataFrame, text_col: str = "text") -> DataFrame:
    """Each distinct row of ``df`` with ``copies`` (how often it occurs), positive_words,
    negative_words, class (0 when negatives outnumber positives, else 4) and label.

    Words are maximal runs of Unicode letters, lower-cased; every occurrence counts.  They are
    joined with the word list, whatever its size, and summed per row before the shuffle.
    """
    words = df.select(*df.columns, F.posexplode_outer(tx.words(F.col(text_col))).alias("_at", "_word"))
    listed = lexicon_words(lexicon).withColumnsRenamed({"word": "_word", "positive": "_positive", "negative": "_negative"})
    copies = F.count_if(F.coalesce(F.col("_at"), F.lit(0)) == 0)
    counted = words.join(listed, "_word", "left").groupBy(*df.columns).agg(
        copies.alias("copies"), F.count_if("_positive").alias("_p"), F.count_if("_negative").alias("_n")
    )
    # Copies of a row were summed up together.
    each = [F.expr(f"{c} div copies") for c in ("_p", "_n")]
    return _scored(counted, *each).drop("_p", "_n")


def class_tally(labelled: DataFrame, size="10 seconds", label_col: str = "label") -> DataFrame:
    """(window_end, positive, negative) per tumbling window with a labelled-or-not row.

    Both counters start at 0, so a window whose rows are all unlabelled shows 0 and 0.  A row
    with a column ``copies`` counts that often; a stream's rows may carry a ``window`` instead
    of an event time.
    """
    size_ms = tm.to_ms(size)
    copies = F.col("copies") if "copies" in labelled.columns else F.lit(1)
    tallies = [
        F.sum(F.when(F.col(label_col) == label, copies).otherwise(0)).alias(label) for label in (rp.POSITIVE, rp.NEGATIVE)
    ]
    if labelled.isStreaming:
        at = F.window_time("window") if "window" in labelled.columns else F.col("event_time")
        return labelled.groupBy(F.window(at, tm.interval_text(size_ms)).alias("window")).agg(*tallies).select(
            tm.epoch_ms(F.col("window.start")).alias("window_start"),
            tm.epoch_ms(F.col("window.end")).alias("window_end"),
            "window",
            "positive",
            "negative",
        )
    end = (tm.floor_to(tm.epoch_ms("event_time"), size_ms) + F.lit(size_ms)).alias("window_end")
    return labelled.groupBy(end).agg(*tallies)


def lexicon_scorer(lexicon: DataFrame, text_col: str = "text", size="10 seconds"):
    """A scorer for the live sentiment feed: labels by the word list.

    On a stream, equal texts are scored once per window of ``size``, which must divide the
    feed's own window.
    """

    def score(rows: DataFrame) -> DataFrame:
        if rows.isStreaming:
            rows = rows.select(F.window("event_time", tm.interval_text(tm.to_ms(size))).alias("window"), text_col)
        return score_with_lexicon(rows, lexicon, text_col)

    return score
