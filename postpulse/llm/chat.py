"""Chat logs folded into final messages and rendered as training text.

Everything here is DataFrame expressions.  A rendered turn reads ``<s>role``, a line break,
the text and ``</s>``.  A control string inside a text gets one more backslash after its
``<``, and reading back takes one away, so any text survives, also one with backslashes there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<s>", "</s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(/?s>)", r"<$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\(/?s>)", "<$1$2")


def fold(events: DataFrame) -> DataFrame:
    """Final messages of an event log: conv_id, position, role and text.

    ``events`` has conv_id, seq (order within the conversation), message_id, kind, role and
    text.  Kind ``message`` begins a message, ``delta`` adds streamed text to it, ``edit`` and
    ``regenerate`` put a new text in its place, which later deltas extend.  A message stands where its
    first event stood and has that event's role.  Null texts and roles count as empty; an unknown
    or null kind acts as ``delta``.  Events of equal seq are taken in the order of their text.
    """
    resets = F.col("kind").isin("message", "edit", "regenerate")
    event = F.struct("seq", F.coalesce("text", F.lit("")).alias("text"))
    return (
        events.groupBy("conv_id", "message_id")
        .agg(
            F.min(F.struct("seq", F.coalesce("role", F.lit("")).alias("role"))).alias("first"),
            F.max(F.when(resets, event)).alias("base"),
            F.collect_list(F.when(~F.coalesce(resets, F.lit(False)), event)).alias("deltas"),
        )
        .select(
            "conv_id",
            F.struct(F.col("first.seq").alias("seq"), "message_id").alias("position"),
            F.col("first.role").alias("role"),
            F.concat(
                F.coalesce("base.text", F.lit("")),
                F.array_join(F.transform(F.filter(F.array_sort("deltas"), lambda d: F.col("base").isNull() | (d["seq"] >= F.col("base.seq"))), lambda d: d["text"]), ""),
            ).alias("text"),
        )
    )


def render(messages: DataFrame) -> DataFrame:
    """conv_id, formatted and segments of every conversation.

    ``segments`` cuts ``formatted`` into pieces of (text, loss); the assistant's texts carry
    the loss.  The marks around them don't.
    """
    turn = F.struct("position", escape(F.col("role")).alias("role"), escape(F.col("text")).alias("text"))
    pieces = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(START), t["role"], F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
        F.struct(t["text"].alias("text"), (t["role"] == "assistant").alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
    )))
    return (
        messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
        .select("conv_id", pieces.alias("segments"))
        .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation as (role, a line break, text), unescaped."""
    parts = F.split(formatted, END)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda t: unescape(F.substring(t, len(START) + 1, 2**31 - 1)))


def read_loss(segments: Column) -> Column:
    """All text that carries the loss, unescaped, nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
