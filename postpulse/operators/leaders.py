"""Counts of the leading names per sliding window, without counting every name in every window.

Neighbouring windows share most of their rows.  So windows are taken in groups of those that start close
together.  A name's count in any window of a group is at most its rows in the whole stretch that the group
covers, and at least its rows in the part that all windows share.  A name whose most is below the n-th
largest least can't be among the first n anywhere in the group.  Only the others are counted window by
window; of many distinct names few are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import time as tm
from postpulse.operators import ranking, windows

GROUPS_PER_WINDOW = 5


def leading_counts(df: DataFrame, name: str, size, hop, n: int) -> DataFrame:
    """(window_end, name, count) of every name that may be among the ``n`` most frequent of a window.

    Counts are exact, and each window's first ``n`` names are included, ties too.
    """
    size_ms, hop_ms = tm.to_ms(size), tm.to_ms(hop)
    pane_ms = tm.pane_size(size_ms, hop_ms)
    step = hop_ms * max(1, size_ms // hop_ms // GROUPS_PER_WINDOW)

    pane, group = F.col("pane_start"), F.col("group")
    first = tm.ceil_to(pane + F.lit(pane_ms - size_ms + hop_ms - step), step)
    panes = windows.pane_counts(df, [name], size_ms, hop_ms).select(
        F.explode(F.sequence(first, tm.floor_to(pane, step), F.lit(step))).alias("group"), name, "pane_start", "n"
    )
    shared = (pane >= group + F.lit(step - hop_ms)) & (pane + F.lit(pane_ms) <= group + F.lit(size_ms))
    least = panes.groupBy("group", name).agg(F.sum(F.when(shared, F.col("n")).otherwise(0)).alias("least"))
    bar = ranking.top_n(least, ["group"], [F.col("least").desc()], n).groupBy("group").agg(
        F.when(F.count("*") == n, F.min("least")).otherwise(0).alias("bar")
    )

    counted = panes.groupBy("group", name).agg(F.sum("n").alias("most"), F.collect_list(F.struct("pane_start", "n")).alias("panes"))
    likely = counted.join(bar, "group").where(F.col("most") >= F.col("bar"))

    def count(start):
        inside = F.filter("panes", lambda p: (p["pane_start"] >= start) & (p["pane_start"] + F.lit(pane_ms) <= start + F.lit(size_ms)))
        total = F.aggregate(inside, F.lit(0).cast("long"), lambda total, p: total + p["n"])
        return F.struct((start + F.lit(size_ms)).alias("window_end"), total.alias("count"))

    starts = F.sequence(group, group + F.lit(step - hop_ms), F.lit(hop_ms))
    in_windows = likely.select(name, F.explode(F.transform(starts, count)).alias("w"))
    return in_windows.select("w.window_end", name, "w.count").where(F.col("count") > 0)
