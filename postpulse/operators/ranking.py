"""Top-N per group with a total order.

``row_number`` over the group ordered by the caller's columns, cut at N.  Spark plans this
as a WindowGroupLimit, which keeps only N rows per group and map partition before the
shuffle, so a window with millions of distinct entities never moves more than N rows per
partition.  A stream ranks each micro-batch of closed windows the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import time as tm
from postpulse.operators import windows

BLOCKS_PER_WINDOW = 10  # windows that start within a tenth of their length are ranked with one common bar


def top_n(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order``; add a 1-based rank."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_n_of_stretches(
    found: DataFrame, order: list[Column], place: Column, n: int, size_ms: int, hop_ms: int
) -> DataFrame:
    """The first ``n`` rows of each window, from rows that hold for all windows from first_end to last_end.

    Only rows that can be among the first are ranked window by window.  Within a block of windows, the
    others come after ``n`` rows that hold in the whole block.  ``place`` is ``order`` as one ascending column.
    """
    block_ms = hop_ms * max(1, size_ms // hop_ms // BLOCKS_PER_WINDOW)
    block = F.explode(F.sequence(tm.floor_to(F.col("first_end"), block_ms), tm.floor_to(F.col("last_end"), block_ms), F.lit(block_ms)))
    parts = found.withColumn("_place", place).withColumn("_block", block)
    first = F.col("_block") + F.pmod("first_end", F.lit(hop_ms))
    last = first + F.lit(block_ms - hop_ms)
    whole = parts.where((F.col("first_end") <= first) & (F.col("last_end") >= last))
    bar = top_n(whole, ["_block"], order, n).groupBy("_block").agg(F.max("_place").alias("_bar"), F.count("*").alias("_ranked"))
    bar = bar.where(F.col("_ranked") == n).select("_block", "_bar")
    likely = parts.join(bar, "_block", "left").where(F.col("_bar").isNull() | (F.col("_place") <= F.col("_bar")))
    likely = likely.withColumns({"first_end": F.greatest("first_end", first), "last_end": F.least("last_end", last)}).drop("_place", "_block", "_bar")
    return top_n(windows.each_window(likely, hop_ms), ["window_end"], order, n)


def top_n_global(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of the whole frame by ``order``, ranked 1..n.

    ``orderBy().limit()`` runs as a take-ordered: every partition keeps its first n
    and only those are merged, so the rank pass sees at most n rows.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
