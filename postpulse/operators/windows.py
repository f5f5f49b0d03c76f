"""Windowed counts over event time.

Batch form ("panes"): a sliding window of size S every H is a union of panes of
length gcd(S, H).  Rows are first counted per (pane, key) -- a partial aggregate
that combines map-side, so a hot key never travels as raw rows.  A key's count changes
only where one of its panes enters or leaves the window.  So each key's changes are added up
in order of time, and neighbouring windows with equal counts form one stretch (``stretches``).
Stretches become one row per window last, without a shuffle: what travels grows with the
panes, not with the 60 or 120 windows that share each of them.

Stream form: ``window()`` on a watermarked stream, with append output so that each
window is emitted once, when the watermark passes its end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import time as tm


def pane_counts(
    df: DataFrame,
    keys: list[str],
    size_ms: int,
    hop_ms: int,
    time_col: str = "event_time",
    aggs: dict[str, Column] | None = None,
) -> DataFrame:
    """(pane_start, *keys, n [, extra aggregates]) for panes of gcd(size, hop) ms."""
    g = tm.pane_size(size_ms, hop_ms)
    pane = tm.floor_to(tm.epoch_ms(time_col), g).alias("pane_start")
    extra = [c.alias(n) for n, c in (aggs or {}).items()]
    return df.groupBy(pane, *keys).agg(F.count(F.lit(1)).alias("n"), *extra)


def stretches(
    changes: DataFrame, keys: list[str], sums: list[str], present: str, hop_ms: int, latest: list[str] | None = None
) -> DataFrame:
    """(first_end, last_end, *keys, *sums [, *latest]): neighbouring windows in which nothing changes for a key.

    ``changes`` says at which ``window_end`` the totals ``sums`` of a key rise or fall, and by how much.
    Windows where the total ``present`` is 0 are left out.  ``latest`` are columns of which the largest
    value so far counts.
    """
    in_time = Window.partitionBy(*keys).orderBy("window_end")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    columns = {c: F.sum(c) for c in dict.fromkeys([*sums, present])} | {c: F.max(c) for c in latest or []}
    summed = changes.groupBy(*keys, "window_end").agg(*(total.alias(c) for c, total in columns.items()))
    found = summed.select(
        F.col("window_end").alias("first_end"), (F.lead("window_end").over(in_time) - F.lit(hop_ms)).alias("last_end"),
        *keys, *(total.over(so_far).alias(c) for c, total in columns.items()),
    )
    return found.where(F.col(present) > 0).select("first_end", "last_end", *keys, *sums, *(latest or []))


def count_stretches(panes: DataFrame, keys: list[str], count: str, hop_ms: int) -> DataFrame:
    """``stretches`` of counts per key, from panes that count in the windows from first_end to last_end."""
    after = F.col("last_end") + F.lit(hop_ms)
    change = F.array(F.struct(F.col("first_end").alias("window_end"), F.col(count)), F.struct(after.alias("window_end"), (-F.col(count)).alias(count)))
    # Dealt by key once; adding up and putting in order need no further shuffle.
    changes = panes.where(F.col("first_end") < after).repartition(*keys).select(*keys, F.inline(change))
    return stretches(changes, keys, [count], count, hop_ms)


def each_window(found: DataFrame, hop_ms: int) -> DataFrame:
    """One row per window of each stretch, with ``window_end`` in place of its two ends."""
    ends = F.sequence("first_end", "last_end", F.lit(hop_ms))
    return found.select(F.explode(ends).alias("window_end"), *(c for c in found.columns if c not in ("first_end", "last_end")))


def windowed_counts(
    df: DataFrame,
    keys: list[str],
    size,
    hop=None,
    time_col: str = "event_time",
    count_col: str = "count",
) -> DataFrame:
    """Rows per (window, *keys): columns window_end (epoch ms), *keys, count.

    On a stream the caller sets the watermark; the result carries ``window_start``
    and ``window_end`` as epoch ms and is emitted once per closed window in append mode.
    """
    size_ms = tm.to_ms(size)
    hop_ms = tm.to_ms(hop) if hop is not None else size_ms
    if df.isStreaming:
        w = F.window(time_col, tm.interval_text(size_ms), tm.interval_text(hop_ms))
        return (
            df.groupBy(w.alias("window"), *keys)
            .agg(F.count(F.lit(1)).alias(count_col))
            .select(
                tm.epoch_ms(F.col("window.start")).alias("window_start"),
                tm.epoch_ms(F.col("window.end")).alias("window_end"),
                "window",
                *keys,
                count_col,
            )
        )
    if size_ms == hop_ms:
        # Tumbling: every row lies in exactly one window; one aggregation suffices.
        end = (tm.floor_to(tm.epoch_ms(time_col), size_ms) + F.lit(size_ms)).alias("window_end")
        return df.groupBy(end, *keys).agg(F.count(F.lit(1)).alias(count_col))
    panes = pane_counts(df, keys, size_ms, hop_ms, time_col)
    if keys:
        first, last = tm.first_window_end(F.col("pane_start"), size_ms, hop_ms), tm.last_window_end(F.col("pane_start"), size_ms, hop_ms)
        placed = panes.select(first.alias("first_end"), last.alias("last_end"), *keys, F.col("n").alias(count_col))
        return each_window(count_stretches(placed, keys, count_col, hop_ms), hop_ms)
    # All rows share one order of time here, and one task would hold it; there are few panes to expand.
    expanded = panes.select(
        F.explode(tm.window_ends_of_pane(F.col("pane_start"), size_ms, hop_ms)).alias("window_end"), "n"
    )
    return expanded.groupBy("window_end").agg(F.sum("n").alias(count_col))
