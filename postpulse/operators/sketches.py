"""Approximate top-N per sliding window with bounded count error.

Each pane (gcd of window size and hop) summarises its entities in a frequent-items
sketch (``approx_top_k_accumulate``): at most ``max_tracked`` items, mergeable, with
a count error of at most about 3.5/max_tracked of the counted rows.  Pane sketches
are partial aggregates -- every map task sketches its own rows -- so a pane's
entities are never gathered as raw rows.

Pane sketches are merged (``approx_top_k_combine``) into blocks of about
sqrt(size / pane) panes.  A window takes the sketch of every block it contains
whole, and single pane sketches only for the panes of the blocks it cuts at its two
ends, so each pane reaches each of its windows exactly once while a pane sketch is
copied to about 2*sqrt(size / pane) places instead of size / pane (14 instead of 60
for 10-minute windows every 10 seconds).  The window's candidates come from
``approx_top_k_estimate`` and are ranked by estimated count, ties by entity.  Memory
per window is bounded by ``max_tracked`` however many distinct entities it holds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import time as tm
from postpulse.operators import ranking

DEFAULT_MAX_TRACKED = 10_000


def approx_top_n(
    rows: DataFrame,
    entity: str,
    size,
    hop,
    n: int,
    max_tracked: int = DEFAULT_MAX_TRACKED,
    time_col: str = "event_time",
) -> DataFrame:
    """(window_end, rank, entity, count) with estimated counts, at most n per window."""
    size_ms, hop_ms = tm.to_ms(size), tm.to_ms(hop)
    g = tm.pane_size(size_ms, hop_ms)
    pane = tm.floor_to(tm.epoch_ms(time_col), g).alias("pane_start")
    panes = rows.groupBy(pane).agg(
        F.expr(f"approx_top_k_accumulate({entity}, {max_tracked})").alias("sk"), F.min(F.col(entity).cast("string")).alias("one")
    )
    m = max(1, round(math.sqrt(size_ms / g)))
    if m == 1:
        pieces = panes.select(
            F.explode(tm.window_ends_of_pane(F.col("pane_start"), size_ms, hop_ms)).alias("window_end"), "sk", "one"
        )
    else:
        block_ms = m * g
        panes = panes.withColumn("block", tm.floor_to(F.col("pane_start"), block_ms))
        block, start = F.col("block"), F.col("pane_start")

        def holds_block(e):
            return (e - F.lit(size_ms) <= block) & (e >= block + F.lit(block_ms))

        pane_ends = F.filter(tm.window_ends_of_pane(start, size_ms, hop_ms), lambda e: ~holds_block(e))
        single = panes.select(F.explode(pane_ends).alias("window_end"), "sk", "one")
        blocks = panes.groupBy("block").agg(F.expr(f"approx_top_k_combine(sk, {max_tracked})").alias("sk"), F.min("one").alias("one"))
        first = tm.ceil_to(block + F.lit(block_ms - size_ms), hop_ms) + F.lit(size_ms)
        last = tm.floor_to(block, hop_ms) + F.lit(size_ms)
        block_ends = F.when(first <= last, F.sequence(first, last, F.lit(hop_ms))).otherwise(
            F.array().cast("array<long>")
        )
        whole = blocks.select(F.explode(block_ends).alias("window_end"), "sk", "one")
        pieces = single.unionByName(whole)
    merged = pieces.groupBy("window_end").agg(F.expr(f"approx_top_k_combine(sk, {max_tracked})").alias("sk"), F.min("one").alias("one"))
    # Ask for more candidates than n so that ties at the cut are broken by entity.
    k = min(max_tracked, max(4 * n, n + 16))
    # Among very many equally rare entities the sketch names none.  Any of them, counted once, is then
    # within the error bound, so no window is lost.
    estimated = merged.select("window_end", "one", F.expr(f"approx_top_k_estimate(sk, {k})").alias("es"))
    candidates = estimated.select("window_end", "one", F.explode_outer("es").alias("e"))
    flat = candidates.where("e IS NOT NULL OR one IS NOT NULL").select(
        "window_end",
        F.coalesce(F.col("e.item").cast("string"), "one").alias(entity),
        F.coalesce(F.col("e.count").cast("long"), F.lit(1)).alias("count"),
    )
    ranked = ranking.top_n(flat, ["window_end"], [F.col("count").desc(), F.col(entity).asc()], n)
    return ranked.select("window_end", F.col("rank").cast("int").alias("rank"), entity, "count")
