"""Running maxima in sequence order without a single-task window.

An unpartitioned ``Window.orderBy`` sends every row to one task.  Instead the
sequence is cut into blocks: each block's maximum is computed in parallel, the
prefix maximum over blocks runs on the block table (one row per block, so its size
is the sequence length divided by the block size, not the data volume), and the
running maximum inside each block runs partitioned by block.  The block table is
joined back by key; adaptive execution broadcasts it only when its measured size
is below the broadcast threshold and otherwise shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import time as tm


def running_max(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    block: int,
    partition_cols: list[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over rows with order <= current (or < if strict).

    ``order_col`` must be an integral column; ``block`` is the block length in its units.
    With ``strict`` the current row and rows with an equal order value are excluded.
    """
    parts = list(partition_cols or [])
    blk = tm.floor_to(F.col(order_col), block)
    with_blk = df.withColumn("_blk", blk)
    block_max = with_blk.groupBy(*parts, "_blk").agg(F.max(value_col).alias("_bmax"))
    prefix_w = Window.partitionBy(*parts).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select(*parts, "_blk", F.max("_bmax").over(prefix_w).alias("_prev"))
    inner_w = Window.partitionBy(*parts, "_blk").orderBy(F.col(order_col))
    inner_w = (
        inner_w.rangeBetween(Window.unboundedPreceding, -1)
        if strict
        else inner_w.rangeBetween(Window.unboundedPreceding, 0)
    )
    inside = with_blk.withColumn("_inner", F.max(value_col).over(inner_w))
    return (
        inside.join(prefix, on=[*parts, "_blk"], how="left")
        .withColumn(out_col, F.greatest(F.col("_inner"), F.col("_prev")))
        .drop("_blk", "_inner", "_prev")
    )
