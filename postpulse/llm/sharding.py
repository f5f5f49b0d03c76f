"""Shards of near-equal bytes, tokens and rows, by vector bin packing.

Rows with equal texts form a group and stay together.  Each group is a vector (bytes,
tokens, rows); it goes to the shard whose residual capacity has the highest weighted dot
product with that vector.  Placing millions of groups one by one would need one process to see
them all, so small groups are first merged into a fixed number of hash buckets; groups
large enough to matter are placed on their own.  The placing step therefore sees a few
ten thousand vectors at most, whatever the size of the corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.session import stored

SIZES = ["size", "tokens", "rows"]
# Readers wait for the shard with the most bytes, so these count more in the dot product.
WEIGHTS = np.array([20.0, 1.0, 1.0])


def assign_shards(docs: DataFrame, shards: int = 16, buckets: int = 4096) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard and slot.

    ``size`` is the UTF-8 length of the text plus one; a null text counts as empty and is
    equal to an empty one.  ``slot`` numbers the rows of a shard from 0 without gaps.  A
    group with more than one shard's share of the bytes, tokens or rows is spread over several
    shards, since no balance exists otherwise; every other group stays in one shard.
    Repeated rows are placed like any others.  An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    sized = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            (F.length(text) - F.length(F.translate(text, " \n\t", "")) + 1).cast("long").alias("tokens"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            F.xxhash64(text, F.octet_length(text)).alias("text_group"),
            F.lit(1).cast("long").alias("rows"),
        ),
        "shard-sizes",
    )
    total = np.array([float(x or 0) for x in sized.agg(*(F.sum(c) for c in SIZES)).first()])
    if not total.all():
        total = np.ones(3)

    # At most 3 x buckets groups can each hold over 1 / buckets of one of the three totals.
    share = F.greatest(*(F.sum(c) / F.lit(t) for c, t in zip(SIZES, total, strict=True)))
    large = (
        sized.groupBy("text_group").agg(share.alias("share"))
        .filter(F.col("share") > 1.0 / buckets)
        .select("text_group", F.ceil(F.col("share") * buckets).cast("int").alias("parts"))
    )
    celled = (
        sized.join(F.broadcast(large), "text_group", "left")
        .withColumn("unit", F.when(F.col("parts").isNull(), F.pmod("text_group", F.lit(buckets))).otherwise(F.col("text_group")))
        .withColumn("part", F.when(F.col("parts").isNull(), -1).otherwise(F.pmod(F.xxhash64("doc_id"), F.col("parts"))).cast("int"))
    )
    cells = celled.groupBy("unit", "part").agg(*(F.sum(c).alias(c) for c in SIZES)).orderBy("unit", "part").collect()
    placed = _place(cells, total, shards)
    layout = docs.sparkSession.createDataFrame(placed, "unit long, part int, shard int, first_slot long")
    within = Window.partitionBy("unit", "part").orderBy("doc_id")
    return (
        celled.join(F.broadcast(layout), ["unit", "part"])
        .withColumn("slot", F.col("first_slot") + F.row_number().over(within) - 1)
        .select("doc_id", "size", "text_crc32", "shard", "slot")
    )


def _place(cells: list, total: np.ndarray, shards: int) -> list[tuple[int, int, int, int]]:
    """(unit, part, shard, first slot) of each cell; ``cells`` are sorted by unit and part."""
    units: dict[tuple[int, int], list[int]] = {}
    vectors = np.array([[c[s] for s in SIZES] for c in cells], dtype=float).reshape(-1, 3) / total * shards
    whole: dict[int, float] = {}
    for c, v in zip(cells, vectors, strict=True):
        if c["part"] >= 0:
            whole[c["unit"]] = whole.get(c["unit"], 0) + v
    for i, c in enumerate(cells):
        together = c["part"] >= 0 and max(whole[c["unit"]]) <= 1
        units.setdefault((c["unit"], -2) if together else (c["unit"], c["part"]), []).append(i)
    items = sorted(((vectors[at].sum(axis=0), at) for at in units.values()), key=lambda x: (-float(WEIGHTS @ x[0]), x[1][0]))
    left, rows, out = np.ones((shards, 3)), [0] * shards, []
    for vector, at in items:
        shard = int(np.argmax(left @ (WEIGHTS * vector)))
        left[shard] -= vector
        for i in at:
            out.append((cells[i]["unit"], cells[i]["part"], shard, rows[shard]))
            rows[shard] += cells[i]["rows"]
    return out
