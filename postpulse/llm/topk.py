"""Exact top-k inner products over a bit-sliced index.

The integer components of a block of vectors are stored as bit slices: for each attribute
and bit, a bitmap over the block's rows.  A query's scores come as slices too: the attribute
slices are added, shifted by the bits of the query's own components, with carry-save bitmap
arithmetic.  The best rows are then read off from the most significant slice downward, and
rows tied at the boundary are resolved by their id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.session import stored

BLOCK = 1 << 16  # rows of an index block
QUERIES = 4096  # queries that meet a copy of a block at most


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score: the ``k`` highest scores of each query.

    ``vectors`` has vec_id and values (array of long), ``queries`` query_id and values.
    Ties go to the smaller vec_id; a query never meets the row of its own id.  Vectors of
    unequal length are padded with zeros.  Null values take no part.  A query gets fewer than
    ``k`` rows if there are fewer candidates, and an empty table gives an empty result.  Equal
    query rows count once, and different ones of one id each get their ranks; repeated vectors are
    candidates of their own.  Scores must fit a long.
    """
    vectors, queries = vectors.filter("values IS NOT NULL"), queries.select("query_id", "values").filter("values IS NOT NULL").distinct()
    blocks = -(-vectors.count() // BLOCK) or 1
    # Queries go to the index: each block is copied only as often as its queries or idle cores ask for.
    busy = 4 * vectors.sparkSession.sparkContext.defaultParallelism
    groups = max(-(-queries.count() // QUERIES), -(-busy // blocks))
    index = stored(build_index(vectors, blocks), "bit-slices")
    asked = (
        queries.groupBy(F.pmod(F.xxhash64("query_id"), F.lit(groups)).alias("group"))
        .agg(F.collect_list(F.struct("query_id", "values")).alias("asked"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in range(b.num_rows):
                block = _Block(*(b.column(c)[row].as_py() for c in ("vec_ids", "lows", "widths", "slices")))
                for asked in b.column("asked")[row].as_py():
                    found, scores = block.best(np.array(asked["values"], dtype=np.int64), k, asked["query_id"])
                    own = [pa.array(np.full(len(found), n, dtype=np.int64)) for n in (asked["query_id"], hash(tuple(asked["values"])))]
                    yield pa.RecordBatch.from_arrays([*own, pa.array(found), pa.array(scores)], ["query_id", "asked", "vec_id", "score"])

    best = Window.partitionBy("query_id", "asked").orderBy(F.desc("score"), "vec_id")
    return (
        asked.join(index, "block").repartition("block", "group")
        .mapInArrow(run, "query_id long, asked long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def build_index(vectors: DataFrame, blocks: int) -> DataFrame:
    """One row per block: its ids in order, each attribute's minimum and bit width, and the slices."""

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        values = _matrix(rows.column("values").to_pylist())
        lows = values.min(axis=0)
        values = values - lows
        widths = [int(m).bit_length() for m in values.max(axis=0)]
        slices = [np.packbits((values[:, d] >> bit) & 1, bitorder="little") for d, w in enumerate(widths) for bit in range(w)]
        size = -(-len(values) // 64) * 8
        packed = b"".join(s.tobytes().ljust(size, b"\0") for s in slices)
        ids = rows.column("vec_id").to_numpy().astype("<i8").tobytes()
        return pa.table({"block": [rows.column("block")[0].as_py()], "vec_ids": [ids], "lows": [lows.tolist()], "widths": [widths], "slices": [packed]},
                        schema=pa.schema({"block": pa.int32(), "vec_ids": pa.binary(), "lows": pa.list_(pa.int64()), "widths": pa.list_(pa.int32()), "slices": pa.binary()}))

    blocked = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.col("vec_id").cast("long"), "values")
    return blocked.groupBy("block").applyInArrow(build, "block int, vec_ids binary, lows array<long>, widths array<int>, slices binary")


def _matrix(values: list[list[int]]) -> np.ndarray:
    width = max(map(len, values))
    return np.array([v if len(v) == width else v + [0] * (width - len(v)) for v in values], dtype=np.int64).reshape(len(values), width)


class _Block:
    """The slices of one index block, ready to be added up for a query."""

    def __init__(self, vec_ids: bytes, lows: list[int], widths: list[int], slices: bytes) -> None:
        self.ids, self.lows = np.frombuffer(vec_ids, "<i8"), np.array(lows, dtype=np.int64)
        self.all = np.packbits(np.ones(len(self.ids), dtype=np.uint8), bitorder="little")
        self.all = np.frombuffer(self.all.tobytes().ljust(-(-len(self.ids) // 64) * 8, b"\0"), "<u8")
        bitmaps = iter(np.frombuffer(slices, "<u8").reshape(-1, len(self.all)))
        self.slices = [[next(bitmaps) for _ in range(w)] for w in widths]
        self.complements = [[~s for s in own] for own in self.slices]

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Bit slices, least significant first, of score minus the returned constant (never negative)."""
        query = np.resize(np.r_[query, np.zeros(max(0, len(self.lows) - len(query)), dtype=np.int64)], len(self.lows))
        constant = int(query @ self.lows)
        columns: list[list[np.ndarray]] = [[] for _ in range(140)]
        for q, plain, inverse in zip(query.tolist(), self.slices, self.complements, strict=True):
            if q < 0:  # -u equals the complement of u's bits, less the largest value
                constant += q * ((1 << len(plain)) - 1)
            for shift in range(abs(q).bit_length()):
                if abs(q) >> shift & 1:
                    for bit, bitmap in enumerate(plain if q > 0 else inverse, shift):
                        columns[bit].append(bitmap)
        total = []
        for bit, column in enumerate(columns[:-1]):
            while len(column) > 1:
                a, b = column.pop(), column.pop()
                either, carry = a ^ b, a & b
                if column:
                    c = column.pop()
                    carry |= either & c
                    either ^= c
                column.insert(0, either)
                columns[bit + 1].append(carry)
            total.append(column[0] if column else None)
        while total and total[-1] is None:
            total.pop()
        return [self.all & 0 if t is None else t for t in total], constant

    def best(self, query: np.ndarray, k: int, own: int) -> tuple[np.ndarray, np.ndarray]:
        slices, constant = self.scores(query)
        tied, sure = self.all.copy(), self.all & 0
        for at in np.flatnonzero(self.ids == own):
            tied[at // 64] &= ~np.uint64(1 << int(at % 64))
        for s in reversed(slices):
            more = sure | (tied & s)
            count = int(np.bitwise_count(more).sum())
            if count > k:
                tied &= s
            else:
                sure, tied = more, tied & ~s
        chosen = self._rows(sure)
        chosen = np.r_[chosen, self._rows(tied)[: k - len(chosen)]]
        scores = np.full(len(chosen), constant, dtype=np.int64)
        for bit, s in enumerate(slices):
            scores += ((s[chosen // 64] >> (chosen % 64).astype(np.uint64)) & np.uint64(1)).astype(np.int64) << bit
        return self.ids[chosen], scores

    @staticmethod
    def _rows(bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
