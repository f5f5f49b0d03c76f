"""Near-duplicate documents by SimHash, with pivot distance tables.

Each text gets a 64-bit fingerprint of its word shingles.  Two fingerprints link if at most
``reach`` bits differ.  The bits are cut into ``reach + 2`` bands: linked fingerprints agree
in two bands at least, so only those that share a pair of bands meet.  Among these, a table
of Hamming distances to reference fingerprints (pivots) discards a pair as soon as one of its
coordinates differs by more than ``reach``, which the triangle inequality rules out for a
link; the survivors are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.tables import slices, texts
from postpulse.operators.components import components
from postpulse.session import stored

PIVOTS = np.random.default_rng(7).integers(0, 2**64, 16, dtype=np.uint64)
CROWD = 4096  # members of a bucket that one task compares with as many others
FEW = 24  # buckets up to this size are compared pair by pair, many buckets at once


def fingerprint(text: str, words: int = 4, seed: int = 42) -> int:
    """SimHash of a text: a bit is set if it is set in over half of the shingles' hashes.

    Words are cut at ASCII white space and A-Z lower-cased; a text of fewer than ``words``
    words is one shingle, one without words has fingerprint 0.
    """
    parts = text.encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts, stops = ends - [len(p) + 1 for p in parts], ends - 1
    count = max(1, len(parts) - words + 1)
    starts, stops = starts[:count].tolist(), stops[-count:].tolist()
    hashed, ones = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, count, 1 << 16):
        some = [hashed(joined[a:b], seed) for a, b in zip(starts[at : at + (1 << 16)], stops[at : at + (1 << 16)], strict=True)]
        bits = np.unpackbits(np.array(some, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """doc_id and fingerprint (a signed long) of every document; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            found = np.array([fingerprint(t, words) for t in texts(b)], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(found)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def near_duplicates(docs: DataFrame, words: int = 4, reach: int = 4) -> DataFrame:
    """doc_id, fingerprint and component_id of every document.

    ``component_id`` is the smallest doc_id that a chain of links reaches, itself included.
    Null and empty texts share fingerprint 0 and link like any other; repeated rows are kept.
    An empty table gives an empty result.
    """
    printed = stored(fingerprints(docs, words), "fingerprints")
    distinct = stored(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    groups = components(links(distinct, reach))
    rooted = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root")
    )
    first = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    known = rooted.join(first, "root").select("fingerprint", "component_id")
    return printed.join(known, "fingerprint").select("doc_id", "fingerprint", "component_id")


def links(distinct: DataFrame, reach: int = 4) -> DataFrame:
    """(a, b): links that connect the same fingerprints as all pairs within ``reach`` bits do."""
    keyed = distinct.select("fingerprint", F.explode(_band_pairs(F.col("fingerprint"), reach)).alias("bucket"))
    crowds = (
        keyed.groupBy("bucket").count().filter(F.col("count") > CROWD)
        .select("bucket", F.ceil(F.col("count") / CROWD).cast("int").alias("parts"))
    )
    # A crowded bucket is cut into parts, and each pair of parts goes to a task of its own.
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    dealt = (
        keyed.join(crowds, "bucket", "left")
        .select("bucket", "fingerprint", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1))).alias("other"), F.coalesce(part, F.lit(0)).alias("part"))
        .select(F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("task"), "fingerprint")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, prints = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        for b in batches:
            task = np.concatenate([task, b.column("task").to_numpy(zero_copy_only=False)])
            prints = np.concatenate([prints, b.column("fingerprint").to_numpy(zero_copy_only=False)])
            done = int(np.searchsorted(task, task[-1])) if len(task) else 0
            yield _linked(task[:done], prints[:done], reach)
            task, prints = task[done:], prints[done:]
        yield _linked(task, prints, reach)

    return dealt.repartition("task").sortWithinPartitions("task", "fingerprint").mapInArrow(run, "a long, b long")


def _band_pairs(print_, reach: int):
    edges = np.linspace(0, 64, reach + 3).astype(int).tolist()
    bands = [F.shiftrightunsigned(print_, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]
    return F.array(*(F.xxhash64(F.lit(i), a, b) for i, (a, b) in enumerate(combinations(bands, 2))))


def _linked(task: np.ndarray, prints: np.ndarray, reach: int) -> pa.RecordBatch:
    """Links within each run of equal ``task`` values."""
    values = prints.view(np.uint64)
    starts = np.flatnonzero(np.r_[True, task[1:] != task[:-1]]) if len(task) else np.empty(0, dtype=int)
    sizes = np.diff(np.r_[starts, len(task)])
    left, right = [], []
    inside = np.repeat((sizes > 1) & (sizes <= FEW), sizes)
    values_in, task_in = values[inside], task[inside]
    table = _distances(values_in)
    for step in range(1, FEW):
        i = np.flatnonzero(task_in[step:] == task_in[:-step])
        if not len(i):
            break
        i = i[_within(values_in, table, i, i + step, reach)]
        left.append(values_in[i])
        right.append(values_in[i + step])
    for start, size in zip(starts[sizes > FEW], sizes[sizes > FEW], strict=True):
        own = np.unique(values[start : start + size])
        label = _crowd(own, reach)
        linked = np.flatnonzero(label != np.arange(len(own)))
        left.append(own[linked])
        right.append(own[label[linked]])
    a, b = (np.concatenate(x) if x else np.empty(0, dtype=np.uint64) for x in (left, right))
    return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def _distances(values: np.ndarray) -> np.ndarray:
    """The pivot table: a column of Hamming distances for each pivot."""
    return np.array([np.bitwise_count(values ^ p) for p in PIVOTS], dtype=np.int8).reshape(len(PIVOTS), -1)


def _within(values: np.ndarray, table: np.ndarray, i, j: np.ndarray, reach: int) -> np.ndarray:
    """Positions k where values[i[k]] and values[j[k]] differ in at most ``reach`` bits; i may be one index."""
    kept = np.arange(len(j))
    one = np.ndim(i) == 0
    for column in table:
        kept = kept[np.abs(column[i if one else i[kept]] - column[j[kept]]) <= reach]
    return kept[np.bitwise_count(values[i if one else i[kept]] ^ values[j[kept]]) <= reach]


def _crowd(values: np.ndarray, reach: int) -> np.ndarray:
    """For each value the index of its component's first value.

    A fingerprint already linked to a visited one is not visited itself at first.  What that
    can miss are links to or from outside the largest component, so the others are visited
    in a second pass; links inside one component would add nothing.
    """
    table, everyone = _distances(values), np.arange(len(values))
    label, visited, reached = everyone.copy(), np.zeros(len(values), dtype=bool), np.zeros(len(values), dtype=bool)

    def visit(i: int) -> None:
        near = everyone[_within(values, table, i, everyone, reach)]
        visited[i] = reached[near] = True
        old = np.unique(label[near])
        if len(old) > 1:
            label[np.isin(label, old)] = old[0]

    for i in everyone:
        if not reached[i]:
            visit(i)
    largest = np.bincount(label).argmax()
    for i in np.flatnonzero((label != largest) & ~visited):
        visit(i)
    return label
