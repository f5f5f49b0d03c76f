"""Benchmark passages in training texts, also edited ones.

An edited copy keeps some of its item's neighbouring words together: every break costs the alignment a
point, so a copy above the wanted score has few of them.  These word pairs are the seeds.  As many of an
item's commonest pairs as a copy can do without are left out, so the rare ones decide.  Where enough
seeds of an item lie close to one diagonal, Smith and Waterman's local alignment over words gives the score.
No copy above the wanted score is missed.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.tables import slices, texts

SHORTEST = 3  # words of an item
TOGETHER = 3  # seeds near one diagonal that lead to an alignment; fewer if a copy may keep fewer
ITEMS = 100_000  # benchmark items that one pass over the documents looks for
HELD = 20_000  # places in documents that wait for their alignment
MATCH, MISMATCH, GAP = 2, -1, -1
_SIGNS = bytes(b if b >= 128 or chr(b).isalnum() else 0x20 for b in range(256))
# Thai, Lao, Burmese, Khmer, Japanese and Chinese put no spaces between words; their punctuation is no word.
_UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])|[\u3000-\u303f\uff00-\uff0f\uff1a-\uff20]")


def words(text: str) -> list[bytes]:
    """Lower-cased words; ASCII punctuation separates them.  Characters of scripts without spaces are words."""
    if not text.isascii():
        text = _UNSPACED.sub(lambda m: f" {m[1] or ''} ", text)
    return text.lower().encode("utf-8", "replace").translate(_SIGNS).split()


class Items:
    """A block of benchmark items with their words as numbers, and the seeds that lead to them."""

    def __init__(self, rows: list[tuple[int, str]], least: float) -> None:
        split = [(item, words(text)) for item, text in rows]
        count = Counter(w for _, ws in split for w in ws)
        self.number = {w: i for i, w in enumerate(sorted(count))}
        often = np.array([count[w] for w in self.number], dtype=np.float64)
        self.items = [(item, self.numbers(ws)) for item, ws in split if len(ws) >= SHORTEST]
        self.times = [Counter(ids.tolist()) for _, ids in self.items]
        self.lengths = np.array([len(ids) for _, ids in self.items], dtype=np.int64)
        self.needed = np.ones(len(self.items), dtype=np.int64)
        seeds = []
        for k, (_, ids) in enumerate(self.items):
            # Of L words, a copy keeps (2 * least - 1) * L - 1 pairs or more.  If that may be none, words are seeds.
            kept = math.ceil((2 * least - 1) * len(ids) - 1 - 1e-9)
            pairs = kept >= 1
            codes = self.pairs(ids) if pairs else self.singles(ids)
            kept = kept if pairs else max(1, math.ceil(least * len(ids) - 1e-9))
            self.needed[k] = min(TOGETHER, kept)
            common = often[ids[:-1]] * often[ids[1:]] if pairs else often[ids]
            rare = np.argsort(common, kind="stable")[: len(codes) - (kept - self.needed[k])]
            seeds.append(np.stack([codes[rare], np.full(len(rare), k), rare]))
        found = np.concatenate([np.empty((3, 0), dtype=np.int64), *seeds], axis=1)
        self.codes, self.seed_item, self.seed_at = found[:, np.argsort(found[0], kind="stable")]

    def numbers(self, of: list[bytes]) -> np.ndarray:
        """Each word's number, -1 if no item has it."""
        return np.fromiter(map(self.number.get, of, repeat(-1)), dtype=np.int64, count=len(of))

    def pairs(self, ids: np.ndarray) -> np.ndarray:
        """A code for each word and its follower; -1 unless both are known."""
        return np.where((ids[:-1] >= 0) & (ids[1:] >= 0), ids[:-1] * len(self.number) + ids[1:], -1)

    def singles(self, ids: np.ndarray) -> np.ndarray:
        return np.where(ids >= 0, ids + len(self.number) ** 2, -1)

    def places(self, ids: np.ndarray, row: np.ndarray, least: float) -> Iterator[tuple[int, int, list[int]]]:
        """(item's index, row, places where it may begin) for all that the texts' words lead to often enough."""
        codes = np.concatenate([self.pairs(ids), self.singles(ids)])
        at = np.concatenate([np.arange(len(ids) - 1), np.arange(len(ids))])
        first, last = np.searchsorted(self.codes, codes), np.searchsorted(self.codes, codes, side="right")
        times = last - first
        hit = np.flatnonzero(times)
        times = times[hit]
        seed = np.repeat(first[hit] - np.cumsum(times) + times, times) + np.arange(times.sum())
        at = np.repeat(at[hit], times)
        item, begin = self.seed_item[seed], at - self.seed_at[seed]
        group = item * (row[-1] + 1) + row[at]
        order = np.lexsort((begin, group))
        item, begin, group = item[order], begin[order], group[order]
        last = np.arange(len(group)) + self.needed[item] - 1
        inside = last < len(group)
        last = np.minimum(last, len(group) - 1)
        near = np.flatnonzero(inside & (group[last] == group) & (begin[last] - begin <= _slack(self.lengths[item], least)))
        for found in np.split(near, np.flatnonzero(np.diff(group[near])) + 1) if len(near) else ():
            yield int(item[found[0]]), int(group[found[0]] % (row[-1] + 1)), begin[found].tolist()


def _slack(length, least: float):
    """More words than this put in or left out would cost too much."""
    return (MATCH * length * (1 - least) / -GAP + 1) // 1


def align(item: np.ndarray, windows: list[np.ndarray]) -> np.ndarray:
    """Best local alignment of an item with each window: 1 for a verbatim copy, 0 for nothing in common."""
    width = max(map(len, windows))
    text = np.full((len(windows), width), -1, dtype=np.int64)
    for row, w in zip(text, windows, strict=True):
        row[: len(w)] = w
    slope = -GAP * np.arange(width + 1)
    score = np.zeros((len(windows), width + 1), dtype=np.int64)
    best = np.zeros(len(windows), dtype=np.int64)
    for word in item:
        new = np.maximum(score + GAP, 0)
        new[:, 1:] = np.maximum(new[:, 1:], score[:, :-1] + np.where(text == word, MATCH, MISMATCH))
        score = np.maximum.accumulate(new + slope, axis=1) - slope  # gaps in the item
        best = np.maximum(best, score.max(axis=1))
    return best / (MATCH * len(item))


def leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.6) -> DataFrame:
    """doc_id, item_id and score of every document that repeats at least ``least`` of a benchmark item.

    ``benchmark`` has item_id and text.  Null and empty texts repeat nothing; items of fewer than
    three words are too short to look for.  A character of a script without spaces is a word.  Repeated documents or items each get their
    row.  The items are taken in blocks of bounded size, each against all documents.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    benchmark = benchmark.select(F.col("item_id").cast("long"), "text").filter("text IS NOT NULL")
    blocks = -(-benchmark.count() // ITEMS)
    found = spark.createDataFrame([], "doc_id long, item_id long, score double")
    for block in range(blocks):
        rows = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found = found.unionByName(_leaks(docs, Items([(r["item_id"], r["text"]) for r in rows], least), least))
    return found


def _leaks(docs: DataFrame, items: Items, least: float) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(items)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text", size=1 << 20):
            out = _scores(sent.value, b.column("doc_id").to_pylist(), texts(b), least)
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(out, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["doc_id", "item_id", "score"])

    return docs.mapInArrow(aligned, "doc_id long, item_id long, score double")


def _scores(items: Items, doc_ids: list[int], of: list[str], least: float) -> tuple[list, list, list]:
    best: dict[tuple[int, int], float] = {}
    windows, held = defaultdict(list), 0  # by item: (row, words around its n-grams)

    def align_held() -> None:
        for k, found in windows.items():
            for i in range(0, len(found), 2048):
                some = found[i : i + 2048]
                for (row, _), score in zip(some, align(items.items[k][1], [w for _, w in some]).tolist(), strict=True):
                    if score >= least:
                        best[row, k] = max(score, best.get((row, k), 0))
        windows.clear()

    each = [items.numbers(words(text)) for text in of]
    apart = np.array([-1])  # no pair reaches from one text into the next
    ids = np.concatenate([part for text in each for part in (text, apart)])
    sizes = [len(text) + 1 for text in each]
    starts = np.cumsum([0, *sizes])
    for k, row, begins in items.places(ids, np.repeat(np.arange(len(each)), sizes), least):
        times, length = items.times[k], int(items.lengths[k])
        for window in _windows(each[row], [b - int(starts[row]) for b in begins], length, least):
            # No alignment scores more than the share of the item's words that are there.
            if sum(map(times.__getitem__, times.keys() & window.tolist())) >= least * length - 1e-9:
                windows[k].append((row, window))
                held += 1
        if held >= HELD:
            align_held()
            held = 0
    align_held()
    return [doc_ids[r] for r, _ in best], [items.items[k][0] for _, k in best], list(best.values())


def _windows(ids: np.ndarray, begins: list[int], length: int, least: float) -> Iterator[np.ndarray]:
    """The words around each place where an item of ``length`` words may begin, near ones together."""
    slack = int(_slack(length, least))
    i = 0
    while i < len(begins):
        after = bisect_right(begins, begins[i] + slack)
        yield ids[max(0, begins[i] - slack) : begins[after - 1] + length + slack]
        i = after
