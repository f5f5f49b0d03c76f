"""The documents that match each query best by their words, by a whole-number form of BM25.

Only the queries' words matter, so each document becomes a bag: how often it holds each of them,
and a measure of its length.  Documents with equal bags score alike.  So equal bags are grouped, each
group is scored once, and the best groups give up their documents by ascending doc_id.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.tables import slices
from postpulse.session import stored

# Letters and digits of ASCII and all bytes of other characters make words; only A to Z are lower-cased.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
ITEMS_PER_PASS = 50_000
BAGS_AT_ONCE = 20_000


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


def _bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, the number of words, and the document's known words with their counts, packed as integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            lengths, bags = [], []
            for text in batch.column("text").to_pylist():
                counts = Counter(words(text))
                lengths.append(counts.total())
                known = sorted((vocabulary[w], n) for w, n in counts.items() if w in vocabulary)
                bags.append(np.array(known, np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(bags, pa.binary())], ["doc_id", "n", "bag"])

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, "doc_id long, n long, bag binary")


def _word_documents(bags: DataFrame, size: int) -> dict[int, int]:
    """In how many documents each known word occurs; each batch of documents is counted before it is sent on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, np.int64)
        for batch in batches:
            held = np.frombuffer(b"".join(batch.column("bag").to_pylist()), np.int32)
            found += np.bincount(held[::2], minlength=size)
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], ["word", "df"])

    return dict(map(tuple, bags.select("bag").mapInArrow(run, "word long, df long").groupBy("word").agg(F.sum("df")).collect()))


def _best(classes: DataFrame, items: dict[int, dict[int, int]], k: int) -> DataFrame:
    """item, doc_id and score of the ``k`` best documents among the classes that a task sees together."""
    asked = defaultdict(list)
    for item, weights in items.items():
        for word, weight in weights.items():
            asked[word].append((item, weight))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for batch in batches:
            for at in range(0, batch.num_rows, BAGS_AT_ONCE):
                part = batch.slice(at, BAGS_AT_ONCE)
                bags = part.column("bag").to_pylist()
                held = np.frombuffer(b"".join(bags), np.int32).reshape(-1, 2).astype(np.int64)
                row = np.repeat(np.arange(len(bags)), [len(b) // 8 for b in bags])
                m = part.column("m").to_numpy()
                share = 1_000_000_000 * held[:, 1] // (1000 * held[:, 1] + 12 * m[row])
                order = np.argsort(held[:, 0], kind="stable")
                known, starts = np.unique(held[order, 0], return_index=True)
                postings = {w: (row[i], share[i]) for w, i in zip(known.tolist(), np.split(order, starts[1:]))}
                documents = part.column("documents")
                for item, weights in items.items():
                    scores = np.zeros(len(bags), np.int64)
                    for word, weight in weights.items():
                        if word in postings:
                            rows, shares = postings[word]
                            scores[rows] += weight * shares
                    least = max(1, best[item][-1][0] if len(best[item]) == k else 1)
                    likely = np.flatnonzero(scores >= least)
                    if len(likely) > k:  # the k-th best score; ties with it stay
                        likely = likely[scores[likely] >= np.partition(scores[likely], -k)[-k]]
                    if len(likely):
                        new = [(s, -d) for i, s in zip(likely.tolist(), scores[likely].tolist()) for d in documents[i].as_py()]
                        best[item] = sorted(best[item] + new, reverse=True)[:k]
        rows = [(item, -d, s) for item, found in best.items() for s, d in found]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], ["item", "doc_id", "score"])

    return classes.mapInArrow(run, "item long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` best documents for each row of ``queries`` (item_id, text).

    Words are runs of letters, digits and characters beyond ASCII; only A to Z are lower-cased.  A word that
    the query repeats counts again.  Only scores above 0 are listed, ties by ascending doc_id.  Null and
    empty texts match nothing; null ids stay.  Equal query rows count once; if one item_id has
    several texts, they make one query.  Repeated documents are documents of their own.
    """
    spark = docs.sparkSession
    texts = queries.select("item_id", F.col("text").cast("binary").alias("text")).distinct()
    asked: dict[int | None, Counter] = defaultdict(Counter)
    for item_id, text in texts.toLocalIterator():
        asked[item_id].update(words(bytes(text or b"")))
    ids = list(asked)
    found = [_search(docs, ids[at:at + ITEMS_PER_PASS], asked, k) for at in range(0, len(ids), ITEMS_PER_PASS)]
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for part in found:
        result = result.unionByName(part)
    return result


def _search(docs: DataFrame, ids: list[int | None], asked: dict[int | None, Counter], k: int) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = {w: i for i, w in enumerate(sorted({w for item in ids for w in asked[item]}))}
    bags = stored(_bags(docs, vocabulary), "bags")
    documents, total = bags.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    holding = _word_documents(bags, len(vocabulary))
    weight = {w: math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1))) for w, i in vocabulary.items()}
    items = {n: {vocabulary[w]: c * weight[w] for w, c in asked[item].items()} for n, item in enumerate(ids)}

    measured = bags.filter("length(bag) > 0").withColumn("m", F.expr(f"75 + (25 * n * {documents}) div {max(total or 0, 1)}"))
    alike = Window.partitionBy("m", "bag").orderBy("doc_id")
    first = measured.select("m", "bag", "doc_id", F.row_number().over(alike).alias("place")).filter(F.col("place") <= k)
    classes = first.groupBy("m", "bag").agg(F.collect_list("doc_id").alias("documents"))
    ranked = _best(classes, items, k).withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")))
    names = spark.createDataFrame(list(enumerate(ids)), "item long, item_id long")
    return ranked.filter(F.col("rank") <= k).join(names, "item").select("item_id", "rank", "doc_id", "score")
