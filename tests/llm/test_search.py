"""Ranked search against scoring every document with every query."""

import math
import random
import re
from collections import Counter

from postpulse.llm.search import search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_search(docs, items, k):
    said = {d: Counter(WORD.findall((t or "").translate(UPPER))) for d, t in docs}
    n = sum(1 for c in said.values() if c)
    total = sum(c.total() for c in said.values())
    df = Counter(w for c in said.values() for w in c)
    rows = []
    for item, text in items:
        scores = []
        for d, counts in said.items():
            m = 75 + 25 * counts.total() * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (1_000_000_000 * counts[w] // (1000 * counts[w] + 12 * m))
                        for w in WORD.findall((text or "").translate(UPPER)) if w in counts)
            if score > 0:
                scores.append((-score, d))
        rows += [(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scores)[:k])]
    return sorted(rows, key=repr)


def test_equals_scoring_everything(spark):
    rng = random.Random(2)
    some = ["the", "The", "of", "Élan", "élan", "x1", "你好", "rare", "a_b", "İ", "zebra", "tail-end"]
    texts = [" ".join(rng.choices(some, k=rng.randint(0, 15))) for _ in range(150)]
    docs = list(enumerate([*texts, *texts[:40] * 3, "hot copy of the rare text", None, "", " ,;", "the " * 30_000] + ["hot copy"] * 200))
    items = [(i, " ".join(rng.choices(some, k=rng.randint(1, 9)))) for i in range(12)] + [(50, None), (51, "missing"), (52, "hot hot copy"), (None, "zebra")]
    rows = [(d, t, f"{d}", None) for d, t in docs]
    found = search(spark.createDataFrame(rows, "doc_id long, text string, bag string, m int"), spark.createDataFrame([*items, items[0]], "item_id long, text string"), k=7)
    assert sorted(map(tuple, found.collect()), key=repr) == plain_search(docs, items, 7)


def test_empty_tables(spark, no_documents):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search(no_documents, items, k=3).count() == 0
    assert search(spark.createDataFrame([(1, "a")], "doc_id long, text string"), items.limit(0), k=3).count() == 0
