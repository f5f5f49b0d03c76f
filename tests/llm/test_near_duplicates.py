import numpy as np
import xxhash

from postpulse.llm import near_duplicates as nd
from postpulse.operators.components import components


def plain_fingerprint(text: str) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], reach: int) -> dict[int, int]:
    label = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints.items():
            low = min(label[b] for b, y in prints.items() if (x ^ y).bit_count() <= reach)
            if low < label[a]:
                label[a], changed = low, True
    return label


def test_matches_brute_force(odd_documents):
    rows = odd_documents.filter("doc_id NOT IN (300, 301)").collect()
    prints = {r["doc_id"]: plain_fingerprint(r["text"]) for r in rows}
    found = {r["doc_id"]: r for r in nd.near_duplicates(odd_documents).collect()}
    assert len(found) == odd_documents.count()
    assert all(found[d]["fingerprint"] % 2**64 == p for d, p in prints.items())
    label = plain_components(prints, 4)
    assert {d: found[d]["component_id"] for d in label} == label
    assert found[111]["component_id"] == 3


def test_no_documents(no_documents):
    assert nd.near_duplicates(no_documents).collect() == []


def test_links_connect_what_all_pairs_would(spark, monkeypatch):
    """Chains of fingerprints a few bits apart, and a crowd that is split over several tasks."""
    monkeypatch.setattr(nd, "CROWD", 50)
    rng = np.random.default_rng(1)
    values = {int(v) for v in rng.integers(0, 2**64, 40, dtype=np.uint64)}
    for start in list(values)[:4]:
        for _ in range(60):
            start ^= sum(1 << int(b) for b in rng.choice(64, 3, replace=False))
            values.add(start)
    center = 0x0F0F0F0F12345678
    values |= {center ^ (1 << a) ^ (1 << b) for a in range(20) for b in range(a)}
    prints = {v: v for v in values}
    signed = [(v - 2**64 if v >> 63 else v,) for v in values]
    found = components(nd.links(spark.createDataFrame(signed, "fingerprint long"))).collect()
    root = {r["node"] % 2**64: r["root"] for r in found}
    label = plain_components(prints, 4)

    def groups(of):
        return {frozenset(v for v in values if of(v) == k) for k in {of(v) for v in values}}

    assert groups(lambda v: root.get(v, ("alone", v))) == groups(label.get)


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (100, 100)], "a long, b long")
    assert {tuple(r) for r in components(chain).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}
