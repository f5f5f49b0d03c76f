from collections import Counter, defaultdict
from zlib import crc32

from postpulse.llm.sharding import assign_shards


def test_balance_groups_and_slots(spark):
    rows = [(i, "word " * (i * i % 97), 0) for i in range(3000)] + [(5000 + i, "copied text", 0) for i in range(100)] + [(9000, None, 0), (9001, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    found = assign_shards(docs, shards=8, buckets=512).collect()
    text = {i: t or "" for i, t, _ in rows}
    assert len(found) == len(rows)
    assert all(r["size"] == len(text[r["doc_id"]].encode()) + 1 and r["text_crc32"] == crc32(text[r["doc_id"]].encode()) for r in found)
    sizes, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in found:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        homes[text[r["doc_id"]]].add(r["shard"])
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_a_group_larger_than_a_shard_is_spread(spark):
    docs = spark.createDataFrame([(i, "same" if i < 900 else f"text {i}") for i in range(1500)], "doc_id long, text string")
    rows = Counter(r["shard"] for r in assign_shards(docs, shards=4, buckets=256).collect())
    assert len(rows) == 4 and max(rows.values()) - min(rows.values()) < 30


def test_no_documents(no_documents):
    assert assign_shards(no_documents).collect() == []
