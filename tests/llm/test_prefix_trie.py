"""The prefix trie against a plain one built in memory, and its queue against sorting."""

import hashlib
import random
from collections import defaultdict

from postpulse.llm.prefix_trie import SpillingQueue, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(turns, more=()):
    talks = defaultdict(list, {c: [] for c in more})
    for conv_id, turn, role, text, _ in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        talks[conv_id].append((role or "", text or ""))
    members = defaultdict(list)
    for conv_id in sorted(talks):
        for depth in range(len(talks[conv_id]) + 1):
            members[tuple(talks[conv_id][:depth])].append(conv_id)
    rows = []
    for node, inside in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in inside if len(talks[c]) == len(node))
        rows.append((inside[0], len(node), members[node[:-1]][0] if node else None, len(inside), len(children), len(leaves), saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def test_equals_a_plain_trie(spark):
    rng = random.Random(5)
    # Made-up turns from few texts, so that many conversations begin alike.
    turns = [(c, t, rng.choice(["user", "assistant"]), rng.choice(["a", "ü", "long " * 9]), "x") for c in range(-3, 60) for t in range(rng.randint(1, 6))]
    turns += [(100 + c, t, "user", "hot", None) for c in range(80) for t in range(3)]  # copies
    turns += [(20_000, None, None, None, None), (20_000, 0, "", "", None), (20_001, 1, "user", "x" * 100_000, None), (20_001, 1, "user", "x" * 100_000, None)]
    ids = [7, 300, 301]  # the last two have no turns
    found = prefix_trie(spark.createDataFrame(turns, TURNS), spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()
    assert sorted(map(tuple, found), key=repr) == plain_trie(turns, ids)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_queue_gives_sorted_items_with_little_memory():
    rng, queue = random.Random(1), SpillingQueue(limit=7)
    items = [(rng.randint(0, 50), rng.random()) for _ in range(500)]
    for item in items[:300]:
        queue.push(item)
    first = [queue.pop() for _ in range(100)]
    assert first == sorted(items[:300])[:100]
    for item in items[300:]:
        queue.push(item)
    rest = []
    while queue.peek():
        assert queue.peek() == (item := queue.pop())
        rest.append(item)
    assert sorted(first + rest) == sorted(items) and rest == sorted(rest)
