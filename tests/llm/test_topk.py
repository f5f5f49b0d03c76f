import numpy as np
import pytest

from postpulse.llm import topk


@pytest.mark.parametrize("block", [64, 1 << 16])
def test_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(topk, "BLOCK", block)
    rng = np.random.default_rng(5)
    values = rng.integers(-40, 40, (300, 7))
    values[50:120] = values[50]  # many ties
    values[0] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    vectors = spark.createDataFrame([*rows, (999, None)], "vec_id long, values array<int>")
    asked = vectors.filter("vec_id % 25 = 0").withColumnRenamed("vec_id", "query_id")
    found = topk.top_k(vectors, asked, k=20).collect()
    scores, expected = values @ values.T, set()
    for q in range(0, 300, 25):
        best = sorted((-int(s), i) for i, s in enumerate(scores[q]) if i != q)[:20]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found} == expected


def test_few_or_no_candidates(spark):
    vectors = spark.createDataFrame([(1, [1, -2]), (2, [3])], "vec_id long, values array<int>")
    asked = vectors.withColumnRenamed("vec_id", "query_id")
    assert {tuple(r) for r in topk.top_k(vectors, asked).collect()} == {(1, 1, 2, 3), (2, 1, 1, 3)}
    assert topk.top_k(vectors.limit(0), asked).collect() == []


def test_large_values_and_repeated_rows(spark):
    rows = [(1, [2**33, 1]), (2, [-(2**20), 5]), (3, [7, 2**25]), (3, [7, 2**25]), (4, [1, 1])]
    vectors = spark.createDataFrame(rows, "vec_id long, values array<long>")
    asked = spark.createDataFrame([rows[4], rows[4], rows[2]], "query_id long, values array<long>")
    found = [tuple(r) for r in topk.top_k(vectors, asked, k=3).orderBy("query_id", "rank").collect()]
    assert found == [(3, 1, 1, 7 * 2**33 + 2**25), (3, 2, 2, -7 * 2**20 + 5 * 2**25), (3, 3, 4, 7 + 2**25),
                     (4, 1, 1, 2**33 + 1), (4, 2, 3, 7 + 2**25), (4, 3, 3, 7 + 2**25)]
