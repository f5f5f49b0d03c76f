"""Each stage of the corpus pipeline, and all of them together."""

import tempfile

import pytest

import corpus_pipeline as pipeline
from tests.llm.conftest import DOCUMENTS, prose

ITEM = prose(900, 40)


@pytest.fixture(scope="module")
def folder(spark, odd_documents):
    """A corpus with copies, a benchmark passage, repeated rows and a made-up credential."""
    path = tempfile.mkdtemp(prefix="corpus-", dir="/tmp")
    more = [(400, f"{prose(1, 50)} {ITEM} {prose(2, 50)}", "en", "src9", 0), (401, f"{prose(3, 60)} password = 'q1w2e3r4t5'", "en", "src9", 0)]
    more += [(402, prose(402, 80), "en", "src9", 0)] * 2
    odd_documents.unionByName(spark.createDataFrame(more, DOCUMENTS)).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _ids(docs):
    return sorted(r["doc_id"] for r in docs.select("doc_id").collect())


def test_one_document_of_each_group_stays(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = pipeline.one_of_each(spark, docs, folder)
    ids = _ids(kept)
    assert kept.columns == docs.columns and len(ids) == len(set(ids))
    assert {3, 6, 400, 401, 402} <= set(ids) and not set(range(100, 112)) & set(ids)


def test_benchmark_passages_go_and_secrets_are_masked(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = pipeline.without_benchmarks(spark, docs, folder)
    assert clean.columns == docs.columns and sorted([*_ids(clean), 400]) == _ids(docs)
    masked = {r["doc_id"]: r["text"] for r in pipeline.without_secrets(spark, docs, folder).collect()}
    assert masked[401].endswith("password = '[SECRET]'") and masked[402] == prose(402, 80)


def test_all_stages(spark, folder):
    ids = set(_ids(pipeline.run(spark, folder)))
    assert {0, 1, 2, 3, 6, 300, 401, 402} <= ids
    assert not ids & {*range(100, 112), 200, 201, 202, 203, 400}


def test_stages_take_an_empty_table(spark, folder, no_documents):
    for _, stage in pipeline.STAGES:
        assert stage(spark, no_documents, folder).count() == 0
