"""A training corpus from raw documents: known languages, no near-copies, no benchmark passages,
no live secrets, packed into sequences.

Each stage reads the table that the one before it wrote.  All but the last keep the columns of
the documents.  Null, empty and repeated rows pass like any others unless a stage says
otherwise, and an empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import secrets
from postpulse.llm.decontamination import leaks
from postpulse.llm.language import UNKNOWN, identify, train
from postpulse.llm.near_duplicates import near_duplicates
from postpulse.llm.packing import pack
from postpulse.session import stored


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language: texts that are null or have no letter.  The classifier learns from
    the documents' own lang values."""
    name = "language"
    while name in docs.columns:
        name += "_"
    model = train(docs, per_language=1000)
    if not model.languages:  # nothing to learn from, but a text still needs a letter
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return identify(docs, model, name).filter(f"`{name}`.lang_pred != '{UNKNOWN}'").drop(name)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-copies, and one of equal texts under one doc_id."""
    copies = near_duplicates(docs, words=4, reach=4).filter("doc_id != component_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id").alias("repeated")
    kept, same = kept.alias("kept"), F.col("kept.doc_id").eqNullSafe(F.col("repeated.doc_id"))
    return kept.join(repeated, same, "left_anti").unionByName(kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat a benchmark item, verbatim or edited."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return docs.join(leaks(docs, benchmark, least=0.6), "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace live-looking credentials in the texts; no document is dropped."""
    return secrets.redact(docs)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences of 4096 tokens, similar documents together."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(docs, vocabulary, end_id=2, length=4096)


STAGES = [
    ("languages", known_languages),
    ("near-duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each result written and read back."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
