"""Token ids against the sentencepiece library, on odd and random texts."""

import os
import random

import pytest

from postpulse.llm.pieces import Encoder, decode, encode


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_random_texts_equal_the_library(model):
    rng, own = random.Random(3), Encoder(model)
    parts = [*"abcdefgehinorst" * 3, *"   \n\t'.,=-_", "the", "ing", "tion", "  ", "    ", "▁", "é", "ß", "你好", "の", "😀", "<0x0A>", "<s>", "\x00", " ", "ﬁ"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 60)))
        assert own.encode(text).tolist() == own.library.encode(text), repr(text)


def test_long_texts_without_spaces_equal_the_library(model):
    own = Encoder(model)
    for text in ("a" * 50_000, " " * 3001, "ab" * 20_000, "=" * 999 + "-" * 999, "\n" * 5000, "".join(random.Random(1).choices("etaoin", k=40_000)), "好" * 9999):
        assert own.encode(text).tolist() == own.library.encode(text)


def test_tables_round_trip(spark, model, odd_documents, no_documents):
    docs = odd_documents.union(odd_documents.limit(3)).withColumnRenamed("source", "decoded_")
    rows = decode(encode(docs, model), model).collect()
    library = Encoder(model).library
    assert len(rows) == docs.count()
    for row in rows:
        assert row["ids"] == library.encode(row["text"] or "") and row["decoded"] == library.decode(row["ids"]) == (row["text"] or "")
    assert decode(encode(no_documents, model), model).count() == 0
