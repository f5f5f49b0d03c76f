import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from postpulse.llm.packing import hilbert, pack
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_rebuild_every_document(odd_documents, vocabulary):
    pieces = pack(odd_documents, vocabulary, end_id=2, length=128).collect()
    plain, found, filled = Tokenizer.from_file(vocabulary), {}, {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"] > 0 and p["start"] == len(found.get(p["doc_id"], []))
        found.setdefault(p["doc_id"], []).extend(ids)
        filled.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    assert found == {r["doc_id"]: [*plain.encode(r["text"] or "", add_special_tokens=False).ids, 2] for r in odd_documents.collect()}
    for sequence, parts in filled.items():
        ends = [0, *np.cumsum([length for _, length in sorted(parts)]).tolist()]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1]
        assert ends[-1] == 128 or sequence == max(filled)


def test_rows_without_an_id_of_their_own_are_packed_once_each(spark, vocabulary):
    rows = [(None, prose(1, 90)), (None, None), (7, prose(2, 90)), (7, prose(2, 90)), (7, prose(3, 40)), (8, prose(4, 60))]
    pieces = pack(spark.createDataFrame(rows, "doc_id long, text string"), vocabulary, end_id=2, length=64).collect()
    plain, packed = Tokenizer.from_file(vocabulary), []
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["sequence_id"] * 64 + p["offset"] == sum(len(ids) for _, ids in packed)
        if p["start"] == 0:
            packed.append((p["doc_id"], []))
        packed[-1][1].extend(np.frombuffer(p["ids"], "<u4").tolist())
    expected = [(doc, [*plain.encode(text or "", add_special_tokens=False).ids, 2]) for doc, text in rows]
    assert sorted(packed, key=str) == sorted(expected, key=str)


def test_no_documents(no_documents, vocabulary):
    assert pack(no_documents, vocabulary, end_id=2).collect() == []


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_curve_steps_to_a_neighbour_each_time(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions)).reshape(dimensions, -1)
    place = hilbert(cells, bits)
    assert sorted(place.tolist()) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(place)], axis=1)).sum(axis=0) == 1).all()
