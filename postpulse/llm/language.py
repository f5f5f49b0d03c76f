"""Language of texts by error-correcting output codes.

Each language has a codeword of bits.  For each bit a binary classifier over letter trigrams
learns to tell the languages that have it set from the others.  A text gets the
language whose codeword is nearest to what the classifiers say, each bit's loss weighted by how
reliable that bit is for that language.  If two codewords are about as near, the text is
marked as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.llm.tables import slices, texts

SLOTS = 1 << 15  # of hashed trigrams
UNKNOWN = "und"
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 0x20 for b in range(256))


def grams(text: str) -> np.ndarray:
    """Hashed trigrams of the UTF-8 bytes of a text's lower-cased letters, one space between words."""
    letters = np.frombuffer(b" " + b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS).split()) + b" ", dtype=np.uint8)
    if len(letters) < 3:
        return np.empty(0, dtype=np.uint32)
    wide = letters.astype(np.uint32)
    return ((wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761)) >> np.uint32(17)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def codewords(languages: int) -> np.ndarray:
    """A row of bits for each language, all columns different splits of the languages.

    Every split for up to six languages; for more, of many random matrices the one whose
    nearest rows are farthest apart.
    """
    if languages <= 6:
        splits = range(1, max(2, 1 << (languages - 1)))
        return np.array([[s >> k & 1 for s in splits] for k in range(languages)], dtype=np.int8)
    rng, best, width = np.random.default_rng(3), (-1, None), 10 * int(np.ceil(np.log2(languages)))
    for _ in range(200):
        code = rng.integers(0, 2, (languages, width), dtype=np.int8)
        split = (code.sum(axis=0) % languages > 0).all()
        apart = min((a != b).sum() for a, b in combinations(code, 2)) if split else -1
        best = max(best, (apart, code), key=lambda x: x[0])
    return best[1]


class LanguageModel:
    """Binary classifiers for the bits of the languages' codewords."""

    def __init__(self, languages: list[str], counts: np.ndarray) -> None:
        """``counts``: a row of trigram counts for each language."""
        self.languages = languages
        if not languages:
            return
        self.code = codewords(len(languages))
        rates = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)  # each language counts alike
        self.weights = np.stack([
            np.log(rates[bit == 1].mean(axis=0) / rates[bit == 0].mean(axis=0)) if 0 < bit.sum() < len(bit) else np.zeros(SLOTS)
            for bit in self.code.T
        ]).astype(np.float32)
        # How far a typical text of a language lies on the right side of each bit.
        sides = np.where(self.code == 1, 1, -1)
        margin = np.maximum(sides * (rates @ self.weights.T), 1e-3)
        self.reliable = margin / margin.sum(axis=1, keepdims=True)

    def predict(self, text: str, close: float = 0.02) -> tuple[str, float, bool]:
        """(language, score from 0 to 1, whether another language is about as near)."""
        found = grams(text) if has_letter(text) else np.empty(0, dtype=np.uint32)
        if not len(found) or not self.languages:
            return UNKNOWN, 0.0, True
        said = np.zeros(len(self.weights))
        for at in range(0, len(found), 1 << 18):
            some = found[at : at + (1 << 18)]
            said += [w[some].sum(dtype=np.float64) for w in self.weights]
        sides = np.where(self.code == 1, 1, -1)
        # The mean over a few trigrams is noisy, so it counts less.
        loss = (self.reliable * np.logaddexp(0, -sides * said / np.sqrt(len(found)))).sum(axis=1)
        near = np.exp(-(loss - loss.min()) * 2)
        score = near / near.sum()
        order = np.argsort(-score, kind="stable")
        tied = len(order) > 1 and score[order[0]] - score[order[1]] < close
        return self.languages[order[0]], float(score[order[0]]), bool(tied)


def train(labelled: DataFrame, per_language: int = 1000) -> LanguageModel:
    """Fit on at most ``per_language`` documents of each value of lang, picked by a hash of their doc_id.

    Rows without text or lang teach nothing.
    """
    labelled = labelled.filter("text IS NOT NULL AND lang IS NOT NULL")
    pick = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = labelled.select("doc_id", "lang").withColumn("nth", F.row_number().over(pick)).filter(F.col("nth") <= per_language)

    def count(rows: pa.Table) -> pa.Table:
        total = np.zeros(SLOTS, dtype=np.int64)
        for text in rows.column("text").to_pylist():
            total += np.bincount(grams(text), minlength=SLOTS)
        return pa.table({"lang": [rows.column("lang")[0].as_py()], "counts": [total.astype("<i8").tobytes()]},
                        schema=pa.schema({"lang": pa.string(), "counts": pa.binary()}))

    sample = labelled.select("doc_id", "text").join(F.broadcast(picked.select("doc_id", "lang")), "doc_id")
    rows = sample.groupBy("lang").applyInArrow(count, "lang string, counts binary").orderBy("lang").collect()
    return LanguageModel([r["lang"] for r in rows], np.array([np.frombuffer(r["counts"], "<i8") for r in rows], dtype=np.float64).reshape(-1, SLOTS))


def identify(docs: DataFrame, model: LanguageModel, name: str = "language") -> DataFrame:
    """``docs`` with a column ``name`` of (lang_pred, score, ambiguous) added.

    A text that is null or has no letter gets ``und``, score 0 and ambiguous.  Whole texts are read.
    """
    found = T.StructType().add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text"):
            said = list(zip(*map(shared.value.predict, texts(b)), strict=True)) or [[], [], []]
            parts = [pa.array(c, type=t) for c, t in zip(said, (pa.string(), pa.float64(), pa.bool_()), strict=True)]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.StructArray.from_arrays(parts, found.names)], [*b.schema.names, name])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(name, found)]))
