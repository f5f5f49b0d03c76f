"""Training sequences of similar documents, packed along a space-filling curve.

Each document's token counts are hashed and projected to a few dimensions, and its place on a
Hilbert curve through them becomes its sort key, so neighbours on the curve have similar
words.  The documents are laid end to end in that order and cut every ``length`` tokens, which
fills every sequence but the last.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from postpulse.llm.tables import slices, texts
from postpulse.session import stored

DIMENSIONS, BITS = 4, 12  # of the curve, and of each of its coordinates
REMEMBERED = 1_000_000  # words whose ids a worker keeps


class WordIds(dict):
    """Token ids of white-space separated words, packed as little-endian 16-bit numbers.

    The vocabulary's splitting rule never joins characters across white space or across the border
    between letters and other signs, so ids can be looked up word by word.  A word of letters alone
    goes straight to the merges; everything else takes the tokenizer's whole path.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self.full, self.letters = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters.normalizer = None
        if self.full.get_vocab_size() > 1 << 16:
            raise ValueError("packing stores ids in 16 bits; the vocabulary is larger")

    def __missing__(self, word: bytes) -> bytes:
        core = word.rstrip(b".,;:!?*%#$&")
        if 0 < len(core) < len(word) and core[-1:].isalpha():
            found = self[core] + self[word[len(core) :]]
        elif word.isalpha():
            found = _packed([t.id for t in self.letters.model.tokenize(word.lower().decode())])
        else:
            text = word.decode("utf-8", "replace")
            plain = text.isalpha() and unicodedata.is_normalized("NFC", text) and "Σ" not in text and "İ" not in text
            one = self.letters.encode(text.lower(), add_special_tokens=False) if plain else self.full.encode(text, add_special_tokens=False)
            found = _packed(one.ids)
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found
        return found

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.encode("utf-8", "replace").split()))


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u2").tobytes()


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """doc_id, tokens (their number), ids (packed) and place on the curve of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = WordIds(tokenizer), _packed([end_id])
        project = np.random.default_rng(11).standard_normal((DIMENSIONS, 1 << 16), dtype=np.float32)
        for b in slices(batches, "text", 4 << 20):
            ids = [words.of(t) + end for t in texts(b)]
            lengths = np.array([len(i) // 2 for i in ids])
            flat = np.frombuffer(b"".join(ids), dtype="<u2")
            starts = np.cumsum(lengths) - lengths
            # The mean of random signs shrinks with the length's root; scaling it back spreads the documents.
            points = np.stack([np.add.reduceat(axis[flat], starts) for axis in project]) / lengths
            place = hilbert(np.clip((np.tanh(points * 2) + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64), BITS)
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(lengths), pa.array(ids, type=pa.binary()), pa.array(place)], ["doc_id", "tokens", "ids", "place"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, tokens long, ids binary, place long")


def hilbert(points: np.ndarray, bits: int) -> np.ndarray:
    """Position of each point (a column of ``points``) on the Hilbert curve, after Skilling (2004)."""
    x = points.copy()
    for level in reversed(range(1, bits)):
        high, low = 1 << level, (1 << level) - 1
        for axis in x:
            turned = axis & high > 0
            swap = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in reversed(range(1, bits)):
        flip ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= flip
    out = np.zeros_like(x[0])
    for level in reversed(range(bits)):
        for axis in x:
            out = out << 1 | (axis >> level & 1)
    return out


def pack(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096) -> DataFrame:
    """Pieces of documents in training sequences.

    One row per piece: doc_id, start (tokens of the document before it), length, ids (its tokens as
    little-endian 32-bit numbers), doc_tokens, sequence_id and offset (its place there).  A document is its
    tokens and then ``end_id``; a null or empty text is that one token.  Every row is a document of its own,
    also one whose doc_id is null or repeated; documents of equal place follow their doc_id.  An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    ready = stored(tokenized(docs, tokenizer, end_id).withColumn("row", F.monotonically_increasing_id()), "tokenized")
    # Ranges of the curve, each ordered by its own task; only sizes are sorted, not the tokens.
    ranged = stored(
        ready.select("row", "doc_id", "tokens", "place").repartitionByRange("place", "doc_id", "row").withColumn("range", F.spark_partition_id()),
        "curve-order",
    )
    sums = ranged.groupBy("range").agg(F.sum("tokens").alias("sum")).orderBy("range").collect()  # one row per partition
    before, firsts = 0, []
    for row in sums:
        firsts.append((row["range"], before))
        before += row["sum"]
    along = Window.partitionBy("range").orderBy("place", "doc_id", "row")
    placed = ranged.join(F.broadcast(spark.createDataFrame(firsts, "range int, first long")), "range").select(
        "row", (F.col("first") + F.sum("tokens").over(along) - F.col("tokens")).alias("at")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "ids", 4 << 20):
            rows = []
            for doc, packed, at in zip(*(b.column(c).to_pylist() for c in ("doc_id", "ids", "at")), strict=True):
                ids = np.frombuffer(packed, dtype="<u2").astype("<u4")
                edges = [0, *range(length - at % length, len(ids), length), len(ids)]
                rows += [(doc, a, e - a, ids[a:e].tobytes(), len(ids), (at + a) // length, (at + a) % length) for a, e in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), TYPES, strict=True)], NAMES)

    return ready.select("row", "doc_id", "ids").join(placed, "row").mapInArrow(
        cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


NAMES = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
