"""Texts as token ids of a SentencePiece BPE model, and back.

BPE merges the best-scored neighbours again and again.  Its result can be found from left to right
instead: take the longest piece that begins here; keep it if merging it anew together with the piece
before it gives back these two pieces; else try shorter ones, or go back one piece.  A position
from which no way led on is marked and never tried again.  So the time grows with the text's length,
also for texts without spaces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from postpulse.llm.tables import slices, texts

SPACE = "▁"  # stands for a space in pieces
KEPT_WORDS, KEPT_PAIRS = 200_000, 2_000_000


class Encoder:
    """BPE encoding with the vocabulary, scores and normalisation of a SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        special = (self.library.is_control, self.library.is_unknown, self.library.is_byte)
        self.ids = {self.library.id_to_piece(i): i for i in ids if not any(f(i) for f in special)}
        self.scores = {piece: self.library.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.has_bytes = self.library.is_byte(self.bytes[0])
        # Pieces that merging can reach, numbered by length; characters the model lacks follow as they are met.
        self.pieces = sorted((p for p in self.ids if len(self._merged(p)) == 1), key=len)
        self.sizes = [len(p) for p in self.pieces]
        self.numbers = {p: n for n, p in enumerate(self.pieces)}
        self.shorter = [next((self.numbers[p[:n]] for n in range(len(p) - 1, 0, -1) if p[:n] in self.numbers), -1) for p in self.pieces]
        self.starts = ahocorasick.Automaton()
        for piece, number in self.numbers.items():
            self.starts.add_word(piece, (number, len(piece) - 1))
        self.starts.make_automaton()
        self.fits: dict[tuple[int, int], bool] = {}
        # Texts can be cut where no piece crosses: before spaces, and around breaks that only stand alone.
        breaks = "".join(c for c in "\n\t" if not any(c in p for p in self.ids if len(p) > 1))
        crossed = any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.cut = re.compile("(?s).+" if crossed else f"{SPACE}*[^{SPACE}{breaks}]+|[{SPACE}]+|[{SPACE}{breaks}]")
        self.words: dict[str, bytes] = {}

    def _merged(self, text: str) -> tuple[str, ...]:
        """The pieces of a short text, by merging."""
        parts = list(text)
        while True:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                return tuple(parts)
            at = min(pairs)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _fit(self, before: int, piece: int) -> bool:
        """Whether merging both anew keeps them apart as they are."""
        pair = (before, piece)
        if pair not in self.fits:
            if len(self.fits) >= KEPT_PAIRS:
                self.fits.clear()
            first, second = self.pieces[before], self.pieces[piece]
            self.fits[pair] = self._merged(first + second) == (first, second)
        return self.fits[pair]

    def _character(self, character: str) -> int:
        if character not in self.numbers:
            self.numbers[character] = len(self.pieces)
            self.pieces.append(character)
            self.sizes.append(1)
            self.shorter.append(-1)
        return self.numbers[character]

    def split(self, text: str) -> list[int]:
        """The numbers of the pieces that merging the text would end with."""
        longest = [-1] * len(text) + [0]
        for end, (number, before) in self.starts.iter(text):
            longest[end - before] = number  # longer ones end later
        open_ends = bytearray(b"\1" * len(longest))
        found: list[int] = []
        at, piece = 0, longest[0]
        while at < len(text):
            if piece < 0:
                piece = self._character(text[at])
            end = at + self.sizes[piece]
            if open_ends[end] and (not found or self._fit(found[-1], piece)):
                found.append(piece)
                at, piece = end, longest[end]
                continue
            piece = self.shorter[piece]
            while piece < 0:  # nothing fits here: never come back, and shorten the piece before
                open_ends[at] = 0
                piece = found.pop()
                at -= self.sizes[piece]
                piece = self.shorter[piece]
        return found

    def _ids(self, piece: str) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.bytes[b] for b in piece.encode()] if self.has_bytes else [self.library.unk_id()]

    def encode(self, text: str) -> np.ndarray:
        out = []
        for word in self.cut.findall(self.library.normalize(text)):
            ids = self.words.get(word)
            if ids is None:
                ids = np.array([i for n in self.split(word) for i in self._ids(self.pieces[n])], np.int32).tobytes()
                if len(self.words) >= KEPT_WORDS:
                    self.words.clear()
                if len(word) < 100:
                    self.words[word] = ids
            out.append(ids)
        return np.frombuffer(b"".join(out), np.int32)


@lru_cache(2)
def encoder(model: bytes) -> Encoder:
    """The encoder of a model, made once per process."""
    return Encoder(model)


def encode(docs: DataFrame, model: bytes, ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of every whole ``text`` in the column ``ids``.

    ``model`` is the content of a SentencePiece BPE model's file.  The ids equal those of the
    sentencepiece library without begin and end ids.  A null text counts as empty and has no ids.
    Other columns, repeated rows and empty tables stay as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = encoder(model)
        for batch in batches:
            for part in slices(iter([batch]), "text", size=4 << 20):
                found = [of.encode(t) for t in texts(part)]
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*found, np.empty(0, np.int32)])))
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, ids])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, model: bytes, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its ``ids`` stand for in the column ``text``; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = encoder(model).library
        for batch in batches:
            for part in slices(iter([batch]), ids, size=4 << 20):
                ends = np.cumsum(pc.fill_null(pc.list_value_length(part.column(ids)), 0))
                lists = np.split(part.column(ids).flatten().to_numpy(), ends[:-1])
                column = pa.array([library.decode(i.tolist()) if len(i) else "" for i in lists], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, text])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField(text, T.StringType())]))
