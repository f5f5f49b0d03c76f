"""Context-tree weighting over the bytes of words.

A word is coded byte by byte, each byte as eight binary decisions, and ends with a space; the
empty word ends a text.  The contexts of a byte are the bytes before it back to the space that
precedes its word, at every length from none to ``DEPTH``.  Each context keeps a Krichevsky-Trofimov
estimate at each binary decision.  Going from the shortest context to the longest, an estimate is
mixed with what the shorter contexts say; its weight is the posterior probability that the context
needs an estimate of its own, given the training counts.  A context that holds the same counts as the
next shorter one adds nothing and is passed over.

A context and the byte after it form one 64-bit key, the latest byte of the context first.  Contexts
that end alike are therefore neighbours in the order of keys, at every length.
"""

from __future__ import annotations

import numpy as np

DEPTH = 7  # bytes of the longest context; with the byte after it, they fill a key
SHORT = 2  # contexts up to this length are few enough to be looked up in every task
SHORTENED = ~np.uint64((1 << (64 - 8 * SHORT)) - 256)  # the bits of a key that such a context fills, and its byte
# Chance given beforehand to a decision always going one way, after short contexts and after longer ones.
SURE, SURE_LONG = 0.2, 0.9


class Positions:
    """Every byte to code in a list of words, as a key with its context."""

    def __init__(self, words: list[bytes]) -> None:
        text = np.frombuffer(b" " + b"".join(w + b" " for w in words), dtype=np.uint8).astype(np.uint64)
        self.lengths = np.array([len(w) + 1 for w in words], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        at = np.arange(len(text) - 1) - np.repeat(self.starts, self.lengths)
        self.keys = text[1:].copy()
        for back in range(min(DEPTH, len(text) - 1)):
            self.keys[back:] |= np.where(at[back:] >= back, text[: len(text) - 1 - back] << np.uint64(56 - 8 * back), np.uint64(0))


class Ones:
    """For sorted distinct keys, the probability of a one at each of the eight decisions of the byte."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, short: Ones | None = None) -> None:
        """``counts`` are training counts, 0 for keys that are only asked about.

        Without ``short`` the keys hold contexts up to ``SHORT`` bytes and their counts.  With it, they are
        all keys of some contexts that are one byte longer, and ``short`` gives what the shorter ones say.
        """
        self.keys, self.counts = keys, counts
        if short is None:
            self.ones, self.total = np.full((8, len(keys)), 0.5), np.full(len(keys), np.inf)
            depths = range(SHORT + 1)
        else:
            known = np.searchsorted(short.keys, keys & SHORTENED)
            self.ones, self.total = short.ones[:, known], short.total[known]
            depths = range(SHORT + 1, DEPTH + 1)
        for depth in depths:
            self._refine(depth)

    def _refine(self, depth: int) -> None:
        """Mix in the estimates of the contexts of ``depth`` bytes."""
        context = self.keys >> np.uint64(64 - 8 * depth) if depth else np.zeros_like(self.keys)
        group = np.cumsum(np.r_[False, context[1:] != context[:-1]][: len(context)])
        total = np.bincount(group, self.counts)[group] if len(group) else self.total
        rows = np.flatnonzero((total > 0) & (total < self.total))
        self.total = total
        if not len(rows):
            return
        pairs, first, where = np.unique(group[rows] << 8 | (self.keys[rows] & np.uint64(255)).astype(np.int64), return_index=True, return_inverse=True)
        counts, first = np.bincount(where, self.counts[rows]), rows[first]
        for bit in range(8):
            node = pairs >> (8 - bit)
            starts = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
            ones = np.add.reduceat(counts * (pairs >> (7 - bit) & 1), starts)
            mixed = _weighted(self.ones[bit, first[starts]], np.add.reduceat(counts, starts) - ones, ones, SURE if depth <= SHORT else SURE_LONG)
            self.ones[bit, rows] = np.repeat(mixed, np.diff(np.r_[starts, len(pairs)]))[where]

    def log10(self) -> np.ndarray:
        """log10 probability of each key's byte after its context."""
        out = np.zeros(len(self.keys))
        for bit in range(8):
            taken = (self.keys >> np.uint64(7 - bit)) & np.uint64(1) > 0
            out += np.log10(np.where(taken, self.ones[bit], 1 - self.ones[bit]))
        return out


def _weighted(prior: np.ndarray, zeros: np.ndarray, ones: np.ndarray, sure: float) -> np.ndarray:
    """Mix of a context's own estimate with ``prior``, by how well each explains the counts."""
    out, seen = prior.copy(), np.flatnonzero(zeros + ones > 0)
    p, zeros, ones = prior[seen], zeros[seen], ones[seen]
    own = _log_estimate(zeros, ones, sure)
    shorter = ones * np.log(p) + zeros * np.log1p(-p)
    weight = 1 / (1 + np.exp(np.clip(shorter - own, -50, 50)))
    out[seen] = np.clip(weight * np.exp(_log_estimate(zeros, ones + 1, sure) - own) + (1 - weight) * p, 1e-9, 1 - 1e-9)
    return out


def _log_estimate(zeros: np.ndarray, ones: np.ndarray, sure: float) -> np.ndarray:
    """Log probability of a sequence with these counts: the Krichevsky-Trofimov estimate, mixed with
    the chance ``sure`` that all decisions go one way, either one."""
    mixed = _HALF(zeros) + _HALF(ones) - _WHOLE(zeros + ones) - np.log(np.pi) + np.log(1 - sure)
    return np.where((zeros == 0) | (ones == 0), np.logaddexp(mixed, np.log(sure / 2)), mixed)


def log10_rising(x: np.ndarray, times: np.ndarray) -> np.ndarray:
    """log10 of (1 + 0/x)(1 + 1/x)...(1 + (times - 1)/x)."""
    return (_LogGamma._series(x + times) - _LogGamma._series(x) - times * np.log(x)) / np.log(10)


class _LogGamma:
    """log Gamma(n + shift) for whole numbers n, from a table where they are small."""

    def __init__(self, shift: float) -> None:
        self.shift, self.table = shift, self._series(np.arange(1 << 16) + shift)

    @staticmethod
    def _series(x: np.ndarray) -> np.ndarray:
        y = x + 3
        return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(x * (x + 1) * (x + 2))

    def __call__(self, n: np.ndarray) -> np.ndarray:
        out = self.table[np.minimum(n, len(self.table) - 1).astype(np.int64)]
        large = np.flatnonzero(n >= len(self.table))
        out[large] = self._series(n[large] + self.shift)
        return out


_HALF, _WHOLE = _LogGamma(0.5), _LogGamma(1.0)
