"""Hashes of words and word shingles for whole batches of texts, computed with numpy.

A word is a maximal run of bytes (UTF-8, A-Z lowered) that are not separators.  Its
64-bit hash is a polynomial over random byte codes, finished by a mixing step, so a
batch of texts is hashed without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SPACES = b" \t\n\v\f\r"
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)
_RUN_BYTES = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Hashes the words of texts, given the bytes that separate words (line feed is one).

    With `stem`, only the first so many bytes of each word count, so inflected forms agree.
    """

    def __init__(self, separators: bytes = SPACES, stem: int | None = None) -> None:
        self.stem = stem
        self.codes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        self.codes[np.frombuffer(separators, np.uint8)] = 0
        self._grow(_RUN_BYTES)

    def _grow(self, size: int) -> None:
        self.powers = np.cumprod(np.full(size, _BASE, np.uint64))
        self.inverses = np.cumprod(np.full(size, _INVERSE, np.uint64))

    def runs(self, texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (hashes, bounds) for successive runs of texts; text i of a run has the
        words ``hashes[bounds[i]:bounds[i + 1]]``.  A run holds about a megabyte, or one
        longer text.  None has no words."""
        run: list[bytes] = []
        size = 0
        for text in texts:
            data = (text or "").encode().lower()
            if run and size + len(data) > _RUN_BYTES:
                yield self._hashes(run)
                run, size = [], 0
            run.append(data)
            size += len(data) + 1
        if run:
            yield self._hashes(run)

    def _hashes(self, run: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        letters = np.frombuffer(b"\n".join(run) + b"\n", np.uint8)
        if len(letters) > len(self.powers):
            self._grow(len(letters))
        codes = self.codes[letters]
        inside = codes != 0
        starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
        ends = np.cumsum([len(x) + 1 for x in run])
        bounds = np.concatenate(([0], np.searchsorted(starts, ends)))
        if not len(starts):
            return np.empty(0, np.uint64), bounds
        if self.stem:
            ends = np.flatnonzero(inside & ~np.concatenate((inside[1:], [False]))) + 1
            cut = np.minimum(starts + self.stem, ends)
            steps = np.zeros(len(codes) + 1, np.int8)
            steps[starts] = 1
            steps[cut] -= 1
            codes = codes * (np.cumsum(steps[:-1], dtype=np.int8) > 0)
        sums = np.add.reduceat(codes * self.powers[: len(codes)], starts)
        return mixed(sums * self.inverses[starts]), bounds


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every `width` consecutive words of each text, with their bounds.

    A text with fewer words has one shingle, its whole sequence; a text without words has none.
    """
    words = np.diff(bounds)
    counts = np.where(words >= width, words - width + 1, np.minimum(words, 1))
    found = np.concatenate(([0], np.cumsum(counts)))
    at = np.arange(found[-1]) + np.repeat(bounds[:-1] - found[:-1], counts)
    ends = np.repeat(bounds[1:], counts)
    padded = np.concatenate((hashes, np.zeros(width, np.uint64)))
    total = np.zeros(len(at), np.uint64)
    for step in range(width):
        total = total * np.uint64(_BASE) + np.where(at + step < ends, padded[at + step], np.uint64(0))
    return mixed(total), found


def shingle_sets(hasher: WordHasher, texts: Sequence[str | None], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for hashes, bounds in hasher.runs(texts):
        found, ends = shingles(hashes, bounds, width)
        for start, end in zip(ends[:-1], ends[1:]):
            yield np.unique(found[start:end])
