"""Packing tokenized documents into training sequences with almost no padding.

Documents longer than a window fill whole windows first.  The rest of each document is
placed online by the sum-of-squares rule (Csirik et al., 2006): of all fill levels that
leave room, take the one that makes the sum of squared counts of partly filled windows
smallest, which keeps the levels varied so that later pieces find a fitting gap.  Windows
that stay open at the end are closed by cutting their contents anew.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import compress
from operator import is_

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

WINDOW = 2048
END_ID = 1
OPEN_WINDOWS = 4096  # most windows that a packer holds open
_CACHED_WORDS = 500_000  # per worker process
_IS_NONE = partial(is_, None)
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPECIAL = "<|endoftext|>"

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)


class TokenIds:
    """Ids of whole texts as little-endian 32-bit bytes, from a byte-level BPE rank file.

    A single space between two visible characters always starts a new token, so words are
    encoded one by one and frequent ones are looked up.
    """

    def __init__(self, rank_file: str) -> None:
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={_SPECIAL: len(ranks)}
        )
        self.lengths = np.zeros(len(ranks) + 1, np.int64)
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]
        self.lengths[len(ranks)] = len(_SPECIAL)
        self.words: dict[str, bytes] = {}
        self.exhaustive: Tokenizer | None = None
        self.json_file = os.path.splitext(rank_file)[0] + ".json"

    def _encoded(self, text: str) -> np.ndarray:
        try:
            return np.array(self.encoding.encode(text, allowed_special="all"), "<u4")
        except ValueError:  # about a million blanks in a row are too much for its pattern
            self.exhaustive = self.exhaustive or Tokenizer.from_file(self.json_file)
            return np.array(self.exhaustive.encode(text, add_special_tokens=False).ids, "<u4")

    def _pieces(self, words: list[str]) -> list[bytes] | None:
        """Ids of each word with the space before it, encoded in one go and cut at the words'
        byte lengths.  None if white space meets a space: then ids depend on what is around."""
        if any(not word or word[0].isspace() or word[-1].isspace() for word in words):
            return None
        found = self._encoded(" " + " ".join(words))
        ends = np.cumsum([len(word.encode()) + 1 for word in words])
        cuts = (4 * (np.searchsorted(np.cumsum(self.lengths[found]), ends) + 1)).tolist()
        ids = found.tobytes()
        return [ids[start:end] for start, end in zip([0, *cuts], cuts)]

    def of(self, text: str | None) -> bytes:
        first, *rest = (text or "").split(" ")
        if not rest or first[-1:].isspace():
            return self._encoded(text or "").tobytes()
        found = list(map(self.words.get, rest))
        places = list(compress(range(len(found)), map(_IS_NONE, found))) if None in found else []
        if places:
            new = self._pieces([rest[place] for place in places])
            if new is None:
                return self._encoded(text).tobytes()
            for place, ids in zip(places, new):
                found[place] = ids
                if len(self.words) < _CACHED_WORDS:
                    self.words[rest[place]] = ids
        return self._encoded(first).tobytes() + b"".join(found)


@lru_cache(maxsize=1)
def token_ids(rank_file: str) -> TokenIds:
    """One per worker process, so that later tasks find the words of earlier ones."""
    return TokenIds(rank_file)


class SumOfSquaresPacker:
    """Places pieces into windows of `window` tokens and yields what is settled.

    `counts[level]` is the number of open windows filled up to `level`.  A piece is
    (doc_id, start, ids, doc_tokens); results add sequence_id and offset.
    """

    def __init__(self, window: int, first_id: int, most_open: int = OPEN_WINDOWS) -> None:
        self.window, self.next_id, self.most_open = window, first_id, most_open
        self.counts = np.zeros(window + 1, np.int64)
        self.open: dict[int, list[list[tuple]]] = {}
        self.held = 0

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, tokens in pieces:
            yield doc_id, start, len(ids), tokens, self.next_id, offset, ids.tobytes()
            offset += len(ids)
        self.next_id += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        whole = len(ids) // self.window * self.window
        for start in range(0, whole, self.window):
            yield from self._close([(doc_id, start, ids[start : start + self.window], len(ids))])
        if whole < len(ids):
            yield from self._place((doc_id, whole, ids[whole:].copy(), len(ids)))
        if self.held > self.most_open:
            yield from self.flush(final=False)

    def _place(self, piece: tuple) -> Iterator[tuple]:
        size = len(piece[2])
        # Moving a window from level h to h + size changes the sum by 2 * (1 + N[h + size] - N[h]);
        # a new window by 2 * N[size] + 1; filling a window to the brim by 1 - 2 * N[h].
        change = 2 * (1 + self.counts[size:] - self.counts[: self.window + 1 - size])
        change[-1] -= 1
        change[0] = 2 * self.counts[size] + 1
        usable = self.counts[: self.window + 1 - size] > 0
        usable[0] = True
        level = int(np.argmin(np.where(usable, change, np.iinfo(np.int64).max)))
        pieces = []
        if level:
            pieces = self.open[level].pop()
            self.counts[level] -= 1
            self.held -= 1
        pieces.append(piece)
        if level + size == self.window:
            yield from self._close(pieces)
        else:
            self.open.setdefault(level + size, []).append(pieces)
            self.counts[level + size] += 1
            self.held += 1

    def flush(self, final: bool = True) -> Iterator[tuple]:
        """Cut the contents of all open windows into full ones.  At the end, the last tokens
        go to sequences whose lengths are powers of two, which need no padding."""
        pieces = [piece for level in sorted(self.open) for group in self.open[level] for piece in group]
        left = sum(len(piece[2]) for piece in pieces)
        self.open, self.held = {}, 0
        self.counts[:] = 0
        group, room = [], self._size(left)
        for doc_id, start, ids, tokens in pieces:
            while len(ids):
                if left < self.window and not final and not group:
                    yield from self._place((doc_id, start, ids, tokens))
                    break
                part, ids = ids[:room], ids[room:]
                group.append((doc_id, start, part, tokens))
                start, room, left = start + len(part), room - len(part), left - len(part)
                if not room:
                    yield from self._close(group)
                    group, room = [], self._size(left)

    def _size(self, left: int) -> int:
        return self.window if left >= self.window else 1 << max(left.bit_length() - 1, 0)


def pack_documents(
    docs: DataFrame, rank_file: str | None = None, window: int = WINDOW, end_id: int = END_ID
) -> DataFrame:
    """Tokenize whole texts, end each with `end_id`, and pack them into sequences.

    `docs` has doc_id (long) and text.  `rank_file` is a byte-level BPE vocabulary in rank
    form, by default byte_bpe_50k.tiktoken in the folder $TOKENIZER_DIR; workers open it by
    the same path, and the file of the same name in JSON for texts with very long runs of blanks.  Returns one row per piece: doc_id, start (tokens of its document before
    it), length, doc_tokens, sequence_id, offset in the sequence, and ids (little-endian
    unsigned 32-bit).  Each token lies in one piece, sequences have no gaps, and only
    lengths below `window` that are powers of two occur besides full ones.  Null and empty
    texts have the end id alone; rows are packed as they come, repeated ones too.

    Each task packs its own rows, so nothing is shuffled and memory is bounded by the open
    windows and the longest text.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    names = [field.split()[0] for field in PIECES.split(", ")]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows))
        kinds = [pa.int64()] * 6 + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_ids(rank_file)
        end = np.array([end_id], "<u4").tobytes()
        packer = SumOfSquaresPacker(window, TaskContext.get().partitionId() << 40)
        rows: list[tuple] = []
        for incoming in batches:
            for doc_id, text in zip(incoming.column(0).to_pylist(), incoming.column(1)):
                rows.extend(packer.add(doc_id, np.frombuffer(tokens.of(text.as_py()) + end, "<u4")))
                if len(rows) >= 2000:
                    yield batch(rows)
                    rows = []
        rows.extend(packer.flush())
        if rows:
            yield batch(rows)

    return docs.selectExpr("cast(doc_id AS long) AS doc_id", "text").mapInArrow(pack, PIECES)
