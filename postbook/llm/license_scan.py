"""Licence notices in texts, found with one suffix automaton over all known wordings.

The automaton has a state for every set of places in the wordings that some run of words ends at.
Reading a text word by word, it gives for each word the longest run ending there that any wording
holds (the matching statistics), in time proportional to the text.  Long matches with the same
wording, in its order and close together, are chained into one span; how much of the wording
a span covers tells how surely the notice is there, changed words or not.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, functions as F

from postbook.llm.license_texts import NOTICES, PHRASES
from postbook.llm.words import PUNCTUATION, WordHasher

SPANS = (
    "n_words long, places array<struct<label: string, start: long, end: long>>,"
    " spans array<struct<label: string, start: long, end: long, covered: double>>, score double"
)


class SuffixAutomaton:
    """All runs of words of several sequences: ``next[state][word]``, the longest run of each state, and its suffix."""

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.longest = [0]
        self.suffix = [-1]
        self.ends: list[list[tuple[int, int]]] = [[]]  # (sequence, words up to there)
        for number, words in enumerate(sequences):
            state = 0
            for place, word in enumerate(words, 1):
                state = self._extend(state, word)
                self.ends[state].append((number, place))
        for state in sorted(range(1, len(self.next)), key=self.longest.__getitem__, reverse=True):
            if self.suffix[state] > 0:
                self.ends[self.suffix[state]] += self.ends[state]

    def _state(self, longest: int, follow: dict[int, int], suffix: int) -> int:
        self.next.append(follow)
        self.longest.append(longest)
        self.suffix.append(suffix)
        self.ends.append([])
        return len(self.next) - 1

    def _split(self, before: int, word: int) -> int:
        """The state of the longest run of `before` with `word` added, parted from longer runs if need be."""
        state = self.next[before][word]
        if self.longest[state] == self.longest[before] + 1:
            return state
        parted = self._state(self.longest[before] + 1, dict(self.next[state]), self.suffix[state])
        self.suffix[state] = parted
        while before >= 0 and self.next[before].get(word) == state:
            self.next[before][word] = parted
            before = self.suffix[before]
        return parted

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:  # an earlier sequence has this run
            return self._split(last, word)
        new = self._state(self.longest[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.suffix[last]
        if last >= 0:
            self.suffix[new] = self._split(last, word)
        return new

    def matches(self, words: Sequence[int]) -> Iterator[tuple[int, int]]:
        """For each word, the state and length of the longest known run that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.suffix[state]
                length = self.longest[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length


@dataclass
class _Chain:
    start: int
    end: int
    reached: int
    words: int


class LicenseScanner:
    """Finds phrases in full, and notices of which chained matches cover the share `least`.

    A match counts from `shortest` words, and a chain bears up to `gap` foreign words between matches.
    """

    def __init__(
        self, phrases: Mapping[str, Sequence[str]] = PHRASES, notices: Mapping[str, Sequence[str]] = NOTICES,
        least: float = 0.7, shortest: int = 3, gap: int = 12,
    ) -> None:
        self.least, self.shortest, self.gap = least, shortest, gap
        wordings = [(label, text, exact) for exact, known in ((True, phrases), (False, notices)) for label, texts in known.items() for text in texts]
        self.labels = [label for label, _, _ in wordings]
        self.exact = [exact for _, _, exact in wordings]
        hashed = [np.concatenate([words for words, _ in WordHasher(PUNCTUATION).runs([text])]) for _, text, _ in wordings]
        self.sizes = [len(words) for words in hashed]
        self.known = np.unique(np.concatenate(hashed))
        numbers = [np.searchsorted(self.known, words) for words in hashed]
        self.pairs = np.unique(np.concatenate([x[:-1] * len(self.known) + x[1:] for x in numbers]))
        self.automaton = SuffixAutomaton([x.tolist() for x in numbers])
        self.phrases = self._phrases_by_state()

    def _phrases_by_state(self) -> list[list[int]]:
        """For each state, the phrases that its longest run ends with."""
        a = self.automaton
        found: list[list[int]] = [[] for _ in a.next]
        for state in sorted(range(1, len(a.next)), key=a.longest.__getitem__):
            shorter = a.suffix[state]
            whole = {n for n, end in a.ends[state] if self.exact[n] and end == self.sizes[n] and a.longest[shorter] < end <= a.longest[state]}
            found[state] = sorted(whole) + found[shorter]
        return found

    def scan(self, texts: Sequence[str | None]) -> Iterator[tuple[int, list, list, float]]:
        """Per text: its words, the places of phrases, the spans of notices, and the largest share covered of any wording."""
        hasher = WordHasher(PUNCTUATION)
        for hashes, bounds in hasher.runs(texts):
            at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
            known = self.known[at] == hashes
            linked = known[:-1] & known[1:] & np.isin(at[:-1] * len(self.known) + at[1:], self.pairs)
            linked[bounds[(bounds > 0) & (bounds < len(hashes))] - 1] = False  # no run crosses texts
            # Matches of two words and more lie within runs of pairs that some wording holds.
            edges = np.diff(np.concatenate(([0], linked.astype(np.int8), [0])))
            starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + 1
            first = np.searchsorted(starts, bounds)
            for text in range(len(bounds) - 1):
                begin = int(bounds[text])
                runs = [(int(s) - begin, at[s:e].tolist()) for s, e in zip(starts[first[text] : first[text + 1]], ends[first[text] : first[text + 1]])]
                yield (int(bounds[text + 1]) - begin, *self._found(runs))

    def _found(self, runs: list[tuple[int, list[int]]]) -> tuple[list, list, float]:
        places: list[tuple[str, int, int]] = []
        spans: list[tuple[str, int, int, float]] = []
        open_chains: dict[int, _Chain] = {}
        best = 0.0

        def close(number: int) -> float:
            chain = open_chains.pop(number)
            covered = chain.words / self.sizes[number]
            if covered >= self.least:
                spans.append((self.labels[number], chain.start, chain.end, covered))
            return covered

        for start, words in runs:
            found = list(self.automaton.matches(words))
            for place, (state, length) in enumerate(found, 1):
                end = start + place
                for number in self.phrases[state]:
                    if self.sizes[number] <= length:
                        places.append((self.labels[number], end - self.sizes[number], end))
                        best = 1.0
                if length < self.shortest or place < len(found) and found[place][1] > length:
                    continue  # too short, or the next word makes it longer
                for number, reached in self.automaton.ends[state]:
                    if self.exact[number]:
                        continue
                    chain = open_chains.get(number)
                    if chain and (reached <= chain.reached or end - length - chain.end > self.gap):
                        best = max(best, close(number))
                        chain = None
                    if chain:
                        chain.words += min(length, reached - chain.reached, end - chain.end)
                        chain.end, chain.reached = end, reached
                    else:
                        open_chains[number] = _Chain(end - length, end, reached, length)
        for number in list(open_chains):
            best = max(best, close(number))
        return sorted(places, key=lambda p: (p[1], p[2], p[0])), sorted(spans, key=lambda s: (s[1], s[2], s[0])), best


def licenses(text: str, scanner: LicenseScanner | None = None) -> Column:
    """What the whole text says of licences, as a struct.

    `n_words`; `places` of licence names (label, first word, word after the last); `spans` of notices,
    with the share of the wording that is covered; and `score`, the largest such share of any wording (1 where a
    name stands).  Words are runs of letters, digits and non-ASCII characters, counted from 0.  Null and
    empty texts have no words, no places and the score 0.
    """
    scanner = scanner or LicenseScanner()

    def scan(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame(list(scanner.scan(texts)), columns=["n_words", "places", "spans", "score"])
        return found.astype({"n_words": "int64", "score": "float64"})

    return F.pandas_udf(scan, SPANS)(text)
