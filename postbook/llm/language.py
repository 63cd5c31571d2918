"""Language identification in two steps: the language family, then the language within it.

Related languages share most of their letter sequences, so one classifier for all languages
spends its weights on telling families apart.  Here linear support vector machines first
pick the family; within it, one machine for each pair of languages votes.  All of them read
the relative frequencies of letter sequences in the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from postbook.llm.folds import sample_of_each_label
from postbook.llm.words import mixed

UNKNOWN = "und"
SAMPLE = 3_000  # most labelled documents that a model is fitted on
SLOTS = 1 << 13
_RUN_CHARACTERS = 1 << 19

# Languages of the larger families by ISO 639-1 code.  A language not listed is its own family.
FAMILIES = {
    "germanic": ("en", "de", "nl", "af", "sv", "da", "no", "nb", "nn", "is", "fy", "lb", "yi"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "mk", "sr", "hr", "bs", "sl"),
    "indo-aryan": ("hi", "ur", "bn", "mr", "gu", "pa", "ne", "si"),
    "turkic": ("tr", "az", "kk", "uz", "ky", "tk", "tt"),
    "uralic": ("fi", "et", "hu"),
    "semitic": ("ar", "he", "am", "mt"),
    "baltic": ("lt", "lv"),
}


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def letter_sequences(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (slots, bounds) for successive runs of texts: hashed sequences of one to three
    characters in lower case, where everything but letters counts as one space.  A text
    without letters has none."""
    run: list[str] = []
    size = 0
    for text in texts:
        text = (text or "").lower()
        if run and size + len(text) > _RUN_CHARACTERS:
            yield _sequences(run)
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield _sequences(run)


def _sequences(run: list[str]) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer((" ".join(run) + "  ").encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = _letters()[codes]
    codes = np.where(is_letter, codes, 32).astype(np.uint64)
    one, two, three = codes[:-2], codes[1:-1], codes[2:]
    pair = (one << np.uint64(21)) | two
    sequences = np.stack((one, pair | np.uint64(1 << 62), (pair << np.uint64(21)) | three), axis=1)
    known = np.repeat(is_letter[:-2, None], 3, axis=1)  # every sequence starts with a letter
    slots = (mixed(sequences[known]) % np.uint64(SLOTS)).astype(np.int64)
    ends = np.cumsum([len(text) + 1 for text in run])
    counts = np.concatenate(([0], np.cumsum(is_letter[:-2])))
    return slots, np.concatenate(([0], 3 * counts[np.minimum(ends, len(counts) - 1)]))


def frequencies(texts: Sequence[str | None]) -> np.ndarray:
    """Relative frequencies of letter sequences, one row for each text."""
    rows = [
        np.bincount(slots[start:end], minlength=SLOTS) / max(end - start, 1)
        for slots, bounds in letter_sequences(texts) for start, end in zip(bounds[:-1], bounds[1:])
    ]
    return np.array(rows, np.float32).reshape(-1, SLOTS)


def fit_svm(frequency: np.ndarray, positive: np.ndarray, passes: int = 12, penalty: float = 1e-4) -> np.ndarray:
    """Weights, the bias last, of a linear SVM fitted by averaged stochastic subgradient steps (Pegasos).

    Both classes count equally, however many examples each has.
    """
    random = np.random.Generator(np.random.PCG64(1))
    sides = np.where(positive, 1.0, -1.0)
    halves = (np.flatnonzero(positive), np.flatnonzero(~positive))
    weights = np.zeros(frequency.shape[1] + 1, np.float64)
    average = np.zeros_like(weights)
    steps = passes * max(len(frequency) // 64, 50)
    for step in range(1, steps + 1):
        chosen = np.concatenate([random.choice(half, 32) for half in halves])
        x, y = frequency[chosen] * 30.0, sides[chosen]
        wrong = y * (x @ weights[:-1] + weights[-1]) < 1
        rate = 1 / (penalty * (step + 1000))
        weights[:-1] *= 1 - rate * penalty
        weights[:-1] += rate * (y[wrong] @ x[wrong]) / len(chosen)
        weights[-1] += 0.01 * rate * penalty * y[wrong].sum()
        average += (weights - average) / step
    return average


@dataclass
class LanguageModel:
    """One column of weights for each machine: one per family, then one per pair of relatives."""

    families: list[str]
    languages: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        margins = [np.zeros((0, self.weights.shape[1]))]
        known = [np.zeros(0, bool)]
        for slots, bounds in letter_sequences(texts):
            sums = np.zeros((len(bounds) - 1, self.weights.shape[1]))
            full = np.diff(bounds) > 0
            if full.any():
                for column in range(self.weights.shape[1]):
                    gathered = self.weights[:-1, column][slots]
                    sums[full, column] = np.add.reduceat(gathered, bounds[:-1][full])
            margins.append(30.0 * sums / np.maximum(np.diff(bounds), 1)[:, None] + self.weights[-1])
            known.append(full)
        margin, known = np.concatenate(margins), np.concatenate(known)
        names, scores = [], np.zeros(len(margin))
        chance = 1 / (1 + np.exp(-np.clip(3 * margin, -30, 30)))
        for row in range(len(margin)):
            if not known[row] or not self.families:
                names.append(UNKNOWN)
                continue
            best = int(np.argmax(margin[row, : len(self.families)]))
            name, scores[row] = self._relative(self.families[best], chance[row])
            scores[row] *= chance[row, best]
            names.append(name)
        return names, scores

    def _relative(self, family: str, chance: np.ndarray) -> tuple[str, float]:
        """The relative that wins most of its pairs (then the surest), with its weakest win."""
        wins = {name: [] for name in self.languages[family]}
        for number, (one, other) in enumerate(self.pairs, len(self.families)):
            if one in wins:
                wins[one].append(chance[number])
                wins[other].append(1 - chance[number])
        name = max(wins, key=lambda x: (sum(p > 0.5 for p in wins[x]), sum(wins[x])))
        return name, min(wins[name], default=1.0)


def fit_language(frequency: np.ndarray, languages: np.ndarray) -> LanguageModel:
    names = sorted(set(languages))
    by_family: dict[str, list[str]] = {}
    for name in names:
        by_family.setdefault(family_of(name), []).append(name)
    families = sorted(by_family)
    kin = np.array([family_of(name) for name in languages], object)
    pairs = [pair for family in families for pair in combinations(by_family[family], 2)]
    columns = [np.append(np.zeros(SLOTS), 1.0) if len(families) == 1 else fit_svm(frequency, kin == family)
               for family in families]
    for one, other in pairs:
        rows = (languages == one) | (languages == other)
        columns.append(fit_svm(frequency[rows], languages[rows] == one))
    weights = np.column_stack(columns) if columns else np.zeros((SLOTS + 1, 0))
    return LanguageModel(families, by_family, pairs, weights)


def train_language(docs: DataFrame, labels: DataFrame, label: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """Fit on the documents whose language `labels` (doc_id and `label`) names.

    At most `sample` of them are used, an equal share for each language, chosen by a hash of their ids.  Texts without letters
    teach nothing.  Without any labelled text the model predicts `und` for all.
    """

    def encoded(texts: pd.Series) -> pd.Series:
        return pd.Series([x.tobytes() for x in frequencies(texts).astype(np.float16)], dtype=object)

    rows = (
        sample_of_each_label(docs, labels, label, sample)
        .select("doc_id", "label", F.pandas_udf(encoded, "binary")("text").alias("frequency")).toPandas()
        .sort_values("doc_id", kind="stable")
    )
    frequency = np.frombuffer(b"".join(rows["frequency"]), np.float16).reshape(-1, SLOTS).astype(np.float32)
    useful = frequency.any(axis=1)
    return fit_language(frequency[useful], rows["label"].to_numpy(object)[useful])


def predicted_language(text: str, model: LanguageModel) -> Column:
    """A struct of lang_pred and score (0 to 1) for each whole text; `und` and 0 where it has no letter."""

    def predict(texts: pd.Series) -> pd.DataFrame:
        names, scores = model.predict(texts)
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return F.pandas_udf(predict, "lang_pred string, score double")(text)
