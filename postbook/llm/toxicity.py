"""Toxic documents by logistic regression on hashed word n-grams and skip-grams.

Weights are learned online by FTRL-proximal (McMahan et al., 2013): each coordinate has
its own learning rate, and the L1 term leaves most weights at exactly zero, so a model is a
short list of slots and weights that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from postbook.llm.folds import sample_of_each_label
from postbook.llm.words import PUNCTUATION, WordHasher, mixed

SAMPLE = 8_000  # most labelled documents that a model is fitted on
SLOTS = 1 << 22
STEMS = (5, 7)  # bytes


def text_features(texts) -> Iterator[np.ndarray]:
    """The distinct feature slots of each whole text: single words and their stems, neighbouring
    words, and words with one word between them.  Case and punctuation do not count."""
    whole = WordHasher(PUNCTUATION).runs(texts)
    stems = [WordHasher(PUNCTUATION, stem).runs(texts) for stem in STEMS]
    for (hashes, bounds), *stemmed in zip(whole, *stems):
        pairs = mixed(hashes[:-1] * np.uint64(3) + hashes[1:])
        skips = mixed(hashes[:-2] * np.uint64(5) + hashes[2:])
        for start, end in zip(bounds[:-1], bounds[1:]):
            short = [words[start:end] + np.uint64(length) for length, (words, _) in zip(STEMS, stemmed)]
            found = np.concatenate((*short, hashes[start:end], pairs[start : max(end - 1, start)], skips[start : max(end - 2, start)]))
            yield np.unique(found % np.uint64(SLOTS)).astype(np.int64)


@dataclass
class ToxicityModel:
    """Non-zero weights by slot, in slot order, and a bias."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> float:
        total = self.bias
        if len(self.slots):
            at = np.minimum(np.searchsorted(self.slots, features), len(self.slots) - 1)
            total += self.weights[at][self.slots[at] == features].sum()
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


class FtrlProximal:
    """Online logistic regression with per-coordinate rates and L1 and L2 terms; the last slot is the bias."""

    def __init__(self, slots: int, alpha: float = 2.0, beta: float = 1.0, l1: float = 10.0, l2: float = 0.0) -> None:
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.pull = np.zeros(slots + 1)
        self.squares = np.zeros(slots + 1)
        self.bias_slot = slots

    def weights(self, at: np.ndarray) -> np.ndarray:
        pull, rate = self.pull[at], (self.beta + np.sqrt(self.squares[at])) / self.alpha + self.l2
        limit = np.where(at == self.bias_slot, 0.0, self.l1)
        return np.where(np.abs(pull) <= limit, 0.0, (np.sign(pull) * limit - pull) / rate)

    def learn(self, features: np.ndarray, label: int, importance: float = 1.0) -> None:
        at = np.append(features, self.bias_slot)
        weights = self.weights(at)
        slope = 1 / (1 + np.exp(-np.clip(weights.sum(), -30, 30))) - label
        slope *= importance
        sigma = (np.sqrt(self.squares[at] + slope**2) - np.sqrt(self.squares[at])) / self.alpha
        self.pull[at] += slope - sigma * weights
        self.squares[at] += slope**2


def fit_ftrl(examples: list[tuple[np.ndarray, int]], passes: int = 8) -> ToxicityModel:
    """Learn from (features, label) pairs in their order, `passes` times.

    Features of fewer than three examples say nothing about other texts and are left out.
    Toxic examples are rare, so each counts for more, by the square root of the classes' ratio.
    """
    seen = np.zeros(SLOTS, np.int32)
    for features, _ in examples:
        seen[features] += 1
    examples = [(features[seen[features] > 2], label) for features, label in examples]
    toxic = sum(label for _, label in examples)
    importance = np.sqrt((len(examples) - toxic) / toxic) if toxic else 1.0
    learner = FtrlProximal(SLOTS)
    for _ in range(passes):
        for features, label in examples:
            learner.learn(features, label, importance if label else 1.0)
    touched = np.flatnonzero(learner.pull[:-1])
    weights = learner.weights(touched)
    bias = float(learner.weights(np.array([learner.bias_slot]))[0])
    return ToxicityModel(touched[weights != 0], weights[weights != 0], bias)


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = SAMPLE) -> ToxicityModel:
    """Fit on the documents that `labels` (doc_id and `label`, 0 or 1) names.

    At most `sample` labelled documents are used, chosen by a hash of their ids and learned
    in that order; toxic ones, being rare, have up to half of them.  Without any, every text scores one half.
    """

    def encoded(texts: pd.Series) -> pd.Series:
        return pd.Series([x.astype(np.int32).tobytes() for x in text_features(texts)], dtype=object)

    rows = (
        sample_of_each_label(docs, labels, label, sample)
        .select("doc_id", "label", F.pandas_udf(encoded, "binary")("text").alias("features")).toPandas()
    )
    rows = rows.sort_values("doc_id", key=lambda ids: mixed(ids.to_numpy(np.uint64)), kind="stable")
    return fit_ftrl([(np.frombuffer(x, np.int32), y) for x, y in zip(rows["features"], rows["label"])])


def toxicity_score(text: str, model: ToxicityModel) -> Column:
    """Probability, 0 to 1, that a text is toxic; null and empty texts score the model's bias."""

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(found) for found in text_features(texts)], dtype="float64")

    return F.pandas_udf(score, "double")(text)
