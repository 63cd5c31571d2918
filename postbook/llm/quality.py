"""Document quality from positive and unlabelled examples.

Positives are documents that someone trusts; the rest of the collection is unlabelled and
holds good and bad texts alike.  A logistic model over the shape of a text minimises the
non-negative unbiased risk (Kiryo et al., 2017): the loss of calling positives negative is
subtracted from that of the unlabelled texts with the weight of the class prior, and never
below zero.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from postbook.llm.folds import labelled_sample
from postbook.llm.words import WordHasher

SAMPLE = 10_000  # most positive, and most unlabelled, documents that a model is fitted on
_CLASSES = 12
_MEASURES = _CLASSES * _CLASSES + 5


def _byte_classes() -> np.ndarray:
    """Classes of UTF-8 bytes: letters by case, digits, white space, common marks, the rest."""
    classes = np.full(256, 11)
    classes[128:] = 0
    for number, group in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789",
                                    " \t", "\n\r", ".", ",;:'\"-()", "!?", "#$%&*@", "|/\\_=+", "<>[]{}")):
        classes[list(group.encode())] = number
    return classes


def text_shapes(texts: Sequence[str | None]) -> np.ndarray:
    """Measures of each whole text that do not depend on its language: how often byte classes
    follow each other, how often words repeat, word length and size.  Empty texts give zeros
    but for their size."""
    classes, hasher = _byte_classes(), WordHasher()
    shapes = np.zeros((len(texts), _MEASURES), np.float32)
    for row, text in enumerate(texts):
        letters = classes[np.frombuffer((text or "").encode(), np.uint8)]
        if len(letters) > 1:
            pairs = np.bincount(letters[:-1] * _CLASSES + letters[1:], minlength=_CLASSES * _CLASSES)
            shapes[row, :-5] = np.sqrt(pairs / (len(letters) - 1))
        shapes[row, -1] = np.log1p(len(letters)) / 10
    row = 0
    for hashes, bounds in hasher.runs(texts):
        for start, end in zip(bounds[:-1], bounds[1:]):
            words = hashes[start:end]
            if len(words):
                distinct, counts = np.unique(words, return_counts=True)
                shapes[row, -5] = np.sqrt(np.mean(words[1:] == words[:-1])) if len(words) > 1 else 0
                shapes[row, -4] = counts.max() / len(words)
                shapes[row, -3] = len(distinct) / len(words)
                shapes[row, -2] = len(distinct) / np.sqrt(len(words)) / 10
            row += 1
    return shapes


@dataclass
class QualityModel:
    """A logistic model over standardised text shapes."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def scores(self, shapes: np.ndarray) -> np.ndarray:
        return _sigmoid(_standard(shapes, self.mean, self.scale) @ self.weights + self.bias)


def _standard(shapes: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.clip((shapes - mean) / scale, -8, 8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_positive_unlabelled(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1000, rate: float = 0.03, decay: float = 1e-4
) -> QualityModel:
    """Minimise the non-negative risk by full-batch Adam steps.

    Where the estimated risk of the negatives falls below zero, the step goes against its
    gradient instead, which undoes overfitting.
    """
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 0.01
    p, u = (np.column_stack((_standard(x, mean, scale), np.ones(len(x)))) for x in (positive, unlabelled))
    weights = np.zeros(p.shape[1])
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        margin_p, margin_u = p @ weights, u @ weights
        good, seen = _sigmoid(margin_p), _sigmoid(margin_u)
        negative_risk = np.logaddexp(0, margin_u).mean() - prior * np.logaddexp(0, margin_p).mean()
        negative = u.T @ seen / len(u) - prior * (p.T @ good) / len(p)
        gradient = negative - prior * (p.T @ (1 - good)) / len(p) if negative_risk >= 0 else -negative
        gradient = gradient + decay * weights
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        weights = weights - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, weights[:-1], float(weights[-1]), prior)


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> QualityModel:
    """Fit on documents whose `label` is 1 as positives and on the collection as unlabelled.

    `labels` (doc_id and `label`) names the documents to learn from.  The class prior is the
    share of ones among all its labels; without labels every text counts as good.  At most
    `sample` positives and as many unlabelled texts are used, chosen by a hash of their ids.
    """
    known = labels.where(F.col(label).isNotNull())
    share = known.agg(F.avg(F.col(label).cast("double"))).first()[0]
    prior = min(max(1.0 if share is None else share, 0.01), 0.99)
    positives = _sampled_shapes(docs, known.where(F.col(label) == 1).select("doc_id", label), label, sample)
    everything = _sampled_shapes(docs, docs.select("doc_id", F.lit(0).alias(label)), label, sample)
    if not len(positives) or not len(everything):
        even = float(np.log(prior / (1 - prior)))
        return QualityModel(np.zeros(_MEASURES), np.ones(_MEASURES), np.zeros(_MEASURES), even, prior)
    return fit_positive_unlabelled(positives, everything, prior)


def _sampled_shapes(docs: DataFrame, labels: DataFrame, label: str, sample: int) -> np.ndarray:
    shape = F.pandas_udf(lambda texts: pd.Series([x.tobytes() for x in text_shapes(texts)], dtype=object), "binary")
    rows = labelled_sample(docs, labels, label, sample).select(shape("text").alias("shape")).toPandas()
    return np.frombuffer(b"".join(rows["shape"]), np.float32).reshape(-1, _MEASURES).astype(np.float64)


def quality_score(text: str, model: QualityModel) -> Column:
    """Probability, 0 to 1, that a text is good; null and empty texts are scored as empty."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(text_shapes(texts)), dtype="float64")

    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(score, "double")(text)
