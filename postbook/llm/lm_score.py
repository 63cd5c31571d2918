"""Scores of documents by cross-entropy difference (Moore and Lewis, 2010).

Two models of token pairs, one of a target collection and one of the background, share the
vocabulary of one tokenizer.  A document whose tokens cost the target model less than the
background model resembles the target.

Every pair of tokens in the collection has its own counts, in a table that grows with the collection
and is joined to the pairs of each document.  While that table is small, it goes to every task and the
documents' pairs, which are many more, stay where they are.  What a document has itself added to a model is taken off before the model
scores it, so that documents do not resemble a collection merely by being in it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from postbook.llm.columns import unused_name
from postbook.llm.packing import token_ids
from postbook.session import Scratch, checkpoint_root

MOST_BROADCAST = 2_000_000  # pairs, of 24 bytes each; a larger table is joined by a shuffle
_SMOOTHING = 4.0
_BITS = 18  # of a token id; a pair is the one before, shifted by these, plus the token
_START = (1 << _BITS) - 1  # stands before the first token of a text
_OWN = "text_key long, pair long, own long, context_target double, context_background double"


def _pairs(texts: pa.Array, rank_file: str) -> Iterator[np.ndarray]:
    """The token pairs of each text, in order."""
    tokens = token_ids(rank_file)
    for text in texts:
        ids = np.frombuffer(tokens.of(text.as_py()), "<u4").astype(np.int64)
        yield (np.concatenate(([_START], ids[:-1])) << _BITS) + ids if len(ids) else ids


def _counted(docs: DataFrame, part: Column, rank_file: str) -> DataFrame:
    """How often each pair occurs in the texts of the target and of the background: parts 2, and 1 or 2."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, 1000) for whole in batches for i in range(0, len(whole), 1000)):
            parts, found = np.asarray(batch.column(0)), list(_pairs(batch.column(1), rank_file))
            in_target = np.repeat(parts == 2, [len(x) for x in found])
            marked, numbers = np.unique(2 * np.concatenate(found) + in_target, return_counts=True)
            columns = [marked >> 1, numbers * (marked & 1), numbers]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["pair", "target", "background"])

    learned = docs.select(part.alias("part"), "text").where("part > 0")
    counts = learned.mapInArrow(count, "pair long, target long, background long")
    return counts.groupBy("pair").agg(F.sum("target").alias("target"), F.sum("background").alias("background"))


def _single_counts(pairs: DataFrame, token: Column) -> np.ndarray:
    """Counts in both models by token id, as two rows; at most as many as the vocabulary has tokens."""
    table = np.zeros((2, 1 << _BITS))
    for row in pairs.groupBy(token.cast("int").alias("token")).agg(F.sum("target").alias("t"), F.sum("background").alias("b")).collect():
        table[:, row["token"]] = row["t"], row["b"]
    return table


def _own_pairs(docs: DataFrame, key: Column, part: Column, contexts: np.ndarray, scale: float, rank_file: str) -> DataFrame:
    """The distinct pairs of each text.  `own` holds how often the pair and its token occur in it, and its part.

    One more row for each text, with the pair -1, has what the tokens before each token add to its losses.
    """
    used = np.flatnonzero(contexts.any(axis=0))  # the model's tokens only, to keep what tasks receive small
    counts = contexts[:, used]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, tally = np.zeros((2, 1 << _BITS)), np.zeros(1 << _BITS, np.int64)
        totals[:, used] = counts
        for batch in batches:
            keys, parts = (np.asarray(batch.column(i)) for i in (0, 1))
            rows: list[tuple] = []
            for text_key, text_part, found in zip(keys, parts, _pairs(batch.column(2), rank_file)):
                pairs, numbers = np.unique(found, return_counts=True)
                before, in_before = np.unique(found >> _BITS, return_counts=True)
                words, in_words = np.unique(found & _START, return_counts=True)
                tally[words] = in_words  # older entries are of words that this text does not have
                own = (numbers << 32) + (tally[pairs & _START] << 2) + text_part
                left = [totals[0, before] - in_before * (text_part == 2), (totals[1, before] - in_before * (text_part > 0)) * scale]
                sums = [float(in_before @ np.log(x + _SMOOTHING)) for x in left]
                none = np.zeros(len(pairs))
                rows.append((np.full(len(pairs) + 1, text_key), np.append(pairs, -1), np.append(own, 0), *(np.append(none, x) for x in sums)))
                if len(rows) >= 200:
                    yield gathered(rows)
                    rows = []
            if rows:
                yield gathered(rows)

    def gathered(rows: list[tuple]) -> pa.RecordBatch:
        names = [field.split()[0] for field in _OWN.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], names)

    return docs.select(key.alias("text_key"), part.cast("long").alias("part"), "text").mapInArrow(split, _OWN)


def cross_entropy_difference(docs: DataFrame, target: str, learned: str = "true", rank_file: str | None = None) -> DataFrame:
    """The columns of `docs` but text, with n_chars, target_loss, background_loss and difference.

    The background model counts the texts where the condition `learned` holds, the target model
    those of them where `target` holds too; the background is scaled to the size of the target.
    Each text is scored without its own counts.  Losses are in nats per token.  The difference is the target's loss
    less the background's: the lower, the more a text resembles the target.  Null and empty texts have losses of zero.

    `rank_file` is a byte-level BPE vocabulary in rank form, by default byte_bpe_50k.tiktoken in $TOKENIZER_DIR.
    A table that already has one of the new columns is refused.
    """
    new = {"n_chars", "target_loss", "background_loss", "difference"}
    if clash := new & {name.lower() for name in docs.columns} - {"n_chars"}:
        raise ValueError(f"the table already has the columns {sorted(clash)}")
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    spark = docs.sparkSession
    checkpoint_root(spark)
    with Scratch(spark, "target-likeness") as scratch:
        part = F.when(~F.coalesce(F.expr(learned), F.lit(False)), 0).when(F.coalesce(F.expr(target), F.lit(False)), 2).otherwise(1)
        pairs = scratch.save(_counted(docs, part, rank_file))
        before, token = F.shiftright("pair", _BITS), F.col("pair").bitwiseAND(_START)
        words, contexts = _single_counts(pairs, token), _single_counts(pairs, before)
        totals = words.sum(axis=1)
        scale = float(totals[0] / totals[1]) if totals.all() else 1.0
        vocabulary = np.flatnonzero(words.any(axis=0))
        single = spark.createDataFrame(
            [(int(i), float(words[0, i]), float(words[1, i])) for i in vocabulary], "token int, word_target double, word_background double")

        number, in_text, kind = F.shiftright("own", 32), F.shiftright("own", 2).bitwiseAND((1 << 30) - 1), F.col("own").bitwiseAND(3)

        def loss(model: str, total: float, scale: float, counted: Column) -> Column:
            """What all occurrences of a pair cost, but for the part of the token before."""
            own = F.when(counted, 1).otherwise(0)
            anywhere = ((F.coalesce(f"word_{model}", F.lit(0.0)) - in_text * own) * scale + _SMOOTHING / max(len(vocabulary), 1)) / (total * scale + _SMOOTHING)
            together = (F.coalesce(model, F.lit(0)) - number * own) * scale + _SMOOTHING * anywhere
            return (F.sum(F.when(F.col("pair") >= 0, -number * F.log(together)).otherwise(F.col(f"context_{model}"))) / F.nullif(F.sum(number), F.lit(0))).alias(f"{model}_loss")

        # Equal texts of one part have equal losses, so they share a key.
        key, name = F.xxhash64("text", part), unused_name(docs, "text_key")
        losses = (
            _own_pairs(docs, key, part, contexts, scale, rank_file)
            .join(F.broadcast(pairs) if pairs.count() <= MOST_BROADCAST else pairs, "pair", "left")
            .withColumn("token", token.cast("int")).join(F.broadcast(single), "token", "left")
            .groupBy(F.col("text_key").alias(name)).agg(
                loss("target", float(totals[0]), 1.0, kind == 2), loss("background", float(totals[1]), scale, kind > 0))
        )
        result = docs.withColumns({name: key, "n_chars": F.coalesce(F.length("text"), F.lit(0)).cast("long")}).drop("text")
        return (
            result.join(losses, name, "left").drop(name).fillna(0.0, ["target_loss", "background_loss"])
            .withColumn("difference", F.col("target_loss") - F.col("background_loss")).checkpoint()
        )
