"""Mixing sources to target weights by Poisson replication, in DataFrame operations only.

Each document is repeated a random number of times whose mean is its source's repetition
rate, so every source reaches its target share of the text in expectation, without counting
or ranking documents.  The draws come from hashes: the same seed gives the same mixture,
however the data are partitioned and whenever a task is run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from postbook.llm.columns import unused_name
from postbook.session import checkpoint_root

_MOST_PER_DRAW = 16.0
_MOST_BROADCAST = 10_000  # sources; a row of rates takes less than a kilobyte


def tempered_weights(docs: DataFrame, exponent: float = 0.7) -> DataFrame:
    """Weights (source, weight) proportional to each source's characters to the power `exponent`;
    below 1, small sources gain at the expense of large ones."""
    size = F.sum(F.coalesce(F.char_length("text"), F.lit(0)) + 1)
    return docs.groupBy("source").agg(F.pow(size, F.lit(exponent)).alias("weight"))


def _poisson_steps(rate: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2 ... under a Poisson distribution, as far as doubles tell them from 1."""
    start = F.struct(F.exp(-rate).alias("p"), F.array(F.exp(-rate)).alias("steps"))

    def step(done: Column, k: Column) -> Column:
        p = done["p"] * rate / k
        return F.struct(p.alias("p"), F.concat(done["steps"], F.array(F.element_at(done["steps"], -1) + p)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(int(_MOST_PER_DRAW * 6))), start, step)["steps"]


def mix_sources(
    docs: DataFrame, weights: DataFrame, volume: float = 1.0, seed: int = 1, into: str | None = None
) -> DataFrame:
    """Repeat documents so that sources reach their target weights, in random global order.

    `docs` has doc_id, text and source; `weights` (source, weight) needs no particular scale.
    The mixture has `volume` times the characters of `docs` in expectation.  All columns are
    kept, and `into`, if given, names a new column that numbers the copies of a document from 1.
    A source without a positive weight is left out; a null source is a source of its own.
    Rows that agree in doc_id and text are repeated equally often.
    """
    size = F.sum(F.coalesce(F.char_length("text"), F.lit(0)) + 1).cast("double")
    checkpoint_root(docs.sparkSession)
    sizes = (
        docs.groupBy("source").agg(size.alias("size"))
        .join(weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("weight")),
              F.col("source").eqNullSafe(F.col("named"))).drop("named").where("weight > 0").checkpoint()
    )
    total, weight = docs.agg(size).first()[0] or 0.0, sizes.agg(F.sum("weight")).first()[0] or 1.0
    few = sizes.count() <= _MOST_BROADCAST
    rate, draws = F.col("rate"), F.ceil(F.col("rate") / _MOST_PER_DRAW).cast("int")
    key, steps, parts, copies, order = (unused_name(docs, x) for x in ("mixed_source", "steps", "draws", "copies", "place"))
    rates = (
        sizes.select(F.col("source").alias(key), (F.col("weight") / weight * volume * total / F.col("size")).alias("rate"))
        .select(key, draws.alias(parts), _poisson_steps(rate / draws).alias(steps))
        .checkpoint()
    )

    def draw(number: Column) -> Column:
        """Invert the distribution at a hash of the document: a uniform number of 53 bits.

        A rate above the limit of one draw is split evenly over several: their sum is Poisson, too."""
        uniform = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed), number), 11) / F.lit(float(2**53))
        return F.size(F.filter(F.col(steps), lambda p: p <= uniform))

    count = F.aggregate(F.sequence(F.lit(1), F.col(parts)), F.lit(0), lambda done, number: done + draw(number))
    copy = into or unused_name(docs, "copy")
    mixed = (
        docs.join(F.broadcast(rates) if few else rates, F.col("source").eqNullSafe(F.col(key))).withColumn(copies, count).where(F.col(copies) > 0)
        .select(*[docs[name] for name in docs.columns], F.explode(F.sequence(F.lit(1), F.col(copies))).alias(copy))
        .withColumn(order, F.xxhash64("doc_id", "text", F.lit(seed + 1), copy))
    )
    shuffled = mixed.repartition(order).sortWithinPartitions(order).drop(order)
    return shuffled if into else shuffled.drop(copy)
