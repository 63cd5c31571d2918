"""Bounded, repeatable samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def fold(doc_id: str, folds: int) -> Column:
    """The fold (0 to folds - 1) of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """Text and label of at most `limit` documents with a non-null `label`, the same ones in each run.

    The chosen ids are bounded by `limit`, so they are broadcast and the texts never shuffle.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def sample_of_each_label(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """As `labelled_sample`, but each label has an equal share of `limit`; what rare labels leave goes to the others."""
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
    counts = known.groupBy("label").count().orderBy("count", "label").collect()
    shares, left = [], limit
    for number, row in enumerate(counts):
        share = min(row["count"], left // (len(counts) - number))
        left -= share
        # Few more than the share pass this bound on the hash, so that ranking them is cheap.
        shares.append((row["label"], share, min(1.0, (share + 10 * share**0.5 + 10) / row["count"])))
    if not shares:
        return labelled_sample(docs, labels, label, limit)
    bounds = docs.sparkSession.createDataFrame(shares, known.select("label").schema.add("share", "long").add("part", "double"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    rank = F.row_number().over(Window.partitionBy("label").orderBy("place", "doc_id"))
    chosen = (
        known.join(F.broadcast(bounds), "label").withColumn("place", place).where("place <= part")
        .withColumn("rank", rank).where("rank <= share").select("doc_id", "label")
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
