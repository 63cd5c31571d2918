"""Embeddings as whole-number vectors: cleaning, exact sums, and Arrow batches as numpy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F


def is_finite(vector: str | Column) -> Column:
    """Whether a vector is there and none of its components is null, infinite or not a number."""
    vector = F.col(vector) if isinstance(vector, str) else vector

    def good(c: Column) -> Column:
        c = c.cast("double")
        return F.coalesce(F.abs(c) < float("inf"), F.lit(False))  # not-a-number counts as above infinity

    return vector.isNotNull() & F.coalesce(F.forall(vector, good), F.lit(False))


def whole_numbers(vector: str, scale: int, bits: int) -> Column:
    """``floor(scale * c)`` of each component, held within ``-2**bits`` and ``2**bits``."""
    bound = float(1 << bits)
    return F.transform(vector, lambda c: F.floor(F.greatest(F.least(c.cast("double") * scale, F.lit(bound)), F.lit(-bound))).cast("long"))


def matrix(vectors: pa.Array) -> np.ndarray:
    """A batch of equally long vectors as one matrix, a row for each."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def group_sums(vectors: DataFrame) -> dict[int, tuple[int, list[int]]]:
    """Number of rows and exact sum of each component for each group of `vectors` (group int, x array<long>).

    Each batch is added up where it lies, so only sums are shuffled; groups must be few.
    """

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                groups, x = batch.column(0).to_numpy(), matrix(batch.column(1))
                found = np.unique(groups)
                sums = [x[groups == g].sum(axis=0) for g in found]
                counts = [int((groups == g).sum()) for g in found]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(counts, pa.int64()), pa.array(sums, pa.list_(pa.int64()))], ["group", "n", "sums"])

    parts = vectors.mapInArrow(added, "group int, n long, sums array<long>")
    summed = (
        parts.select("group", "n", F.posexplode("sums").alias("place", "part"))
        .groupBy("group", "place").agg(F.sum("n").alias("n"), F.sum("part").alias("total")).collect()
    )
    groups: dict[int, tuple[int, list[int]]] = {}
    for row in sorted(summed):
        groups.setdefault(row["group"], (row["n"], []))[1].append(row["total"])
    return groups
