"""Clusters around centroids, found by equal-average equal-variance nearest-neighbour search.

A vector x of d components with sum s and spread v (the length of its difference from its own
mean, times the root of d) is at least as far from a centroid as these two numbers say:
``d * distance >= (s_x - s_c)**2 + (v_x - v_c)**2``.  Centroids are kept in the order of
their sums, and each vector tries them outward from its own sum.  It stops when the first term
alone rules out all that are left, skips those that both terms rule out, and measures the rest
in whole numbers (Baek, Jeon and Sung, 1997).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from postbook.llm.vectors import group_sums, is_finite, matrix, whole_numbers
from postbook.session import Scratch

SCALE = 256
BITS = 27  # components stay below 2**27, so squared distances of 64 of them fit into 64 bits
_ROWS = 2048


@dataclass
class CentroidSearch:
    """Nearest centroids by number, in exact whole-number arithmetic; the smaller number wins a tie."""

    centroids: np.ndarray

    def __post_init__(self) -> None:
        sums, spreads = self._profile(self.centroids)
        self.order = np.argsort(sums, kind="stable")
        self.sums, self.spreads = sums[self.order], spreads[self.order]

    @staticmethod
    def _profile(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums = x.sum(axis=1).astype(np.float64)
        return sums, np.sqrt(np.maximum(x.shape[1] * np.square(x, dtype=np.float64).sum(axis=1) - sums**2, 0))

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest centroid and the squared distance to it, for each row of `x`."""
        parts = [self._search(x[i : i + _ROWS]) for i in range(0, len(x), _ROWS)]
        chosen, best = zip(*parts) if parts else ([np.empty(0, np.int64)], [np.empty(0, np.int64)])
        return np.concatenate(chosen), np.concatenate(best)

    def _search(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count, size = self.centroids.shape
        sums, spreads = self._profile(x)
        above = np.searchsorted(self.sums, sums)
        below = above - 1
        padded = np.concatenate((self.sums, [np.inf, -np.inf]))  # places count and -1
        chosen, best = np.full(len(x), count), np.full(len(x), np.iinfo(np.int64).max)
        open_rows = np.arange(len(x))
        for _ in range(count):
            up, down = padded[above[open_rows]] - sums[open_rows], sums[open_rows] - padded[below[open_rows]]
            # Rounding may not rule out a centroid, so bounds give way a little.
            limit = size * best[open_rows].astype(np.float64) * (1 + 1e-9) + 1
            gap = np.minimum(up, down) ** 2
            within = gap <= limit
            open_rows, gap, limit, rise = open_rows[within], gap[within], limit[within], (up <= down)[within]
            if not len(open_rows):
                break
            place = np.where(rise, above[open_rows], below[open_rows])
            above[open_rows] += rise
            below[open_rows] -= ~rise
            near = gap + (spreads[open_rows] - self.spreads[place]) ** 2 <= limit
            rows, number = open_rows[near], self.order[place[near]]
            apart = x[rows] - self.centroids[number]
            distance = np.einsum("ij,ij->i", apart, apart)
            better = (distance < best[rows]) | ((distance == best[rows]) & (number < chosen[rows]))
            best[rows[better]], chosen[rows[better]] = distance[better], number[better]
        return chosen, best


def nearest_centroid(vector: str, centroids: np.ndarray) -> Column:
    """The cluster of each vector and its squared distance from the centroid, as a struct."""
    search = CentroidSearch(centroids)

    def find(vectors: pa.Array) -> pa.Array:
        cluster, distance = search.nearest(matrix(vectors)) if len(vectors) else ([], [])
        return pa.StructArray.from_arrays([pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], ["cluster", "distance"])

    return F.arrow_udf(find, "cluster int, distance long")(vector)


def centroid_clusters(
    vectors: DataFrame, size: int = 64, clusters: int = 40, rounds: int = 5, seed: int = 2, id_column: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Assign every vector to the nearest of `clusters` centroids, after `rounds` rounds of moving them.

    Vectors count in whole steps of 1/256.  The first centroids are those with the smallest SHA-256
    of ``seed:id``.  In each round a centroid moves to the mean of its vectors, rounded down; one without
    vectors stays.  Returns the id, `cluster`, `distance` (squared, in steps), and of the cluster its `cluster_inertia`
    (distances added up) and `centroid` (its components), with the `inertia` of all.

    Vectors that are null, of another length than `size`, or hold null or non-finite components
    have no cluster and are left out.  Repeated rows each count, also as first centroids; equal
    distances go to the smaller number.  An empty table gives an empty result; with fewer
    vectors than `clusters` there are as many clusters as vectors.  Components are held within
    2**27 steps either way.
    """
    with Scratch(vectors.sparkSession, "centroids") as scratch:
        kept = scratch.save(
            vectors.where(is_finite(vector) & (F.size(vector) == size))
            .select(F.col(id_column).alias("id"), whole_numbers(vector, SCALE, BITS).alias("x"))
        )
        rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
        first = kept.orderBy(rank, "x").limit(clusters).select("x").collect()
        centroids = np.array([row["x"] for row in first], np.int64).reshape(-1, size)
        for _ in range(rounds if len(first) else 0):
            moved = group_sums(kept.select(nearest_centroid("x", centroids)["cluster"].alias("group"), "x"))
            for number, (count, sums) in moved.items():
                centroids[number] = [total // count for total in sums]
        assigned = kept.select("id", nearest_centroid("x", centroids).alias("found")) if len(first) else kept.selectExpr(
            "id", "CAST(NULL AS struct<cluster: int, distance: bigint>) AS found")
        assigned = scratch.save(assigned.select("id", "found.*"))
        inertia = {row["cluster"]: row["total"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
        table = [(number, centroid.tolist(), inertia.get(number, 0), sum(inertia.values())) for number, centroid in enumerate(centroids)]
        about = vectors.sparkSession.createDataFrame(table, "cluster int, centroid array<long>, cluster_inertia long, inertia long")
        return assigned.join(F.broadcast(about), "cluster").select(
            F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
        ).checkpoint()
