"""Connected components of a large undirected graph, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from postbook.session import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest id reachable from each id that `edges` (a, b: long) names, as (id, component).

    Each step hangs every neighbour of a node on the smallest of them (Kiveris et al., 2014).
    The number of edges never grows and no node's neighbours are gathered in one place: a
    node learns its smallest neighbour from an aggregation that combines before it
    shuffles, and a join that Spark can split brings it back.  Ids that occur in no edge,
    or only in edges to themselves, are not returned.
    """
    stars = scratch.save(
        edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    before = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return stars.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                stars.select("v", "v").distinct()
            )
        before = state
        both = stars.union(stars.select("v", "u"))
        lowest = scratch.save(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low")))
        large = scratch.save(
            both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        )
        lowest = scratch.save(large.groupBy("u").agg(F.min("v").alias("low")))
        small = large.join(lowest, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        stars = scratch.save(small.union(lowest).distinct())
