"""Numbering rows 1..n within groups, safe against hot groups.

A ``row_number()`` window puts each group in a single task.  That is right
for ordinary groups but not for a hot one (one snapshot, one posting repeated
many times), which may hold a large share of all rows.  `sequence_within`
therefore measures group sizes first (a partially aggregated count), numbers
ordinary groups with a window, and numbers the few groups above `hot_rows`
with a range-partitioned global numbering:

1. range-partition the hot rows on (group, order) so that a hot group is
   split over many partitions, and sort within each partition;
2. take each row's position inside its partition and write the rows out,
   which fixes positions against recomputation;
3. add the row counts of all earlier partitions (one row per partition, so
   the offset table is bounded by the partition count) to get a global
   position, and subtract the group's first global position.

Hot groups are few (at most rows / hot_rows), but their keys may be long, so
whether their table is broadcast is left to Spark and its measured size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postbook.functions.text import row_hash
from postbook.session import materialize

# Groups with more rows than this are numbered without a per-group window.
DEFAULT_HOT_ROWS = 1 << 20

_POSITION_BITS = 33  # monotonically_increasing_id() keeps the row's position in its lower 33 bits


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def _windowed(df: DataFrame, group: list[str], order_cols: list[Column], name: str) -> DataFrame:
    """Number rows within ordinary groups with a window.

    A hash of the group leads the partition key; grouping is unchanged, and
    the sort under the window compares 8-byte prefixes instead of long keys.
    """
    keyed = df.withColumn("_gh", row_hash(group))
    w = Window.partitionBy("_gh", *group).orderBy(*order_cols)
    return keyed.withColumn(name, F.row_number().over(w).cast("bigint")).drop("_gh")


def sequence_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    name: str,
    hot_rows: int = DEFAULT_HOT_ROWS,
    max_rows: int | None = None,
) -> DataFrame:
    """Add column `name` numbering the rows of each `group` 1..n in `order`.

    `order` must be unique within a group so that numbers are deterministic.
    Group columns compare with NULL equal to NULL.  `max_rows`, when known,
    bounds the rows of `df`; at or below `hot_rows` no group can be hot and
    the size check is skipped.
    """
    group = list(group)
    order_cols = _order_cols(order)
    if max_rows is not None and max_rows <= hot_rows:
        return _windowed(df, group, order_cols, name)
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_group_rows"))
    hot = sizes.filter(F.col("_group_rows") > hot_rows).cache()
    stats = hot.agg(F.count(F.lit(1)).alias("groups"), F.sum("_group_rows").alias("rows")).first()
    if not stats["groups"]:
        hot.unpersist()
        return _windowed(df, group, order_cols, name)

    hot_keys = hot.select(*group)
    cold = df.join(hot_keys, _null_safe(df, hot_keys, group), "left_anti")
    cold = _windowed(cold, group, order_cols, name)

    members = df.join(hot_keys, _null_safe(df, hot_keys, group), "left_semi")
    parts = max(1, math.ceil(stats["rows"] / hot_rows))
    ranged = (
        members.repartitionByRange(parts, *[F.col(g) for g in group], *order_cols)
        .sortWithinPartitions(*[F.col(g) for g in group], *order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), _POSITION_BITS))
    )
    ranged = materialize(ranged, "sequence")
    per_part = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = per_part.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn("_global", F.col("_offset") + F.col("_pos"))
    firsts = numbered.groupBy(*group).agg(F.min("_global").alias("_first"))
    hot_out = (
        numbered.join(firsts, _null_safe(numbered, firsts, group))
        .select(numbered["*"], (F.col("_global") - F.col("_first") + 1).cast("bigint").alias(name))
        .drop("_part", "_pos", "_offset", "_global")
    )
    hot.unpersist()
    return cold.unionByName(hot_out)
