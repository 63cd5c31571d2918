"""Following postings through their line moves.

A load that finds a posting at another line closes its row and opens a new one.  Joining each
closed row with the row that goes on for it gives chains.  They are followed by pointer
doubling: in every step each row takes over the pointer of the row it points to, so a chain of n
rows takes about log2(n) joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postbook.operators.sequence import DEFAULT_HOT_ROWS, sequence_within
from postbook.schemas import CONTENT
from postbook.session import Scratch


def posting_lifelines(content: DataFrame, sources: DataFrame, versions: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """One row per posting: where and when it first stood, how often it moved, and when it vanished.

    A row closed by a version goes on in a row that the same version opened with equal CONTENT.  Among several,
    closed rows by (line, version_from, entry) continue in opened rows by (line, entry), the i-th in the i-th.
    Rows of unknown sources and rows that never lived (version_to <= version_from) are left out.
    """
    with Scratch(content.sparkSession, "lifelines") as scratch:
        rows = scratch.save(
            content.where("version_to IS NULL OR version_to > version_from")
            .join(sources.select("source_id", "ledger_label"), "source_id").withColumn("id", F.monotonically_increasing_id())
        )
        links = scratch.save(continuations(rows, hot_rows))
        reach = links.select("id", F.col("next").alias("last"), F.lit(1).cast("bigint").alias("moves"))
        while True:
            ahead = reach.select(F.col("id").alias("last"), F.col("last").alias("further"), F.col("moves").alias("more"))
            reach = scratch.save(
                reach.join(ahead, "last", "left").select(
                    "id", F.coalesce("further", "last").alias("last"), (F.col("moves") + F.coalesce("more", F.lit(0))).alias("moves"),
                    F.col("further").isNotNull().alias("moved_on"))
            )
            if reach.where("moved_on").isEmpty():
                break
        ends = rows.select(F.col("id").alias("last"), F.col("ledger_line").alias("end_line"), F.col("version_to").alias("end_version"))
        moved = reach.drop("moved_on").join(ends, "last")
        firsts = rows.join(links.select(F.col("next").alias("id")), "id", "left_anti").join(moved, "id", "left")
        seen = versions.groupBy(F.col("ledger_version").alias("version_from")).agg(F.min("created_on").alias("first_seen"))
        chained = F.col("last").isNotNull()
        return firsts.join(seen, "version_from", "left").select(
            "source_id", "ledger_label", F.col("version_from").alias("first_version"), F.col("ledger_line").alias("first_line"),
            F.col("ledger_entry").alias("first_entry"), "first_seen",
            F.when(chained, F.col("end_line")).otherwise(F.col("ledger_line")).alias("last_line"),
            F.when(chained, F.col("end_version")).otherwise(F.col("version_to")).alias("ended_version"),
            F.coalesce("moves", F.lit(0)).cast("bigint").alias("moves"),
            "ledger_date", "ledger_payee", "ledger_account", "ledger_commodity", "ledger_amount",
        ).checkpoint()


def continuations(rows: DataFrame, hot_rows: int) -> DataFrame:
    """Each row `id` that goes on in another one, `next`."""
    columns = ["source_id", "id", "ledger_line", "version_from", "ledger_entry", *CONTENT]
    closed = rows.where("version_to IS NOT NULL").select(*columns, F.col("version_to").alias("at"), F.lit(True).alias("ends"))
    # Only versions that closed something can continue a row.
    closing = closed.select("source_id", "at").distinct()
    opened = rows.select(*columns, F.col("version_from").alias("at"), F.lit(False).alias("ends")).join(closing, ["source_id", "at"], "left_semi")
    group = ["source_id", "at", *CONTENT]
    numbered = sequence_within(
        closed.unionByName(opened), [*group, "ends"], ["ledger_line", "version_from", "ledger_entry", "id"], "number", hot_rows=hot_rows)
    return numbered.groupBy(*group, "number").agg(
        F.max(F.when(F.col("ends"), F.col("id"))).alias("id"), F.max(F.when(~F.col("ends"), F.col("id"))).alias("next")
    ).where("id IS NOT NULL AND next IS NOT NULL").select("id", "next")
