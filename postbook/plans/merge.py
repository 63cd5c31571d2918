"""Merging a second office's store into the main one, as a new store that later loads go on from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postbook.operators.merging import joined_labels, merged_history, merged_loads
from postbook.schemas import CONTENT
from postbook.session import Scratch
from postbook.sources.store import LedgerStore, write_base
from postbook.sources.warehouse import StoreTables, Warehouse


def merge_stores(main: LedgerStore, branch: StoreTables, base_root: str, path: str) -> LedgerStore:
    """A new store at `base_root` (tables) and `path` (later loads) with the histories of both.

    Sources and versions get ids above all ids that either store ever used, so an old id never names
    something else.  Provenance and statistics come along under the new ids, and so do the records of
    snapshots that `main` applied or held back.  ``<base_root>/joined_labels.parquet`` tells which label each
    label of `branch` went to.  Both folders must be new; the two stores are left as they are.
    """
    spark = main.spark
    with Scratch(spark, "merge") as scratch:
        tables = main.tables()
        labels = scratch.save(joined_labels(tables, branch))
        top = max(main.top("versions"), branch.versions.agg(F.max("ledger_version")).first()[0] or 0)
        loads = scratch.save(merged_loads(tables, branch, labels, top))
        sources = scratch.save(_merged_sources(main, tables, branch, labels))
        ids = loads.join(sources.select("ledger_label", F.col("source_id").alias("new_source")), "ledger_label").select(
            "store", "source_id", "ledger_version", "created_on", "new_source", "new_version")

        def carried(name: str) -> DataFrame:
            """Rows of both stores that belong to a version, under its new ids."""
            both = getattr(tables, name).withColumn("store", F.lit(0)).unionByName(getattr(branch, name).withColumn("store", F.lit(1)))
            new = both.join(ids.drop("created_on"), ["store", "source_id", "ledger_version"])
            return new.withColumns({"source_id": F.col("new_source"), "ledger_version": F.col("new_version")}).select(*getattr(tables, name).columns)

        history = merged_history(tables.content, branch.content, loads).join(F.broadcast(sources.select("ledger_label", "source_id")), "ledger_label")
        merged = StoreTables(
            sources=sources,
            versions=ids.select(F.col("new_source").alias("source_id"), "created_on", F.col("new_version").alias("ledger_version")),
            metadata=carried("metadata"), stats=carried("stats"), content=history.select(*tables.content.columns),
        )
        write_base(merged, Warehouse(spark, main.base_root), base_root)
        labels.write.mode("errorifexists").parquet(f"{base_root}/joined_labels.parquet")
        store = LedgerStore(spark, path, base_root)
        made = ids.where("store = 0").select("ledger_version", "new_version")
        applied = main.applied().drop("source_id").join(made, "ledger_version", "left").withColumn("ledger_version", F.col("new_version"))
        store.write_load(store.new_load_id(), {
            "applied": applied.join(sources.select("ledger_label", "source_id"), "ledger_label"), "rejected": main.rejected()})
    return store


def _merged_sources(main: LedgerStore, tables: StoreTables, branch: StoreTables, labels: DataFrame) -> DataFrame:
    """One source per label of the merged store, with a new id and the time it was first loaded anywhere."""
    renamed = branch.sources.withColumnRenamed("ledger_label", "branch_label").join(labels, "branch_label")
    first = tables.sources.select("ledger_label", "first_loaded").unionByName(renamed.select("ledger_label", "first_loaded")).groupBy(
        "ledger_label").agg(F.min("first_loaded").alias("first_loaded"))
    top = max(main.top("sources"), branch.sources.agg(F.max("source_id")).first()[0] or 0)
    number = F.row_number().over(Window.orderBy("ledger_label"))  # one row per label
    return first.select((F.lit(top) + number).cast("bigint").alias("source_id"), "ledger_label", "first_loaded")


def dated_history(store: LedgerStore) -> DataFrame:
    """Every history row of the store with its label and the times it was opened and closed."""
    t = store.tables()
    opened = t.versions.select(F.col("ledger_version").alias("version_from"), F.col("created_on").alias("opened_on"))
    closed = t.versions.select(F.col("ledger_version").alias("version_to"), F.col("created_on").alias("closed_on"))
    return t.content.join(F.broadcast(t.sources.select("source_id", "ledger_label")), "source_id").join(F.broadcast(opened), "version_from").join(
        F.broadcast(closed), "version_to", "left").select("ledger_label", "opened_on", "closed_on", "ledger_line", *CONTENT)
