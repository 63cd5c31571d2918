"""The load with the original set semantics, kept for comparisons with books loaded that way.

Copies of a posting do not count, rows are closed by line, and moved rows are not opened again, so
what a snapshot changes depends on what the one before it left.  The snapshots are therefore
applied in rounds: round r applies the r-th waiting snapshot of every label and commits it.
What a round leaves live is written for the next one, and the tables of the round are then removed,
so the disk holds the live rows of two rounds at most, however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postbook.operators import diff, history, snapshots
from postbook.operators.reports import live_postings
from postbook.schemas import CONTENT
from postbook.session import Scratch
from postbook.sources.register import register_file_stats
from postbook.sources.store import KEY, LedgerStore


def _small(df: DataFrame) -> DataFrame:
    """A per-round table with at most one row per label (versions, new sources), computed once.

    Its rows are fetched and rebuilt as a local relation, which later joins
    broadcast; the size is bounded by the number of labels, not by postings.
    """
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def _new_sources(labels: DataFrame, sources: DataFrame, store: LedgerStore, load_time) -> DataFrame:
    new = labels.select("ledger_label").distinct().join(sources.select("ledger_label"), "ledger_label", "left_anti")
    return new.select(
        (F.lit(store.top("sources")) + F.row_number().over(Window.orderBy("ledger_label"))).cast("bigint").alias("source_id"),
        "ledger_label", F.lit(load_time).cast("timestamp").alias("first_loaded"),
    )


def _literal_changes(batch: DataFrame, live: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Set-semantics classification: (changes to insert, per-label counts, live rows to close)."""
    unmod = diff.unmodified_postings(batch, live)
    moved = diff.moved_postings(batch, live)
    new = diff.new_postings(batch, live)
    removed = diff.removed_postings(batch, live)
    counts = (
        batch.select("ledger_label", "snapshot_seq").distinct()
        .join(unmod.groupBy("ledger_label").agg(F.count(F.lit(1)).alias("unmodified")), "ledger_label", "left")
        .join(moved.groupBy("ledger_label").agg(F.count(F.lit(1)).alias("moved")), "ledger_label", "left")
        .join(new.groupBy("ledger_label").agg(F.count(F.lit(1)).alias("new")), "ledger_label", "left")
        .join(removed.groupBy("ledger_label").agg(F.count(F.lit(1)).alias("removed")), "ledger_label", "left")
        .na.fill(0, ["unmodified", "moved", "new", "removed"])
    )
    lines = removed.select("ledger_label", "ledger_line").unionByName(
        moved.select("ledger_label", F.col("moved_from_line").alias("ledger_line"))
    ).distinct()
    to_close = live.join(lines, ["ledger_label", "ledger_line"], "left_semi")
    inserts = new.select(
        "ledger_label", "snapshot_seq", F.lit("new").alias("change"), F.col("ledger_line").alias("batch_line"),
        F.col("ledger_entry").alias("batch_entry"), *CONTENT,
    )
    return inserts, counts, to_close


def load_in_rounds(
    inputs: snapshots.Inputs, todo: DataFrame, rejected: DataFrame, store: LedgerStore, load_time, scratch: Scratch
) -> tuple[int, int]:
    """Apply the snapshots `todo` to `store`; returns the number of rounds and of new versions."""
    tables = store.tables()
    plan = todo.agg(F.max("load_round").alias("rounds"), F.max("row_count").alias("rows")).first()
    rounds, largest = plan["rounds"] or 0, plan["rows"] or 0
    # All rounds' postings are typed and numbered in one pass, stored by round.
    all_postings = scratch.save(
        snapshots.snapshot_postings(inputs, todo, max_rows=largest).join(
            todo.select("ledger_label", "snapshot_seq", "load_round"), ["ledger_label", "snapshot_seq"]
        ),
        partition_by=("load_round",),
    )
    sources = tables.sources
    top_version = store.top("versions")
    labelled = live_postings(tables.content).join(sources.select("source_id", "ledger_label"), "source_id")
    following = Scratch(store.spark, "round")
    live = following.save(labelled.join(todo.select("ledger_label").distinct(), "ledger_label", "left_semi"))
    file_stats = scratch.save(
        register_file_stats(inputs.register_rows, inputs.manifests)
        .join(todo.select("ledger_label", "snapshot_seq"), ["ledger_label", "snapshot_seq"], "left_semi")
        .groupBy("ledger_label", "snapshot_seq")
        .agg(F.sum("lines").alias("file_lines"), F.sum("bytes").alias("file_bytes"))
    )
    versioned = _small(tables.versions.filter(F.col("source_id").isNotNull()).select("source_id").distinct())
    versions_made = 0
    for r in range(1, rounds + 1):
        current, following = following, Scratch(store.spark, "round")
        with current:
            load_id = store.new_load_id()
            snaps = todo.filter(F.col("load_round") == r)
            batch = all_postings.filter(F.col("load_round") == r).drop("load_round")
            new_sources = None
            if r == 1:
                new_sources = _small(_new_sources(snaps, sources, store, load_time))
                sources = sources.unionByName(new_sources)
            live_r = live.join(snaps.select("ledger_label", "snapshot_seq"), "ledger_label")

            inserts, counts, to_close = _literal_changes(batch, live_r.select(*diff.LIVE_SIDE, "source_id"))
            inserts, counts, to_close = (current.save(df) for df in (inserts, counts, to_close))
            changed = counts.filter((F.col("moved") + F.col("new") + F.col("removed")) > 0).select("ledger_label")

            versions = _small(history.create_versions(changed, sources, top_version, load_time))
            n_versions = versions.count()
            top_version += n_versions
            versions_made += n_versions

            closed = to_close.join(versions.select("ledger_label", "ledger_version"), "ledger_label").select(
                "source_id", "version_from", F.col("ledger_version").alias("version_to"), "ledger_line", "ledger_entry", *CONTENT,
            )
            opened = history.open_rows(inserts, versions, kinds=("new",))

            changed_live = live_r.select(*live.columns).join(versions.select("ledger_label"), "ledger_label", "left_semi")
            after = changed_live.join(closed.select(*KEY), KEY, "left_anti").unionByName(
                opened.join(versions.select("source_id", "ledger_label"), "source_id").select(*live.columns)
            )
            live_before = live_r.groupBy("ledger_label").agg(F.count(F.lit(1)).alias("_before"))
            n_closed = closed.groupBy("source_id").agg(F.count(F.lit(1)).alias("closed"))
            n_opened = opened.groupBy("source_id").agg(F.count(F.lit(1)).alias("_opened"))
            hist = (
                versions.select("source_id", "ledger_label")
                .join(live_before, "ledger_label", "left")
                .join(n_closed, "source_id", "left")
                .join(n_opened, "source_id", "left")
                .na.fill(0, ["_before", "closed", "_opened"])
                .select("ledger_label", (F.col("_before") - F.col("closed") + F.col("_opened")).alias("live_after"), "closed")
            )
            stats = history.load_stats(
                versions,
                file_stats.join(snaps.select("ledger_label", "snapshot_seq"), ["ledger_label", "snapshot_seq"]).drop(
                    "snapshot_seq"
                ),
                snapshots.batch_profile(batch).drop("snapshot_seq"),
                counts.drop("snapshot_seq"),
                snapshots.debit_credit_totals(batch).select("ledger_label", "sum_debits", "sum_credits"),
                hist,
            )
            parts = {
                "sources": new_sources,
                "versions": versions.select("source_id", "created_on", "ledger_version"),
                "metadata": history.load_metadata(versions, snaps, load_time),
                "stats": stats,
                "opened": opened,
                "closed": closed.select("source_id", "version_from", "ledger_line", "ledger_entry", "version_to"),
                "rejected": rejected if r == 1 else None,
                "applied": snaps.join(sources.select("ledger_label", "source_id"), "ledger_label").join(
                    versions.select("ledger_label", "ledger_version"), "ledger_label", "left"
                ),
                "summary": _summary_delta(versions, versioned, opened, closed, after),
            }
            versioned = _small(versioned.unionByName(versions.select("source_id")).distinct())
            store.write_load(load_id, parts)
            if r < rounds:
                # Only labels with another waiting snapshot go on; write just their live rows.
                going_on = todo.filter(F.col("load_round") == r + 1).select("ledger_label")
                unchanged = live_r.select(*live.columns).join(versions.select("ledger_label"), "ledger_label", "left_anti")
                live = following.save(unchanged.unionByName(after).join(going_on, "ledger_label", "left_semi"))
    return rounds, versions_made


def _summary_delta(versions: DataFrame, versioned: DataFrame, opened: DataFrame, closed: DataFrame, live: DataFrame) -> DataFrame:
    """Change of the monthly summary made by one load.

    For sources that already had a version: opened rows add, closed rows
    subtract.  A source getting its first version enters the latest ledger
    with all its live rows.
    """
    labels = versions.select("source_id", "ledger_label")
    old = labels.join(versioned, "source_id", "left_semi")
    first = labels.join(versioned, "source_id", "left_anti")
    signed = (
        opened.join(old, "source_id").select("ledger_label", *CONTENT, F.lit(1).alias("_sign"))
        .unionByName(closed.join(old, "source_id").select("ledger_label", *CONTENT, F.lit(-1).alias("_sign")))
        .unionByName(live.join(first, ["source_id", "ledger_label"]).select("ledger_label", *CONTENT, F.lit(1).alias("_sign")))
    )
    amount = F.col("_sign") * F.col("ledger_amount")
    return signed.groupBy(
        "ledger_label", F.trunc("ledger_date", "month").alias("ledger_month"), "ledger_account", "ledger_commodity",
        "ledger_cleared", "ledger_virtual",
    ).agg(
        F.sum(amount).cast("decimal(38,2)").alias("amount"),
        F.sum("_sign").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("ledger_amount").isNotNull(), F.col("_sign")).otherwise(0)).cast("bigint").alias("amounts"),
    )
