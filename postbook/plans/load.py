"""The load job: apply every waiting snapshot to the versioned store.

All snapshots are applied together, in sequence order per label:

1. their postings are typed and numbered in one pass;
2. one window over these postings and the live rows finds every history row that some snapshot
   opens or closes (`operators/replay.py`), so the work does not grow with the number of loads;
3. snapshots that change something get the next global versions, with provenance and statistics;
4. everything is written as one load of the store, committed last.

Reruns skip snapshots at or below a label's last applied sequence, so loading again changes
nothing, and a load that stopped part way is invisible to the rerun, which applies its
snapshots again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postbook.functions.calendar import month_of
from postbook.operators import history, replay, snapshots
from postbook.operators.reports import SUMMARY_KEYS, live_postings
from postbook.plans.set_load import load_in_rounds
from postbook.schemas import CONTENT, HISTORY_COLUMNS
from postbook.session import Scratch
from postbook.sources.register import register_file_stats
from postbook.sources.store import LedgerStore
from postbook.sources.warehouse import StoreTables, Warehouse

SNAPSHOT = ["ledger_label", "snapshot_seq"]


@dataclass
class LoadReport:
    rounds: int
    applied: int
    versions: int


def waiting_snapshots(inputs: snapshots.Inputs, store: LedgerStore, superseded: bool = False) -> DataFrame:
    """'ok' snapshots newer than what the store applied for their label, with their round number.

    With `superseded`, a snapshot is also skipped when a higher sequence of its
    label, also 'ok', first arrived strictly earlier.
    """
    ok = snapshots.ok_snapshots(inputs)
    done = store.applied().groupBy("ledger_label").agg(F.max("snapshot_seq").alias("_done"))
    todo = ok.join(done, "ledger_label", "left").filter(
        F.col("_done").isNull() | (F.col("snapshot_seq") > F.col("_done"))
    )
    if superseded:
        later = Window.partitionBy("ledger_label").orderBy(F.col("snapshot_seq").desc()).rangeBetween(
            Window.unboundedPreceding, -1
        )
        todo = todo.withColumn("_later_first", F.min("first_arrived").over(later)).filter(
            F.col("_later_first").isNull() | (F.col("_later_first") >= F.col("first_arrived"))
        )
    rounds = Window.partitionBy("ledger_label").orderBy("snapshot_seq")
    return todo.withColumn("load_round", F.row_number().over(rounds)).drop("_done", "_later_first")


def load_snapshots(
    spark: SparkSession,
    inputs: snapshots.Inputs,
    store: LedgerStore,
    load_time,
    literal: bool = False,
    superseded: bool = False,
    stop_at: tuple[int, str] | None = None,
    hold_back: int = 0,
) -> LoadReport:
    """Apply every waiting snapshot to `store`; see the module description.

    With `literal`, the original set semantics hold.  `stop_at` = (round, part) commits what comes
    before the round-th waiting snapshot of each label, then stops the load of the rest just before
    it writes that part.  `hold_back` leaves that many of each label's newest snapshots waiting.
    Where `inputs` come with the status of their snapshots, no register row is parsed again to find it.
    """
    with Scratch(spark, "load") as scratch:
        tables = store.tables()
        inputs = snapshots.Inputs(
            inputs.manifests, inputs.register_rows, inputs.journal_xacts, tables.sources, status=inputs.status)
        if inputs.status is None:
            inputs.status = scratch.save(snapshots.pending_snapshots(inputs))
        todo = scratch.save(waiting_snapshots(inputs, store, superseded))
        if hold_back:
            newest = Window.partitionBy("ledger_label").orderBy(F.col("snapshot_seq").desc())
            todo = scratch.save(todo.withColumn("age", F.row_number().over(newest)).where(F.col("age") > hold_back).drop("age"))
        recorded = store.applied().select("snapshot_dir").unionByName(store.rejected().select("snapshot_dir"))
        rejected = scratch.save(
            inputs.status.filter(F.col("status") != "ok").join(recorded, "snapshot_dir", "left_anti")
            .select("snapshot_dir", "ledger_label", "snapshot_seq", "status")
        )
        rounds, waiting = todo.agg(F.coalesce(F.max("load_round"), F.lit(0)), F.count("*")).first()
        if not rounds:
            store.write_load(store.new_load_id(), {"rejected": rejected})
            return LoadReport(rounds=0, applied=0, versions=0)
        if literal:
            return LoadReport(rounds, waiting, load_in_rounds(inputs, todo, rejected, store, load_time, scratch)[1])
        if stop_at is None:
            return LoadReport(rounds, waiting, _load(inputs, todo, rejected, store, tables, load_time, scratch))
        before = todo.where(F.col("load_round") < stop_at[0])
        versions = 0
        if stop_at[0] > 1:
            versions = _load(inputs, before, rejected, store, tables, load_time, scratch)
        rest = todo.where(F.col("load_round") >= stop_at[0]).withColumn("load_round", F.col("load_round") - stop_at[0] + 1)
        _load(inputs, rest, rejected.limit(0), store, store.tables(), load_time, scratch, stop_before=stop_at[1])
        return LoadReport(stop_at[0], before.count(), versions)


def _load(
    inputs: snapshots.Inputs, todo: DataFrame, rejected: DataFrame, store: LedgerStore, tables: StoreTables, load_time,
    scratch: Scratch, stop_before: str | None = None,
) -> int:
    """Apply the snapshots `todo`, numbered by `load_round`, as one load; returns the number of new versions."""
    new_sources = scratch.save(new_sources_of(todo, tables.sources, store, load_time))
    sources = tables.sources.unionByName(new_sources)
    number = todo.select(*SNAPSHOT, "load_round")
    largest, total = todo.agg(F.max("row_count"), F.sum("row_count")).first()
    known = sources.select("source_id", "ledger_label").join(todo.select("ledger_label").distinct(), "ledger_label", "left_semi")
    held = scratch.save_bucketed(replay.held_rows(
        snapshots.snapshot_postings(inputs, todo, max_rows=largest).join(F.broadcast(number), SNAPSHOT),
        live_postings(tables.content).join(F.broadcast(known), "source_id"),
    ), replay.PLACE, total)
    postings, live = held.where("load_round > 0"), held.where("load_round = 0")
    changes = scratch.save(replay.changed_rows(held, held.count()))

    counts = scratch.save(replay.replayed_counts(changes))
    changed = todo.join(counts, ["ledger_label", "load_round"]).join(sources.select("ledger_label", "source_id"), "ledger_label")
    rank = F.row_number().over(Window.orderBy("load_round", "source_id"))  # one row per changed snapshot
    versions = scratch.save(
        changed.withColumn("ledger_version", (F.lit(store.top("versions")) + rank).cast("bigint"))
        .withColumn("created_on", F.lit(load_time).cast("timestamp"))
    )
    opened, closed = _history_changes(changes, versions, sources)
    lines = snapshots.batch_profile(postings)
    profile = lines.join(counts.join(number, ["ledger_label", "load_round"]), SNAPSHOT).select(
        *SNAPSHOT, "batch_lines", "unique_accounts", (F.col("batch_lines") - F.col("opened")).alias("unmodified"),
        "moved", "new", "removed", F.col("batch_lines").alias("live_after"), "closed",
    )
    files = (
        register_file_stats(inputs.register_rows, inputs.manifests).join(number.select(*SNAPSHOT), SNAPSHOT, "left_semi")
        .groupBy(*SNAPSHOT).agg(F.sum("lines").alias("file_lines"), F.sum("bytes").alias("file_bytes"))
    )
    made = versions.select("source_id", *SNAPSHOT, "ledger_version")
    store.write_load(store.new_load_id(), {
        "sources": new_sources,
        "versions": versions,
        "metadata": history.load_metadata(made, todo, load_time, SNAPSHOT),
        "stats": history.load_stats(
            made, files, profile.select(*SNAPSHOT, "batch_lines", "unique_accounts"),
            profile.select(*SNAPSHOT, "unmodified", "moved", "new", "removed"),
            snapshots.debit_credit_totals(postings).select(*SNAPSHOT, "sum_debits", "sum_credits"),
            profile.select(*SNAPSHOT, "live_after", "closed"), SNAPSHOT,
        ),
        "opened": opened,
        "closed": closed,
        "rejected": rejected,
        "applied": todo.join(made.drop("source_id"), SNAPSHOT, "left").join(sources.select("ledger_label", "source_id"), "ledger_label"),
        "summary": _summary_change(versions, tables.versions, opened, closed, live, sources),
    }, stop_before=stop_before)
    return versions.count()


def new_sources_of(todo: DataFrame, sources: DataFrame, store: LedgerStore, load_time) -> DataFrame:
    """Rows for the labels that `sources` does not know, with ids above every id ever used."""
    new = todo.select("ledger_label").distinct().join(sources.select("ledger_label"), "ledger_label", "left_anti")
    return new.select(
        (F.lit(store.top("sources")) + F.row_number().over(Window.orderBy("ledger_label"))).cast("bigint").alias("source_id"),
        "ledger_label",
        F.lit(load_time).cast("timestamp").alias("first_loaded"),
    )


def _history_changes(changes: DataFrame, versions: DataFrame, sources: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that the load opens, some of them closed again by a later snapshot, and older rows that it closes."""
    at = versions.select("ledger_label", "load_round", "ledger_version")
    closing = at.select("ledger_label", F.col("load_round").alias("closed_round"), F.col("ledger_version").alias("version_to"))
    opening = at.select("ledger_label", F.col("load_round").alias("opened_round"), F.col("ledger_version").alias("opened_by"))
    rows = (
        changes.join(F.broadcast(sources.select("source_id", "ledger_label")), "ledger_label")
        .join(F.broadcast(closing), ["ledger_label", "closed_round"], "left")
        .join(F.broadcast(opening), ["ledger_label", "opened_round"], "left")
        .withColumn("version_from", F.coalesce("opened_by", "version_from"))
    )
    return rows.where("opened_round > 0"), rows.where("opened_round = 0")


def _summary_change(
    versions: DataFrame, versioned: DataFrame, opened: DataFrame, closed: DataFrame, live: DataFrame, sources: DataFrame
) -> DataFrame:
    """Change that the load makes to the monthly summary.

    Rows opened for good add and closed rows subtract.  A source that gets its first version
    enters the latest ledger with all its live rows, so those it had before add too.
    """
    made = versions.select("ledger_label").distinct()
    first = made.join(sources.join(versioned, "source_id", "left_semi").select("ledger_label"), "ledger_label", "left_anti")
    signed = [(opened.where("version_to IS NULL"), 1), (closed, -1), (live.join(F.broadcast(first), "ledger_label", "left_semi"), 1)]
    adds, subtracts, enters = (rows.select("ledger_label", *CONTENT, F.lit(sign).alias("sign")) for rows, sign in signed)
    return summary_of(adds.unionByName(subtracts).unionByName(enters))


def summary_of(rows: DataFrame) -> DataFrame:
    """Monthly sums of postings that count `sign` times each, as the store keeps them."""
    return rows.withColumn("ledger_month", month_of(F.col("ledger_date"))).groupBy(*SUMMARY_KEYS).agg(
        F.sum(F.col("sign") * F.col("ledger_amount")).cast("decimal(38,2)").alias("amount"),
        F.sum("sign").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("ledger_amount").isNotNull(), F.col("sign")).otherwise(0)).cast("bigint").alias("amounts"),
    )


def reload_source(spark: SparkSession, inputs: snapshots.Inputs, store: LedgerStore, label: str, load_time) -> LoadReport:
    """Delete source `label` from `store` and load its announced snapshots again, onto an empty history.

    It gets a new source id and new versions; other sources keep theirs, and their snapshots
    are not applied again.
    """
    tables = store.tables()
    doomed = tables.sources.where(F.col("ledger_label") == label).select("source_id", "ledger_label")
    known = doomed.join(tables.versions, "source_id", "left_semi")  # without a version, no row of it is in the summary
    rows = live_postings(tables.content).join(known, "source_id").select("ledger_label", *CONTENT, F.lit(-1).alias("sign"))
    store.write_load(store.new_load_id(), {"deleted": doomed.withColumn("ledger_version", F.lit(store.top("versions"))), "summary": summary_of(rows)})
    return load_snapshots(spark, inputs, store, load_time)


def history_table(store: LedgerStore) -> DataFrame:
    """Every history row of the store, old rows included, with the label instead of the source id."""
    t = store.tables()
    return t.content.join(F.broadcast(t.sources.select("source_id", "ledger_label")), "source_id").select(*HISTORY_COLUMNS)


def new_store(spark: SparkSession, base_root: str, path: str) -> LedgerStore:
    """A store over the base warehouse `base_root` whose loads go to the new folder `path`."""
    Warehouse(spark, base_root)
    return LedgerStore(spark, path, base_root)


def history_by_snapshot(store: LedgerStore) -> DataFrame:
    """Every history row of the store, with the sequences of the snapshots that opened and closed it.

    These are NULL where no load of this store did.
    """
    t = store.tables()
    made = store.applied().where("ledger_version IS NOT NULL").select("ledger_version", "snapshot_seq")
    opened = made.select(F.col("ledger_version").alias("version_from"), F.col("snapshot_seq").alias("opened_seq"))
    closed = made.select(F.col("ledger_version").alias("version_to"), F.col("snapshot_seq").alias("closed_seq"))
    return (
        t.content.join(F.broadcast(t.sources.select("source_id", "ledger_label")), "source_id")
        .join(F.broadcast(opened), "version_from", "left").join(F.broadcast(closed), "version_to", "left")
        .select("ledger_label", "opened_seq", "closed_seq", F.col("version_to").isNull().alias("live"), "ledger_line", "ledger_entry", *CONTENT)
    )
