"""One job per query: ``job(spark, root) -> DataFrame``.

Each job reads the tables of the warehouse directory `root` and returns the
query's result lazily.  Parameters that a query takes (load time, dates,
labels) are set here to their documented defaults; the operators underneath
take them as arguments.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postbook.operators import (
    audit,
    calendar,
    consolidation,
    copies,
    diff,
    edits,
    history,
    lifelines,
    links,
    reports,
    snapshots,
    statement,
    timetravel,
    transfers,
    typing,
)
from postbook.plans import load, merge, refresh
from postbook.session import checkpoint_root, materialize, scratch_path
from postbook.sources import journal, register, restore
from postbook.streaming import manifests
from postbook.sources.warehouse import Warehouse

# Load time used when a job registers sources or creates versions.
DEFAULT_LOAD_TIME = dt.datetime(2026, 1, 1, 0, 0, 0)
# Moment and date used by the point-in-time reports.
DEFAULT_AS_OF_TIME = dt.datetime(2021, 1, 1, 0, 0, 0)
DEFAULT_AS_OF_DATE = dt.date(2020, 12, 31)
# Month in which the fiscal year ends.
DEFAULT_FISCAL_YEAR_END = 6
# Moment at which exports are checked, and the age in days beyond which they are stale.
DEFAULT_STALE_TIME = dt.datetime(2025, 10, 1, 0, 0, 0)
DEFAULT_STALE_DAYS = 90
# Source removed by the deletion jobs.
DEFAULT_DELETE_LABEL = "hub-general"


def _utc(moment: dt.datetime) -> F.Column:
    """A naive UTC datetime as a timestamp literal, whatever the session time zone."""
    return F.to_timestamp(F.lit(moment.strftime("%Y-%m-%d %H:%M:%S") + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)


def _latest(w: Warehouse, keep=()) -> DataFrame:
    return reports.latest_ledger(w.ledger_content, w.ledger_sources, w.ledger_versions, keep=keep)


# -- reports ---------------------------------------------------------------

def live_postings(spark: SparkSession, root: str) -> DataFrame:
    return reports.live_postings(_wh(spark, root).ledger_content)


def latest_versions(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_versions(_wh(spark, root).ledger_versions)


def latest_ledger(spark: SparkSession, root: str) -> DataFrame:
    return _latest(_wh(spark, root))


def latest_ledger_all_versions(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return reports.latest_ledger_all_versions(w.ledger_content, w.ledger_sources, w.ledger_versions)


def account_register(spark: SparkSession, root: str) -> DataFrame:
    """Statement of every account with running balances, to check against bank statements."""
    return reports.account_register(_latest(_wh(spark, root), keep=("version_from", "source_id")))


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_summary(_latest(_wh(spark, root)))


def monthly_balances(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_balances(monthly_summary(spark, root))


def month_end_balances(spark: SparkSession, root: str) -> DataFrame:
    return reports.month_end_balances(monthly_summary(spark, root))


def fiscal_year_balances(spark: SparkSession, root: str) -> DataFrame:
    return reports.fiscal_year_balances(monthly_summary(spark, root), DEFAULT_FISCAL_YEAR_END)


def trial_balance_by_fiscal_period(spark: SparkSession, root: str) -> DataFrame:
    return reports.trial_balance_by_fiscal_period(_latest(_wh(spark, root)), DEFAULT_FISCAL_YEAR_END)


def balance_as_of_date(spark: SparkSession, root: str) -> DataFrame:
    return reports.balance_as_of_date(_latest(_wh(spark, root)), DEFAULT_AS_OF_DATE)


def ledger_balance_check(spark: SparkSession, root: str) -> DataFrame:
    return reports.ledger_balance_check(_latest(_wh(spark, root)))


# -- calendar --------------------------------------------------------------

def date_bounds(spark: SparkSession, root: str) -> DataFrame:
    return calendar.date_bounds(_wh(spark, root).ledger_content)


def date_spine(spark: SparkSession, root: str) -> DataFrame:
    return calendar.date_spine(_wh(spark, root).ledger_content)


def date_dimension(spark: SparkSession, root: str) -> DataFrame:
    return calendar.date_dimension(date_spine(spark, root))


def activity_dates(spark: SparkSession, root: str) -> DataFrame:
    return calendar.activity_dates(_wh(spark, root).ledger_content)


# -- history over time -----------------------------------------------------

def median_version(versions: DataFrame) -> int | None:
    """The lower median of all version ids (a single scalar for the as-of job)."""
    row = versions.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY ledger_version)").alias("v")).first()
    return None if row is None else row["v"]


def postings_as_of_version(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    v = median_version(w.ledger_versions)
    if v is None:
        return timetravel.postings_as_of_version(w.ledger_content.limit(0), w.ledger_sources, 0)
    return timetravel.postings_as_of_version(w.ledger_content, w.ledger_sources, v)


def postings_as_of_time(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return timetravel.postings_as_of_time(w.ledger_content, w.ledger_sources, w.ledger_versions, _utc(DEFAULT_AS_OF_TIME))


def restore_journals(spark: SparkSession, root: str) -> DataFrame:
    """Write every source's journal again as it stood at the newest version; the lines written."""
    w = _wh(spark, root)
    newest = w.ledger_versions.agg(F.max("ledger_version")).first()[0] or 0
    postings = timetravel.postings_as_of_version(w.ledger_content, w.ledger_sources, newest)
    lines = materialize(restore.journal_lines(postings), "journal-lines")
    restore.write_journals(lines, scratch_path(spark, "journals"))
    return lines


def monthly_summary_as_of_time(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return timetravel.monthly_summary_as_of_time(
        w.ledger_content, w.ledger_sources, w.ledger_versions, _utc(DEFAULT_AS_OF_TIME)
    )


def version_changes(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return timetravel.version_changes(w.ledger_content, w.ledger_sources, w.ledger_versions)


def back_dated_changes(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return timetravel.back_dated_changes(w.ledger_content, w.ledger_sources, w.ledger_versions)


def balance_history_by_version(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return timetravel.balance_history_by_version(w.ledger_content, w.ledger_sources, w.ledger_versions)


def history_counts(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return timetravel.history_counts(w.ledger_content, w.ledger_versions)


# -- audit and provenance --------------------------------------------------

def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    return audit.check_constraints(_wh(spark, root).store())


def posting_provenance(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return audit.posting_provenance(w.ledger_content, w.ledger_sources, w.ledger_versions, w.ledger_metadata)


def version_provenance(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return audit.version_provenance(w.ledger_versions, w.ledger_sources, w.ledger_metadata)


# -- snapshots waiting to be loaded ----------------------------------------

def _inputs(spark: SparkSession, root: str) -> snapshots.Inputs:
    return snapshots.Inputs.from_warehouse(_wh(spark, root))


def read_register(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return register.read_register(w.register_rows, w.export_manifests)


def type_postings(spark: SparkSession, root: str) -> DataFrame:
    return typing.type_postings(read_register(spark, root))


def quarantine_bad_values(spark: SparkSession, root: str) -> DataFrame:
    """Unparseable fields with their reasons, from the side table that they are written to."""
    return materialize(typing.quarantine_bad_values(read_register(spark, root)), "quarantine")


def number_entries(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.number_entries(read_register(spark, root)).select(
        "ledger_label", "snapshot_seq", "export_file", "file_row", "ledger_entry"
    )


def flatten_transactions(spark: SparkSession, root: str) -> DataFrame:
    return journal.flatten_transactions(_wh(spark, root).journal_xacts)


def pending_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.pending_snapshots(_inputs(spark, root))


def batch_profile(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.batch_profile(snapshots.snapshot_postings(_inputs(spark, root)))


def approx_batch_profile(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.approx_batch_profile(snapshots.snapshot_postings(_inputs(spark, root)))


def debit_credit_totals(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.debit_credit_totals(snapshots.snapshot_postings(_inputs(spark, root)))


def unbalanced_transactions(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    postings = snapshots.snapshot_postings(snapshots.Inputs.from_warehouse(w))
    return snapshots.unbalanced_transactions(postings, w.ledger_content, w.ledger_sources)


def register_sources(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.register_sources(_inputs(spark, root), _utc(DEFAULT_LOAD_TIME))


def resolve_source_ids(spark: SparkSession, root: str) -> DataFrame:
    inputs = _inputs(spark, root)
    sources = snapshots.register_sources(inputs, _utc(DEFAULT_LOAD_TIME))
    postings = snapshots.snapshot_postings(inputs)
    return snapshots.resolve_source_ids(postings, sources).select("ledger_label", "snapshot_seq", "ledger_entry", "source_id")


def source_status(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return snapshots.source_status(snapshots.Inputs.from_warehouse(w), w.ledger_versions, w.ledger_content)


def stale_sources(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return snapshots.stale_sources(w.export_manifests, w.ledger_sources, _utc(DEFAULT_STALE_TIME), DEFAULT_STALE_DAYS)


def register_file_stats(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return register.register_file_stats(w.register_rows, w.export_manifests)


def write_register_csv(spark: SparkSession, root: str) -> DataFrame:
    """Render every register row as CSV and write one file per export file to a new scratch folder."""
    rows = _wh(spark, root).register_rows
    register.write_register_csv(rows, scratch_path(spark, "register-csv"))
    return register.register_csv_lines(rows)


def register_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write every export file as CSV, read the files back, and return the records read."""
    rows = _wh(spark, root).register_rows
    path = scratch_path(spark, "register-round-trip")
    register.write_register_csv(rows, path)
    return register.read_register_csv(spark, path)


# -- comparing the next snapshot with the live history ---------------------

def _live_before(inputs: snapshots.Inputs, content: DataFrame, nxt: DataFrame) -> DataFrame:
    """The live rows of every label in `nxt`, with the sequence of its snapshot."""
    return (
        content.filter(F.col("version_to").isNull())
        .join(F.broadcast(inputs.sources.select("source_id", "ledger_label")), "source_id")
        .join(F.broadcast(nxt.select("ledger_label", "snapshot_seq")), "ledger_label")
        .select(*diff.LIVE_SIDE)
    )


def next_batch_and_live(inputs: snapshots.Inputs, content: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Postings of each label's next snapshot, and the live rows of those labels."""
    nxt = snapshots.next_snapshots(inputs)
    return materialize(snapshots.snapshot_postings(inputs, nxt)), _live_before(inputs, content, nxt)


def _next(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    w = _wh(spark, root)
    return next_batch_and_live(snapshots.Inputs.from_warehouse(w), w.ledger_content)


def diff_snapshots(spark: SparkSession, root: str) -> DataFrame:
    batch, live = _next(spark, root)
    return diff.paired_changes(batch, live).select(*diff.DIFF_COLUMNS)


def change_counts(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    inputs = snapshots.Inputs.from_warehouse(w)
    nxt = snapshots.next_snapshots(inputs)
    return diff.counted_changes(snapshots.snapshot_postings(inputs, nxt), _live_before(inputs, w.ledger_content, nxt))


def changed_sources(spark: SparkSession, root: str) -> DataFrame:
    changed = change_counts(spark, root).filter("moved + new + removed > 0")
    sources = _wh(spark, root).ledger_sources.select("ledger_label", "source_id")
    return changed.join(sources, "ledger_label", "left").select("ledger_label", "source_id", "snapshot_seq")


def unmodified_postings(spark: SparkSession, root: str) -> DataFrame:
    return diff.unmodified_postings(*_next(spark, root))


def moved_postings(spark: SparkSession, root: str) -> DataFrame:
    return diff.moved_postings(*_next(spark, root))


def new_postings(spark: SparkSession, root: str) -> DataFrame:
    return diff.new_postings(*_next(spark, root))


def removed_postings(spark: SparkSession, root: str) -> DataFrame:
    return diff.removed_postings(*_next(spark, root))


# -- loading ---------------------------------------------------------------

def _run_load(spark: SparkSession, root: str, **options) -> DataFrame:
    store = load.new_store(spark, root, scratch_path(spark, "store"))
    load.load_snapshots(spark, snapshots.Inputs.from_warehouse(_wh(spark, root)), store, _utc(DEFAULT_LOAD_TIME), **options)
    refresh.refresh_reports(spark, store.tables(), f"{store.path}/reports")
    return load.history_table(store)


def load_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Apply every waiting snapshot to a copy-on-write store over `root`; the full history after it."""
    return _run_load(spark, root)


def load_snapshots_literal(spark: SparkSession, root: str) -> DataFrame:
    """The same load with the original set semantics (close by line, moved rows not reinserted)."""
    return _run_load(spark, root, literal=True)


# -- one load step on each label's next snapshot ---------------------------

def _next_load(spark: SparkSession, root: str):
    """Pieces of applying each label's next snapshot: sources after registration, diff, versions."""
    w = _wh(spark, root)
    inputs = snapshots.Inputs.from_warehouse(w)
    t = _utc(DEFAULT_LOAD_TIME)
    sources = materialize(snapshots.register_sources(inputs, t), "sources")
    batch, live = next_batch_and_live(inputs, w.ledger_content)
    changes = materialize(diff.paired_changes(batch, live), "changes")
    top = w.ledger_versions.agg(F.max("ledger_version")).first()[0] or 0
    versions = materialize(
        history.create_versions(history.changed_labels(changes).select("ledger_label"), sources, top, t), "versions"
    )
    return w, inputs, sources, batch, changes, versions, t


def create_versions(spark: SparkSession, root: str) -> DataFrame:
    versions = _next_load(spark, root)[5]
    return versions.select("source_id", "ledger_label", "created_on", "ledger_version")


def close_postings(spark: SparkSession, root: str) -> DataFrame:
    _, _, _, _, changes, versions, _ = _next_load(spark, root)
    return history.close_rows(changes, versions)


def insert_postings(spark: SparkSession, root: str) -> DataFrame:
    _, _, _, _, changes, versions, _ = _next_load(spark, root)
    return history.open_rows(changes, versions)


def load_metadata(spark: SparkSession, root: str) -> DataFrame:
    _, inputs, _, _, _, versions, t = _next_load(spark, root)
    return history.load_metadata(versions, snapshots.next_snapshots(inputs), t)


def load_stats(spark: SparkSession, root: str) -> DataFrame:
    w, inputs, _, batch, changes, versions, _ = _next_load(spark, root)
    nxt = snapshots.next_snapshots(inputs).select("ledger_label", "snapshot_seq")
    files = (
        register.register_file_stats(w.register_rows, w.export_manifests)
        .join(nxt, ["ledger_label", "snapshot_seq"])
        .groupBy("ledger_label")
        .agg(F.sum("lines").alias("file_lines"), F.sum("bytes").alias("file_bytes"))
    )
    closed = history.close_rows(changes, versions)
    opened = history.open_rows(changes, versions)
    live_before = (
        w.ledger_content.filter(F.col("version_to").isNull()).groupBy("source_id").agg(F.count(F.lit(1)).alias("_live"))
    )
    n_closed = closed.groupBy("source_id").agg(F.count(F.lit(1)).alias("closed"))
    n_opened = opened.groupBy("source_id").agg(F.count(F.lit(1)).alias("_opened"))
    hist = (
        versions.select("source_id", "ledger_label")
        .join(live_before, "source_id", "left")
        .join(n_closed, "source_id", "left")
        .join(n_opened, "source_id", "left")
        .na.fill(0, ["_live", "closed", "_opened"])
        .select("ledger_label", (F.col("_live") - F.col("closed") + F.col("_opened")).alias("live_after"), "closed")
    )
    return history.load_stats(
        versions,
        files,
        snapshots.batch_profile(batch).drop("snapshot_seq"),
        diff.change_counts(changes).drop("snapshot_seq"),
        snapshots.debit_credit_totals(batch).select("ledger_label", "sum_debits", "sum_credits"),
        hist,
    )


# -- across sources --------------------------------------------------------

def _latest_keyed(w: Warehouse) -> DataFrame:
    return _latest(w, keep=("version_from",))


def find_overlaps(spark: SparkSession, root: str) -> DataFrame:
    return consolidation.find_overlaps(_latest(_wh(spark, root)))


def consolidate_sources(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return consolidation.consolidate_sources(_latest_keyed(w), w.ledger_sources)


def consolidated_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    return consolidation.consolidated_monthly_summary(consolidate_sources(spark, root))


def source_overlap_similarity(spark: SparkSession, root: str) -> DataFrame:
    return consolidation.source_overlap_similarity(_latest(_wh(spark, root)))


def approx_source_similarity(spark: SparkSession, root: str) -> DataFrame:
    return consolidation.approx_source_similarity(_latest_keyed(_wh(spark, root)))


def duplicate_transactions(spark: SparkSession, root: str) -> DataFrame:
    return consolidation.duplicate_transactions(_latest(_wh(spark, root)))


def match_transfers(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return transfers.match_transfers(_latest_keyed(w), w.org_links)


def unmatched_transfers(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return transfers.unmatched_transfers(_latest_keyed(w), w.org_links)


def eliminate_transfers(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return transfers.eliminate_transfers(_latest_keyed(w), w.org_links)


def transfer_imbalance_by_link(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return transfers.transfer_imbalance_by_link(_latest_keyed(w), w.org_links)


def find_copied_transactions(spark: SparkSession, root: str) -> DataFrame:
    return copies.find_copied_transactions(_latest(_wh(spark, root)))


def consolidated_statement(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return statement.consolidated_statement(_latest_keyed(w), w.org_links, DEFAULT_FISCAL_YEAR_END)


def posting_lifelines(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    return lifelines.posting_lifelines(w.ledger_content, w.ledger_sources, w.ledger_versions)


def edited_postings(spark: SparkSession, root: str) -> DataFrame:
    """Audit trail of edits: what each load changed in which posting."""
    w = _wh(spark, root)
    return edits.edited_postings(w.ledger_content, w.ledger_sources, w.ledger_versions)


def find_transfer_links(spark: SparkSession, root: str) -> DataFrame:
    """Accounts of different sources that mirror each other, as candidates for the table of links."""
    return links.find_transfer_links(_latest(_wh(spark, root)))


def diff_consecutive_snapshots(spark: SparkSession, root: str) -> DataFrame:
    w = _wh(spark, root)
    inputs = snapshots.Inputs.from_warehouse(w)
    postings = materialize(snapshots.snapshot_postings(inputs).drop("ledger_entry"), "postings")
    live = (
        w.ledger_content.filter(F.col("version_to").isNull())
        .join(F.broadcast(w.ledger_sources.select("source_id", "ledger_label")), "source_id")
        .select(*[c for c in diff.LIVE_SIDE if c != "snapshot_seq"])
    )
    return diff.consecutive_changes(postings, live)


# -- store maintenance -----------------------------------------------------

def reports_folder(spark: SparkSession, root: str) -> str:
    """Where the published reports of the store at `root` lie."""
    return f"{checkpoint_root(spark)}/postbook/reports-{hashlib.sha256(root.encode()).hexdigest()[:16]}"


def refresh_reports(spark: SparkSession, root: str) -> DataFrame:
    """Recompute the four reports from the store at `root` and publish them in that store's own folder.

    The folder depends on `root` alone, so a later refresh replaces what readers see, in any session.
    """
    return refresh.refresh_reports(spark, _wh(spark, root).store(), reports_folder(spark, root))


def _write_store(spark: SparkSession, tables) -> DataFrame:
    """Write reduced store tables to a new folder and return its history rows."""
    out = scratch_path(spark, "store-copy")
    for name, df in tables.as_dict().items():
        df.write.parquet(f"{out}/{name}.parquet")
    return Warehouse(spark, out).ledger_content


def delete_source(spark: SparkSession, root: str) -> DataFrame:
    """Remove the default source and all that depends on it, writing the reduced store."""
    return _write_store(spark, audit.delete_source(_wh(spark, root).store(), DEFAULT_DELETE_LABEL))


def delete_version(spark: SparkSession, root: str) -> DataFrame:
    """Remove the newest version of the default source and every row it opened or closed."""
    w = _wh(spark, root)
    ids = w.ledger_sources.filter(F.col("ledger_label") == DEFAULT_DELETE_LABEL).select("source_id")
    newest = w.ledger_versions.join(ids, "source_id").agg(F.max("ledger_version")).first()[0]
    store = w.store()
    if newest is None:
        return _write_store(spark, store)
    return _write_store(spark, audit.delete_version(store, newest))


def roll_back_source(spark: SparkSession, root: str) -> DataFrame:
    """Put the default source back to its middle version, writing the reduced store."""
    w = _wh(spark, root)
    own = w.ledger_sources.filter(F.col("ledger_label") == DEFAULT_DELETE_LABEL).select("source_id")
    middle = w.ledger_versions.join(own, "source_id").agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY ledger_version)")).first()[0]
    store = w.store()
    return _write_store(spark, store if middle is None else audit.roll_back_source(store, DEFAULT_DELETE_LABEL, middle))


def _checked_inputs(spark: SparkSession, root: str) -> snapshots.Inputs:
    """Inputs with the status of every snapshot, for jobs that load from them more than once."""
    inputs = _inputs(spark, root)
    inputs.status = materialize(snapshots.pending_snapshots(inputs), "status")
    return inputs


def reload_source(spark: SparkSession, root: str) -> DataFrame:
    """Load all waiting snapshots, then rebuild the default source from scratch in the same store."""
    store = load.new_store(spark, root, scratch_path(spark, "store"))
    inputs, moment = _checked_inputs(spark, root), _utc(DEFAULT_LOAD_TIME)
    load.load_snapshots(spark, inputs, store, moment)
    load.reload_source(spark, inputs, store, DEFAULT_DELETE_LABEL, moment)
    return load.history_by_snapshot(store)


def compact_store(spark: SparkSession, root: str) -> DataFrame:
    """Load all but each label's newest snapshot, compact the store, then load the rest into it."""
    inputs, moment = _checked_inputs(spark, root), _utc(DEFAULT_LOAD_TIME)
    store = load.new_store(spark, root, scratch_path(spark, "store"))
    load.load_snapshots(spark, inputs, store, moment, hold_back=1)
    compacted = store.compact(scratch_path(spark, "compacted"), scratch_path(spark, "store"))
    load.load_snapshots(spark, inputs, compacted, moment)
    return load.history_by_snapshot(compacted)


def merge_stores(spark: SparkSession, root: str) -> DataFrame:
    """Merge the second office's store into the main one; the merged history by date."""
    main = load.new_store(spark, root, scratch_path(spark, "store"))
    merged = merge.merge_stores(main, _wh(spark, root).branch_store(), scratch_path(spark, "merged"), scratch_path(spark, "store"))
    return merge.dated_history(merged)


def resume_interrupted_load(spark: SparkSession, root: str) -> DataFrame:
    """Stop a load just before it commits its last round, then run it again to completion."""
    store = load.new_store(spark, root, scratch_path(spark, "store"))
    inputs = _checked_inputs(spark, root)
    t = _utc(DEFAULT_LOAD_TIME)
    rounds = load.waiting_snapshots(inputs, store).agg(F.max("load_round")).first()[0]
    if rounds:
        load.load_snapshots(spark, inputs, store, t, stop_at=(rounds, "commits"))
    load.load_snapshots(spark, inputs, store, t)
    return load.history_table(store)


# -- streaming -------------------------------------------------------------

def stream_manifest_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Run the announcement stream over the manifests of `root` to completion; its final table."""
    base = scratch_path(spark, "announcements")
    stream = manifests.manifest_table_stream(spark, f"{root}/export_manifests.parquet")
    for q in manifests.start_announcements(stream, f"{base}/out", f"{base}/checkpoint"):
        q.awaitTermination()
    return manifests.announcements(spark, f"{base}/out")


def stream_snapshot_loads(spark: SparkSession, root: str) -> DataFrame:
    """Run the load stream over the manifests of `root` to completion; the history it leaves."""
    w = _wh(spark, root)
    base = scratch_path(spark, "stream-loads")
    store = load.new_store(spark, root, f"{base}/store")
    stream = manifests.manifest_table_stream(spark, f"{root}/export_manifests.parquet")
    q = manifests.start_loads(
        stream, w.register_rows, w.journal_xacts, store, _utc(DEFAULT_LOAD_TIME), f"{base}/checkpoint"
    )
    q.awaitTermination()
    return load.history_table(store)


def stream_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Run the load stream over `root`; the monthly summary its loads kept current."""
    w = _wh(spark, root)
    base = scratch_path(spark, "stream-summary")
    store = load.new_store(spark, root, f"{base}/store")
    stream = manifests.manifest_table_stream(spark, f"{root}/export_manifests.parquet")
    q = manifests.start_loads(
        stream, w.register_rows, w.journal_xacts, store, _utc(DEFAULT_LOAD_TIME), f"{base}/checkpoint"
    )
    q.awaitTermination()
    return store.monthly_summary()
