"""Loads of many snapshots at once, against applying them one by one; rebuilding, undoing and compacting."""

import random

import pytest
from pyspark.sql import functions as F

from postbook.operators import diff, reports, snapshots
from postbook.plans import load
from postbook.schemas import CONTENT
from postbook.sources.warehouse import Warehouse
from tests.ledger_builder import T0, write_warehouse
from tests.test_reload_scenarios import row


@pytest.fixture(scope="module")
def books(spark, tmp_path_factory):
    """Made-up snapshots in which few different postings repeat, move, vanish and return."""
    pick = random.Random(11)

    def snapshot():
        return [row(pick.choice([1, 5, 9]), "2016/01/05", pick.choice("ab"), "Assets:Bank", pick.choice(["1", "2"]), "true", "", "1", "")
                for _ in range(pick.randrange(1, 14))]

    snaps = [(label, seq, snapshot()) for label in ("club", "hub") for seq in range(1, 7)]
    snaps += [("club", 7, snaps[5][2]), ("bad", 1, [row(1, "never", "a", "x", "1", "true", "", "", "")])]
    folder = tmp_path_factory.mktemp("replay")
    root = write_warehouse(spark, str(folder / "wh"), snaps)
    inputs = snapshots.Inputs.from_warehouse(Warehouse(spark, root))
    store = load.new_store(spark, root, str(folder / "store"))
    load.load_snapshots(spark, inputs, store, F.lit(T0).cast("timestamp"))
    return root, inputs, store, folder


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_every_version_is_its_snapshot_and_moves_as_little_as_the_paired_diff(spark, books):
    _, inputs, store, _ = books
    tables = store.tables()
    postings = snapshots.snapshot_postings(inputs).select("ledger_label", "snapshot_seq", "ledger_line", *CONTENT).collect()
    history = load.history_by_snapshot(store).collect()
    applied = {(r.ledger_label, r.snapshot_seq): r.ledger_version for r in store.applied().collect()}
    assert applied["club", 7] is None and len(applied) == 13
    for label, seq in applied:
        wanted = sorted((tuple(p[2:]) for p in postings if tuple(p[:2]) == (label, seq)), key=repr)
        stood = [h for h in history if h.ledger_label == label and h.opened_seq <= seq and (h.closed_seq is None or h.closed_seq > seq)]
        assert sorted(((h.ledger_line, *h[6:]) for h in stood), key=repr) == wanted, (label, seq)
    counts = diff.consecutive_changes(snapshots.snapshot_postings(inputs), spark.createDataFrame(
        [], snapshots.snapshot_postings(inputs).drop("snapshot_seq").schema)).collect()
    stats = {(r.ledger_version, r.stats_label): r.stats_value for r in tables.stats.collect()}
    for r in counts:
        version = applied[r.ledger_label, r.snapshot_seq]
        if version is not None:
            names = ["unmodified", "shifted", "new", "deleted"]
            assert [stats[version, f"batch {n} entries"] for n in names] == [r.unmodified, r.moved, r.new, r.removed]
            assert stats[version, "ledger newly obsolete lines for source"] == r.moved + r.removed
            assert stats[version, "ledger live lines for source"] == r.unmodified + r.moved + r.new


def test_loading_one_by_one_gives_the_same_history(spark, books):
    root, inputs, store, folder = books
    steps = load.new_store(spark, root, str(folder / "steps"))
    for seq in range(1, 8):
        some = snapshots.Inputs(inputs.manifests.where(f"snapshot_seq <= {seq}"), inputs.register_rows, inputs.journal_xacts, inputs.sources)
        load.load_snapshots(spark, some, steps, F.lit(T0).cast("timestamp"))
    assert rows_of(load.history_table(steps)) == rows_of(load.history_table(store))
    assert rows_of(steps.monthly_summary()) == rows_of(store.monthly_summary())


def test_reloaded_source_starts_afresh_and_compaction_keeps_all(spark, books):
    root, inputs, store, folder = books
    moment = F.lit(T0).cast("timestamp")
    again = load.new_store(spark, root, str(folder / "again"))
    load.load_snapshots(spark, inputs, again, moment, hold_back=1)
    again = again.compact(str(folder / "base"), str(folder / "compacted"))
    load.load_snapshots(spark, inputs, again, moment)
    before, old = load.history_by_snapshot(again), again.tables()
    assert rows_of(before) == rows_of(load.history_by_snapshot(store))

    used = {r.ledger_version for r in old.versions.collect()}, {r.source_id for r in old.sources.collect()}
    before = rows_of(before)
    report = load.reload_source(spark, inputs, again, "hub", moment)
    tables = again.tables()
    assert report.applied == 6 and rows_of(load.history_by_snapshot(again)) == before
    hub = tables.sources.where("ledger_label = 'hub'").first().source_id
    versions = {r.ledger_version for r in tables.versions.where(f"source_id = {hub}").collect()}
    assert hub > max(used[1]) and min(versions) > max(used[0])
    kept = {r.ledger_version for r in tables.versions.collect()}
    assert all({r.ledger_version for r in t.collect()} == kept for t in (tables.metadata, tables.stats))
    latest = reports.latest_ledger(tables.content, tables.sources, tables.versions)
    assert rows_of(again.monthly_summary()) == rows_of(reports.monthly_summary(latest))
