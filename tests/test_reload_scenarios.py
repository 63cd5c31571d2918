"""Reloading a small ledger with edits: counts and live rows, paired and with the original set semantics."""

import pathlib

import pytest
from pyspark.sql import functions as F

from postbook.operators import snapshots
from postbook.plans import load
from postbook.session import checkpoint_root
from postbook.sources.warehouse import Warehouse
from tests.ledger_builder import T0, write_warehouse


def row(line, date, payee, account, amount, cleared, note, cost, code):
    return (str(line), date, payee, account, "$", amount, cleared, "false", note, cost, code)


BASE = [
    row(1, "2016/01/05", "Opening", "Assets:Bank", "1000", "true", "", "$1000.00", ""),
    row(1, "2016/01/05", "Opening", "Equity:Opening", "-1000", "true", "", "$-1000.00", ""),
    row(5, "2016/01/20", "Hosting Co", "Expenses:Hosting", "40.25", "false", "Jan, web", "$40.25", "101"),
    row(5, "2016/01/20", "Hosting Co", "Assets:Bank", "-40.25", "false", "Jan, web", "$-40.25", "101"),
    row(9, "2016/03/01", "Donor", "Assets:Bank", "250.5", "true", "", "$250.50", ""),
    row(9, "2016/03/01", "Donor", "Income:Gifts", "-250.5", "true", "", "$-250.50", ""),
]


def extra(line):
    return [
        row(line, "2016/02/10", "Printer", "Expenses:Print", "15", "false", "", "$15.00", ""),
        row(line, "2016/02/10", "Printer", "Assets:Bank", "-15", "false", "", "$-15.00", ""),
    ]


def at(rows, line):
    return [(str(line),) + r[1:] for r in rows]


DONOR = BASE[4:]
CASE_C = BASE[:4] + extra(9) + at(DONOR, 13)
SNAPSHOTS = {
    "A": [BASE],
    "B": [BASE + extra(13)],
    "C": [CASE_C],
    "D": [BASE[:2] + [BASE[2][:3] + ("Expenses:Web",) + BASE[2][4:]] + BASE[3:]],
    "E": [BASE[:4]],
    "F": [BASE + at(DONOR, 13)],
    "H": [CASE_C, CASE_C],
}
# Case: (unmodified, moved, new, removed) and live rows after, paired then literal.
EXPECTED = {
    "A": ((6, 0, 0, 0), 6, (6, 0, 0, 0), 6),
    "B": ((6, 0, 2, 0), 8, (6, 0, 2, 0), 8),
    "C": ((4, 2, 2, 0), 8, (4, 2, 2, 0), 6),
    "D": ((5, 0, 1, 1), 6, (5, 0, 1, 1), 5),
    "E": ((4, 0, 0, 2), 4, (4, 0, 0, 2), 4),
    "F": ((6, 0, 2, 0), 8, (6, 2, 0, 0), 4),
    "H": ((8, 0, 0, 0), 8, (6, 0, 2, 0), 8),
}
STAT_NAMES = ["batch unmodified entries", "batch shifted entries", "batch new entries", "batch deleted entries"]


def run_case(spark, tmp_path, case, literal):
    snaps = [("club", 1, BASE)] + [("club", i + 2, rows) for i, rows in enumerate(SNAPSHOTS[case])]
    root = write_warehouse(spark, str(tmp_path / f"wh-{case}-{literal}"), snaps)
    store = load.new_store(spark, root, str(tmp_path / f"store-{case}-{literal}"))
    inputs = snapshots.Inputs.from_warehouse(Warehouse(spark, root))
    load.load_snapshots(spark, inputs, store, F.lit(T0).cast("timestamp"), literal=literal)
    tables = store.tables()
    live = tables.content.filter(F.col("version_to").isNull()).count()
    versions = tables.versions.count()
    last = tables.versions.agg(F.max("ledger_version")).first()[0]
    stats = {r["stats_label"]: r["stats_value"] for r in tables.stats.filter(F.col("ledger_version") == last).collect()}
    return tuple(stats[n] for n in STAT_NAMES), live, versions


@pytest.mark.parametrize("case", sorted(EXPECTED))
@pytest.mark.parametrize("literal", [False, True])
def test_reload(spark, tmp_path, case, literal):
    counts, live, versions = run_case(spark, tmp_path, case, literal)
    want = EXPECTED[case]
    want_counts, want_live = (want[2], want[3]) if literal else (want[0], want[1])
    assert live == want_live
    loads = 1 + len(SNAPSHOTS[case])
    if want_counts[1:] == (0, 0, 0):
        # Nothing changed: the last snapshot made no version.
        assert versions == loads - 1
    else:
        assert versions == loads
        assert counts == want_counts


def test_first_load_statistics(spark, tmp_path):
    root = write_warehouse(spark, str(tmp_path / "wh"), [("club", 1, BASE)])
    store = load.new_store(spark, root, str(tmp_path / "store"))
    load.load_snapshots(spark, snapshots.Inputs.from_warehouse(Warehouse(spark, root)), store, F.lit(T0).cast("timestamp"))
    t = store.tables()
    stats = {r["stats_label"]: r["stats_value"] for r in t.stats.collect()}
    assert stats["batch lines"] == 6 and stats["batch unique accounts"] == 4
    assert stats["batch sum of debits"] == 1291 and stats["batch sum of credits"] == -1291
    assert stats["ledger live lines for source"] == 6 and stats["ledger newly obsolete lines for source"] == 0
    assert t.metadata.count() == 5 and t.stats.count() == 12
    assert {r["metadata_label"] for r in t.metadata.collect()} == {"hostname", "user", "load date", "filename", "label"}


def test_reloading_changes_nothing_and_stop_is_invisible(spark, tmp_path):
    snaps = [("club", 1, BASE), ("club", 2, CASE_C), ("club", 3, BASE[:4])]
    root = write_warehouse(spark, str(tmp_path / "wh"), snaps)
    inputs = snapshots.Inputs.from_warehouse(Warehouse(spark, root))
    t0 = F.lit(T0).cast("timestamp")

    whole = load.new_store(spark, root, str(tmp_path / "whole"))
    load.load_snapshots(spark, inputs, whole, t0)
    before = sorted(map(tuple, load.history_table(whole).collect()), key=repr)
    report = load.load_snapshots(spark, inputs, whole, t0)
    assert report.applied == 0 and sorted(map(tuple, load.history_table(whole).collect()), key=repr) == before

    stopped = load.new_store(spark, root, str(tmp_path / "stopped"))
    load.load_snapshots(spark, inputs, stopped, t0, stop_at=(2, "applied"))
    assert stopped.tables().versions.count() == 1
    load.load_snapshots(spark, inputs, stopped, t0)
    assert sorted(map(tuple, load.history_table(stopped).collect()), key=repr) == before


def test_compaction_keeps_history_and_applied_state(spark, tmp_path):
    snaps = [("club", 1, BASE), ("club", 2, CASE_C)]
    root = write_warehouse(spark, str(tmp_path / "wh"), snaps)
    inputs = snapshots.Inputs.from_warehouse(Warehouse(spark, root))
    t0 = F.lit(T0).cast("timestamp")
    store = load.new_store(spark, root, str(tmp_path / "store"))
    load.load_snapshots(spark, inputs, store, t0)
    before = sorted(map(tuple, load.history_table(store).collect()), key=repr)
    compacted = store.compact(str(tmp_path / "base2"), str(tmp_path / "store2"))
    assert sorted(map(tuple, load.history_table(compacted).collect()), key=repr) == before
    report = load.load_snapshots(spark, inputs, compacted, t0)
    assert report.applied == 0


def test_history_as_of_each_version_is_that_snapshot(spark, tmp_path):
    from postbook.operators import timetravel
    from postbook.schemas import CONTENT

    snaps = [("club", 1, BASE), ("club", 2, CASE_C), ("club", 3, BASE[:4] + at(DONOR, 13)), ("club", 4, BASE)]
    root = write_warehouse(spark, str(tmp_path / "wh"), snaps)
    inputs = snapshots.Inputs.from_warehouse(Warehouse(spark, root))
    store = load.new_store(spark, root, str(tmp_path / "store"))
    load.load_snapshots(spark, inputs, store, F.lit(T0).cast("timestamp"))
    t = store.tables()
    applied = {r.snapshot_seq: r.ledger_version for r in store.applied().collect()}
    assert sorted(applied) == [1, 2, 3, 4] and all(v is not None for v in applied.values())
    for seq, version in applied.items():
        as_of = timetravel.postings_as_of_version(t.content, t.sources, version).select("ledger_line", *CONTENT)
        batch = snapshots.snapshot_postings(inputs).filter(F.col("snapshot_seq") == seq).select("ledger_line", *CONTENT)
        assert as_of.exceptAll(batch).count() == 0 and batch.exceptAll(as_of).count() == 0, seq


def test_rounds_leave_no_intermediate_postings(spark, tmp_path):
    folder = pathlib.Path(checkpoint_root(spark).removeprefix("file://"), "postbook")
    before = set(folder.glob("*"))
    run_case(spark, tmp_path, "H", literal=True)
    assert {path.name.rsplit("-", 1)[0] for path in set(folder.glob("*")) - before} <= {"file-sizes"}
