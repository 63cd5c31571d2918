"""Laws of the load on the smallest test tables, and the stream load against the batch load."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from postbook.operators import diff, snapshots
from postbook.plans import jobs, load
from postbook.schemas import CONTENT
from postbook.sources import register
from postbook.sources.warehouse import Warehouse
from tests.conftest import data_dir
from tests.ledger_builder import T0, write_warehouse
from tests.test_reload_scenarios import BASE, CASE_C


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    root = data_dir("sf0.001")
    store = load.new_store(spark, root, str(tmp_path_factory.mktemp("store") / "s"))
    inputs = snapshots.Inputs.from_warehouse(Warehouse(spark, root))
    load.load_snapshots(spark, inputs, store, F.lit(T0).cast("timestamp"))
    return root, store, inputs


def test_live_rows_equal_last_snapshot(spark, loaded):
    root, store, inputs = loaded
    history = load.history_table(store)
    ok = snapshots.ok_snapshots(inputs)
    last = ok.groupBy("ledger_label").agg(F.max("snapshot_seq").alias("snapshot_seq"))
    batch = snapshots.snapshot_postings(inputs, ok.join(last, ["ledger_label", "snapshot_seq"]))
    live = (
        history.filter(F.col("version_to").isNull())
        .join(last.select("ledger_label"), "ledger_label", "left_semi")
        .select("ledger_label", "ledger_line", *CONTENT)
    )
    b = batch.select("ledger_label", "ledger_line", *CONTENT)
    assert live.exceptAll(b).count() == 0 and b.exceptAll(live).count() == 0


def test_old_rows_only_gain_a_version_to(spark, loaded):
    root, store, _ = loaded
    before = Warehouse(spark, root).ledger_content
    after = store.tables().content
    key = ["source_id", "version_from", "ledger_line", "ledger_entry"]
    joined = before.alias("b").join(after.alias("a"), key)
    assert joined.count() == before.count()
    changed = joined.filter(~F.col("b.version_to").eqNullSafe(F.col("a.version_to")))
    assert changed.filter(F.col("b.version_to").isNotNull()).count() == 0


def test_statistics_agree_with_consecutive_diffs(spark, loaded):
    root, store, _ = loaded
    t = store.tables()
    new_versions = t.versions.join(Warehouse(spark, root).ledger_versions, "ledger_version", "left_anti")
    stats = t.stats.join(new_versions.select("ledger_version"), "ledger_version")
    applied = store.applied().filter(F.col("ledger_version").isNotNull())
    names = {"batch unmodified entries": "unmodified", "batch shifted entries": "moved",
             "batch new entries": "new", "batch deleted entries": "removed"}
    got = {}
    for r in stats.join(applied, "ledger_version").collect():
        if r.stats_label in names:
            got.setdefault((r.ledger_label, r.snapshot_seq), {})[names[r.stats_label]] = r.stats_value
    consecutive = {(r.ledger_label, r.snapshot_seq): r.asDict() for r in jobs.diff_consecutive_snapshots(spark, root).collect()}
    assert got
    for key, counts in got.items():
        assert all(consecutive[key][k] == v for k, v in counts.items()), key


def test_load_from_plain_files_equals_load_from_table(spark, tmp_path):
    root = write_warehouse(spark, str(tmp_path / "wh"), [("club", 1, BASE), ("club", 2, CASE_C), ("other", 1, BASE)])
    w = Warehouse(spark, root)
    for line in register.register_csv_lines(w.register_rows).orderBy("export_file", "file_row").collect():
        file = tmp_path / "inbox" / line.export_file
        file.parent.mkdir(parents=True, exist_ok=True)
        with open(file, "a", encoding="utf-8", newline="") as out:
            out.write(line.csv_line + "\n")
    rows, t0 = register.read_register_exports(spark, str(tmp_path / "inbox")), F.lit(T0).cast("timestamp")
    plain = snapshots.Inputs(register.announce_exports(rows, t0), rows, w.journal_xacts, w.ledger_sources)
    histories = []
    for name, inputs in (("table", snapshots.Inputs.from_warehouse(w)), ("files", plain)):
        store = load.new_store(spark, root, str(tmp_path / name))
        load.load_snapshots(spark, inputs, store, t0)
        histories.append(sorted(map(tuple, load.history_table(store).collect()), key=repr))
    assert histories[0] and histories[0] == histories[1]


def test_paired_diff_is_multiset_exact(spark):
    # Made-up postings: two identical rows in the batch against one live row at the same line.
    cols = ", ".join(["ledger_label string", "snapshot_seq bigint", "ledger_line bigint", "ledger_entry bigint",
                      "ledger_date date", "ledger_payee string", "ledger_account string", "ledger_commodity string",
                      "ledger_amount decimal(14,2)", "ledger_cleared boolean", "ledger_virtual boolean",
                      "ledger_note string", "ledger_cost decimal(14,2)", "ledger_code string"])
    d = dt.date(2020, 1, 1)
    one = Decimal("1.00")
    batch = spark.createDataFrame([("x", 2, 1, 1, d, "p", "a", "$", one, True, False, None, one, ""),
                                   ("x", 2, 1, 2, d, "p", "a", "$", one, True, False, None, one, "")], cols)
    live = spark.createDataFrame([("x", 2, 7, 1, 5, d, "p", "a", "$", one, True, False, None, one, "")],
                                 cols.replace("ledger_line bigint", "version_from bigint, ledger_line bigint"))
    got = sorted((r.change, r.batch_entry, r.live_entry) for r in diff.paired_changes(batch, live).collect())
    assert got == [("new", 2, None), ("unmodified", 1, 5)]
