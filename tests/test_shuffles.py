"""Steps over all postings shuffle none of them to look up labels, snapshots and versions."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from postbook.operators import reports, snapshots
from postbook.schemas import EXPORT_MANIFESTS, JOURNAL_XACTS, LEDGER_CONTENT, LEDGER_METADATA, LEDGER_SOURCES, LEDGER_VERSIONS, REGISTER_ROWS
from postbook.plans import load
from postbook.session import Scratch
from postbook.sources.register import read_register


@pytest.fixture
def measured_joins(spark):
    """Spark joins by broadcast only where it is told to."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _joins(df):
    return set(re.findall(r"(SortMergeJoin|BroadcastHashJoin|ShuffledHashJoin)", df._jdf.queryExecution().executedPlan().toString()))


def test_register_rows_find_their_snapshot_without_a_shuffle(spark, measured_joins):
    rows, manifests = spark.createDataFrame([], REGISTER_ROWS), spark.createDataFrame([], EXPORT_MANIFESTS)
    assert _joins(read_register(rows, manifests)) <= {"BroadcastHashJoin"}


def test_latest_ledger_shuffles_no_posting(spark, measured_joins, tmp_path):
    tables = []
    for name, schema in (("content", LEDGER_CONTENT), ("sources", LEDGER_SOURCES), ("versions", LEDGER_VERSIONS)):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}")
        tables.append(spark.read.schema(schema).parquet(f"{tmp_path}/{name}"))
    assert _joins(reports.latest_ledger(*tables)) == {"BroadcastHashJoin"}


def test_bucketed_rows_are_numbered_where_they_lie(spark):
    rows = spark.range(1000).select((F.col("id") % 7).alias("place"), (F.col("id") % 3).alias("kind"), "id")
    with Scratch(spark, "buckets") as scratch:
        saved = scratch.save_bucketed(rows, ["place"], 400_000)
        numbered = saved.withColumn("n", F.row_number().over(Window.partitionBy("place", "kind").orderBy("id")))
        assert "Exchange" not in numbered._jdf.queryExecution().executedPlan().toString()
        assert numbered.count() == 1000 and numbered.where("n = 1").count() == 21
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("postbook_")]


def test_buckets_hold_what_one_task_can_sort(spark):
    with Scratch(spark, "buckets") as scratch:
        saved = scratch.save_bucketed(spark.range(10_000), ["id"], 20_000_000)
        assert len({re.search(r"_(\d{5})\.", file)[1] for file in saved.inputFiles()}) == 20


def test_files_are_measured_without_sorting_their_rows(spark):
    rows = spark.createDataFrame([], "ledger_label string, snapshot_seq bigint, export_file string, file_row bigint")
    assert "Sort" not in snapshots._file_sizes(rows)._jdf.queryExecution().executedPlan().toString()


def test_known_status_is_not_worked_out_again(spark, tmp_path, monkeypatch):
    schemas = {"ledger_content": LEDGER_CONTENT, "ledger_sources": LEDGER_SOURCES, "ledger_versions": LEDGER_VERSIONS, "ledger_metadata": LEDGER_METADATA}
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    inputs = snapshots.Inputs(*(spark.createDataFrame([], s) for s in (EXPORT_MANIFESTS, REGISTER_ROWS, JOURNAL_XACTS, LEDGER_SOURCES)))
    inputs.status = snapshots.pending_snapshots(inputs)
    monkeypatch.delattr(snapshots, "pending_snapshots")
    store = load.new_store(spark, str(tmp_path), f"{tmp_path}/store")
    assert load.load_snapshots(spark, inputs, store, "2026-01-01").applied == 0
