"""Physical plans over postings: no Cartesian products, nested-loop joins or row-at-a-time Python."""

import pytest

from postbook.plans import jobs
from tests.conftest import data_dir

PLANNED = [
    "latest_ledger", "monthly_summary", "monthly_balances", "month_end_balances", "fiscal_year_balances",
    "balance_as_of_date", "activity_dates", "postings_as_of_time", "version_changes", "back_dated_changes",
    "balance_history_by_version", "history_counts", "check_constraints", "posting_provenance", "type_postings",
    "quarantine_bad_values", "flatten_transactions", "find_overlaps", "consolidate_sources",
    "source_overlap_similarity", "duplicate_transactions", "unbalanced_transactions",
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


@pytest.mark.parametrize("name", PLANNED)
def test_plan_has_no_pairwise_or_python_steps(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, (name, op)


def test_history_scan_reads_only_needed_columns(spark):
    df = jobs.monthly_summary(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan" in line and "ledger_content" in line][0]
    assert "ledger_payee" not in scan and "ledger_note" not in scan
    assert "isnull(version_to" in scan


@pytest.mark.parametrize("name", ["monthly_balances", "number_entries", "diff_snapshots", "consolidate_sources"])
def test_results_do_not_depend_on_partitioning(spark, name):
    root = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(map(tuple, getattr(jobs, name)(spark, root).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
