"""The queries on the small tables with NULLs, repeated rows and repeated keys."""

import os

import pytest

from postbook.plans import jobs
from tests.oracle import duckdb_over

ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")

# Queries without reference SQL: they must run and keep their columns.
RUN_ONLY = {
    "approx_batch_profile": ["ledger_label", "snapshot_seq", "batch_lines", "approx_unique_accounts"],
    "approx_source_similarity": ["label_a", "label_b", "jaccard"],
    "match_transfers": None,
    "unmatched_transfers": None,
    "eliminate_transfers": None,
    "load_stats": ["source_id", "ledger_version", "stats_label", "stats_value"],
}


@pytest.fixture(scope="module")
def odd():
    return duckdb_over(ODD)


@pytest.mark.parametrize("name", sorted(RUN_ONLY))
def test_odd_runs(spark, name):
    df = getattr(jobs, name)(spark, ODD)
    df.count()
    if RUN_ONLY[name]:
        assert df.columns == RUN_ONLY[name]
