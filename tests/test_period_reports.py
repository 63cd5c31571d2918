"""Hand-worked fiscal period balances and stale sources, on rows made up for the test."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from postbook.operators.reports import trial_balance_by_fiscal_period
from postbook.operators.snapshots import stale_sources


def test_balances_at_each_quarter_of_a_year_that_ends_in_june(spark):
    rows = [
        ("club", "Cash", "$", dt.date(2020, 6, 30), Decimal("10")),  # last day of 2020
        ("club", "Cash", "$", dt.date(2020, 7, 15), Decimal("5")),
        ("club", "Cash", "$", dt.date(2020, 9, 30), Decimal("-7")),
        ("club", "Food", None, dt.date(2021, 2, 1), None),
        ("club", "Food", None, None, Decimal("99")),
    ]
    schema = "ledger_label string, ledger_account string, ledger_commodity string, ledger_date date, ledger_amount decimal(14,2)"
    found = trial_balance_by_fiscal_period(spark.createDataFrame(rows, schema), 6).collect()
    got = sorted((r.ledger_account, r.fiscal_year, r.fiscal_period, str(r.period_end), *map(int, r[6:])) for r in found)
    assert got == [
        ("Cash", 2020, 4, "2020-06-30", 0, 10, 0, 10),
        ("Cash", 2021, 1, "2020-09-30", 10, 5, -7, 8),
        ("Cash", 2021, 2, "2020-12-31", 8, 0, 0, 8),
        ("Cash", 2021, 3, "2021-03-31", 8, 0, 0, 8),
        ("Food", 2021, 3, "2021-03-31", 0, 0, 0, 0),
    ]
    calendar_years = trial_balance_by_fiscal_period(spark.createDataFrame(rows, schema), 12, 12).where("ledger_account = 'Cash'")
    assert [(r.fiscal_year, r.fiscal_period, int(r.closing_balance)) for r in calendar_years.orderBy("fiscal_year").collect()] == [
        (2020, 1, 8), (2021, 1, 8)]


def test_stale_sources(spark):
    now = dt.datetime(2025, 10, 1)
    ago = lambda **age: now - dt.timedelta(**age)
    manifests = [
        ("edge", 1, ago(days=90), now),  # exactly the age allowed
        ("old", 1, ago(days=1), now),  # an earlier snapshot does not count, however late it came
        ("old", 2, ago(days=90, seconds=1), now),
        ("old", 2, None, ago(days=500)),
        ("unstated", 1, None, ago(days=100)),
        ("unstated", 1, None, ago(days=10)),
    ]
    found = stale_sources(
        spark.createDataFrame(manifests, "ledger_label string, snapshot_seq int, exported_at timestamp, arrived_at timestamp"),
        spark.createDataFrame([("old",), ("silent",)], "ledger_label string"), F.lit(now), 90,
    )
    assert sorted((r.ledger_label, r.snapshot_seq, r.age_days, r.is_loaded) for r in found.collect()) == [
        ("old", 2, 90, True), ("silent", None, None, True), ("unstated", 1, 100, False)]
