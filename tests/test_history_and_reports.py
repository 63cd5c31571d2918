"""Hand-worked history counts with odd version ranges, and reports that later refreshes replace."""

import datetime as dt

from postbook.operators.timetravel import balance_history_by_version, history_counts
from postbook.plans import jobs
from tests.ledger_builder import write_warehouse

DAY = dt.date(2016, 1, 5)
TIME = dt.datetime(2016, 1, 6)


def posting(version_from, version_to, line, amount):
    from decimal import Decimal

    return (1, version_from, version_to, line, line, DAY, "p", "Cash", "$", Decimal(amount), True, False, "", Decimal(amount), "")


def warehouse(spark, root, content):
    return write_warehouse(spark, root, [], content=content, sources=[(1, "club", TIME)],
                           versions=[(1, TIME, 2), (1, TIME, 5), (1, TIME, 7)])


def test_rows_closed_before_they_opened_are_never_live(spark, tmp_path):
    rows = [posting(2, None, 1, "10.00"), posting(2, 5, 2, "3.00"), posting(5, 2, 3, "100.00"), posting(5, 5, 4, "50.00")]
    root = warehouse(spark, str(tmp_path / "w"), rows)
    store = jobs.Warehouse(spark, root).store()
    counts = {r.ledger_version: (r.live_lines, r.newly_obsolete) for r in history_counts(store.content, store.versions).collect()}
    assert counts == {2: (2, 1), 5: (1, 2), 7: (1, 0)}
    balances = balance_history_by_version(store.content, store.sources, store.versions).collect()
    assert {r.ledger_version: (str(r.balance), r.postings) for r in balances} == {2: ("13.00", 2), 5: ("10.00", 1), 7: ("10.00", 1)}
