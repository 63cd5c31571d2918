"""Lifelines of postings, copied transactions and the organisation's statement, on made-up ledgers."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

from postbook.operators.copies import find_copied_transactions
from postbook.operators.lifelines import posting_lifelines
from postbook.operators.reports import account_register
from postbook.operators.statement import consolidated_statement
from postbook.schemas import LEDGER_CONTENT, LEDGER_SOURCES, LEDGER_VERSIONS
from tests.test_transfers import LATEST_SCHEMA

DAY = dt.date(2020, 1, 1)


def history_row(version_from, version_to, line, entry, payee="p", source=1, note=None):
    return (source, version_from, version_to, line, entry, DAY, payee, "a", "$", Decimal(1), True, False, note, None, "")


def test_lifelines_follow_long_chains_and_pair_copies_in_order(spark):
    rows = [history_row(v, v + 1 if v < 101 else None, 500 - v, 1) for v in range(1, 102)]  # 100 moves
    pick = random.Random(4)
    for version in range(1, 40):  # copies that move together, in few lines
        for entry in range(pick.randrange(4)):
            rows.append(history_row(version, pick.choice([None, version + 1, version + 2]), pick.randrange(3), entry, "copies", 2))
    rows += [history_row(5, 5, 1, 1, "never lived"), history_row(1, None, 1, 1, "unknown source", source=9)]
    sources = spark.createDataFrame([(1, "one", dt.datetime(2020, 1, 1)), (2, "two", dt.datetime(2020, 1, 1))], LEDGER_SOURCES)
    versions = spark.createDataFrame([(1, dt.datetime(2021, 1, 1), 1)], LEDGER_VERSIONS)
    content = spark.createDataFrame(rows, LEDGER_CONTENT).repartition(3)
    found = posting_lifelines(content, sources, versions).collect()

    used = [r for r in rows if r[0] != 9 and (r[2] is None or r[2] > r[1])]
    follow = {}
    for at in {(r[0], r[6], r[2]) for r in used if r[2]}:
        closed = sorted((r for r in used if (r[0], r[6], r[2]) == at), key=lambda r: (r[3], r[1], r[4]))
        opened = sorted((r for r in used if (r[0], r[6], r[1]) == at), key=lambda r: (r[3], r[4]))
        follow |= dict(zip(closed, opened))
    expected = set()
    for first in set(used) - set(follow.values()):
        last, moves = first, 0
        while last in follow:
            last, moves = follow[last], moves + 1
        expected.add((first[0], first[1], first[3], first[4], last[3], last[2], moves))
    got = [(r.source_id, r.first_version, r.first_line, r.first_entry, r.last_line, r.ended_version, r.moves) for r in found]
    assert len(got) == len(set(got)) and set(got) == expected and (1, 1, 499, 1, 399, None, 100) in expected
    assert sum(r.moves + 1 for r in found) == len(used)
    assert sum(r.ended_version is None for r in found) == sum(r[2] is None for r in used)
    assert {r.first_seen for r in found if r.first_version == 1} == {dt.datetime(2021, 1, 1)}


def posting(label, line, entry, date, account, amount, commodity="$", note="", version=1):
    return (label, dt.datetime(2021, 1, 1), 9, line, entry, date, "p", account, commodity,
            None if amount is None else Decimal(amount), True, False, note, None, "", version)


def test_copied_transactions_equal_comparing_all_pairs(spark):
    pick = random.Random(6)
    rows = []
    for line in range(400):
        label, size = pick.choice("abc"), pick.choice(["1.00", "2.00"])
        date = pick.choice([None, *[DAY + dt.timedelta(pick.randrange(300)) for _ in range(9)]])
        rows.append(posting(label, line, 1, date, pick.choice(["Bank", " bank "]), size, note=str(line)))
        if pick.random() < 0.5:
            rows.append(posting(label, line, 2, date and date + dt.timedelta(pick.randrange(3)), None, None, pick.choice(["$", None])))
    found = {tuple(r) for r in find_copied_transactions(spark.createDataFrame(rows, LATEST_SCHEMA)).collect()}
    parts, dates = defaultdict(Counter), {}
    for r in rows:
        key = r[0], r[3]
        parts[key][(r[7] and r[7].strip(" ").lower(), r[8], r[9])] += 1
        dates[key] = min(filter(None, [dates.get(key), r[5]]), default=None)
    expected = set()
    for (label, line), shape in parts.items():
        date = dates[label, line]
        near = [(abs((dates[other] - date).days), dates[other], *other) for other in parts
                if other[0] != label and date and dates[other] and parts[other] == shape and abs((dates[other] - date).days) <= 7]
        if near:
            apart, day, other_label, other_line = min(near)
            expected.add((label, line, date, other_label, other_line, day, apart))
    assert found == expected and len(found) > 50
    named = {(r[3], r[4]) for r in found}
    assert named <= {(r[0], r[1]) for r in found}


def test_statement_of_a_parent_and_a_child(spark):
    first, later = dt.date(2019, 6, 30), dt.date(2021, 7, 1)  # fiscal years 2019 and 2022
    rows = [posting("hub", 1, 1, first, "Assets:Bank:Main", "10.00"), posting("hub", 1, 2, first, "Assets:Bank:Main", "10.00"),
            posting("copy", 1, 1, first, "Assets:Bank:Main", "10.00"),  # held once elsewhere: no more than hub's two
            posting("hub", 2, 1, first, "Assets", "1.00"), posting("hub", 3, 1, later, "Income", "-5.00"),
            posting("hub", 4, 1, first, "Assets:Due", "-7.00"), posting("kid", 4, 1, first, "Liabilities:Due", "7.00"),
            posting("hub", 5, 1, None, "Assets", "99.00"), posting("hub", 6, 1, later, None, None)]
    links = spark.createDataFrame([("hub", "Assets:Due", "kid", "Liabilities:Due")],
                                  "parent_label string, parent_account string, child_label string, child_account string")
    found = consolidated_statement(spark.createDataFrame(rows, LATEST_SCHEMA), links, 6).collect()
    got = {(r.ledger_account, r.fiscal_year): (int(r.movement), int(r.closing_balance)) for r in found}
    quiet = [2020, 2021, 2022]
    expected = {("Income", 2022): (-5, -5), (None, 2022): (0, 0)}
    for account, total in (("Assets", 21), ("Assets:Bank", 20), ("Assets:Bank:Main", 20)):
        expected |= {(account, 2019): (total, total)} | {(account, year): (0, total) for year in quiet}
    assert got == expected and len(found) == len(expected)


def test_account_register_carries_balances_over_days(spark):
    later = DAY + dt.timedelta(1)
    rows = [posting("hub", 2, 1, DAY, "Bank", "5.00"), posting("hub", 1, 1, DAY, "Bank", "-2.00"), posting("hub", 9, 1, DAY, "Bank", None),
            posting("hub", 1, 2, later, "Bank", "10.00"), posting("hub", 0, 1, None, "Bank", "1.00"), posting("hub", 3, 1, DAY, None, "7.00")]
    rows[0] = (*rows[0][:10], False, *rows[0][11:])  # not cleared
    latest = spark.createDataFrame(rows, LATEST_SCHEMA).selectExpr("*", "1L AS source_id")
    found = account_register(latest).orderBy("ledger_account", "posting_no").collect()
    assert [(r.ledger_account, r.posting_no, r.ledger_line, int(r.balance), int(r.cleared_balance)) for r in found] == [
        (None, 1, 3, 7, 7), ("Bank", 1, 1, -2, -2), ("Bank", 2, 2, 3, -2), ("Bank", 3, 9, 3, -2), ("Bank", 4, 1, 13, 8), ("Bank", 5, 0, 14, 9)]
