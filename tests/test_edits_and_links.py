"""Edited postings and mirrored accounts on made-up ledgers, against comparing all pairs."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from postbook.operators.edits import FIELDS, edited_postings
from postbook.schemas import CONTENT, LEDGER_CONTENT, LEDGER_SOURCES, LEDGER_VERSIONS
from postbook.session import Scratch
from tests.test_tracing import DAY

FIRST_CONTENT = len(LEDGER_CONTENT.fieldNames()) - len(CONTENT)


def row(version_from, version_to, line, entry, payee="p", account="a", amount="1.00", cost=None, cleared=True, note=None, source=1):
    amount, cost = (None if v is None else Decimal(v) for v in (amount, cost))
    return (source, version_from, version_to, line, entry, DAY, payee, account, "$", amount, cleared, False, note, cost, "")


def edits_by_comparing_all(rows):
    """Kept pairs as (version, field, old row, new row)."""
    at = CONTENT.index
    used = [r for r in rows if r[0] == 1 and (r[2] is None or r[2] > r[1])]
    found = set()
    for version in {r[2] for r in used if r[2]}:
        olds = sorted((r for r in used if r[2] == version), key=lambda r: (r[3], r[1], r[4]))
        news = sorted((r for r in used if r[1] == version), key=lambda r: (r[3], r[4]))
        same = Counter(r[FIRST_CONTENT:] for r in olds) & Counter(r[FIRST_CONTENT:] for r in news)
        for side in (olds, news):  # the first copies of each posting only moved
            left = Counter(same)
            for r in list(side):
                if left[r[FIRST_CONTENT:]]:
                    left[r[FIRST_CONTENT:]] -= 1
                    side.remove(r)
        options = []
        for old in olds:
            for new in news:
                a, b = old[FIRST_CONTENT:], new[FIRST_CONTENT:]
                changed = [f for f, columns in FIELDS.items() if any(a[at(c)] != b[at(c)] for c in columns)]
                if len(changed) == 1:
                    options.append((abs(old[3] - new[3]), old[3], old[1], old[4], new[3], new[4], changed[0], old, new))
        taken = set()
        for *_, field, old, new in sorted(options, key=lambda o: o[:6]):
            if (0, old) not in taken and (1, new) not in taken:
                taken |= {(0, old), (1, new)}
                found.add((version, field, old[1], old[3], old[4], new[3], new[4]))
    return found


@pytest.mark.parametrize("block_lines", [7, 4096])
def test_edits_equal_comparing_all_pairs(spark, block_lines):
    pick = random.Random(block_lines)
    rows = []
    for n in range(500):
        version = pick.randrange(1, 5)
        rows.append(row(version, pick.choice([None, version, version + 1, version + 2]), pick.randrange(60), n, pick.choice("pq"), pick.choice("ab"),
                        pick.choice(["1.00", "2.00", None]), pick.choice([None, "3.00"]), pick.random() < 0.8, pick.choice([None, ""])))
    rows += [row(7, 8, 10 * n, n, "before") for n in range(12)] + [row(8, None, 10 * n + 5, n, "after") for n in range(12)]  # equal distances
    rows += [row(1, 2, 1, 900, "lost", source=9), row(2, None, 1, 901, "found", source=9)]  # a source that is not listed
    versions = [(1, dt.datetime(2021, 1, v), v) for v in range(1, 9)]
    sources = spark.createDataFrame([(1, "one", dt.datetime(2020, 1, 1))], LEDGER_SOURCES)
    result = edited_postings(spark.createDataFrame(rows, LEDGER_CONTENT).repartition(3), sources,
                             spark.createDataFrame(versions, LEDGER_VERSIONS), block_lines=block_lines).collect()
    found = {(r.ledger_version, r.field, r.old_version_from, r.old_line, r.old_entry, r.new_line, r.new_entry) for r in result}
    assert len(found) == len(result) and found == edits_by_comparing_all(rows)
    assert {r.field for r in result} >= {"payee", "account", "amount", "cleared", "note"}
    assert {(r.old_value, r.new_value) for r in result if r.ledger_version == 8} == {("before", "after")}
    assert all({r.old_value, r.new_value} == {"true", "false"} for r in result if r.field == "cleared")
    assert {r.created_on for r in result if r.ledger_version == 8} == {dt.datetime(2021, 1, 8)}


@pytest.fixture
def saved_plans(monkeypatch):
    """Physical plans of the intermediate tables that a job saves."""
    plans, save = [], Scratch.save

    def recording(self, df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return save(self, df, *args)

    monkeypatch.setattr(Scratch, "save", recording)
    return plans


def test_edits_never_send_all_postings_to_every_task(spark, saved_plans):
    rows = [row(1, 2, 1, 1, "before"), row(2, None, 1, 2, "after")]
    sources = spark.createDataFrame([(1, "one", dt.datetime(2020, 1, 1))], LEDGER_SOURCES)
    versions = spark.createDataFrame([(1, dt.datetime(2021, 1, v), v) for v in (1, 2)], LEDGER_VERSIONS)
    assert edited_postings(spark.createDataFrame(rows, LEDGER_CONTENT), sources, versions).count() == 1
    by_id = [line for plan in saved_plans for line in plan.splitlines() if "Join [id#" in line]
    assert by_id and all("SortMergeJoin" in line for line in by_id)


def test_no_edits_in_an_empty_history(spark):
    tables = [spark.createDataFrame([], schema) for schema in (LEDGER_CONTENT, LEDGER_SOURCES, LEDGER_VERSIONS)]
    assert edited_postings(*tables).collect() == []
