"""Overlaps, consolidation, similarity and duplicate transactions on hand-made labels."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from postbook.operators import consolidation
from tests.test_transfers import LATEST_SCHEMA


def row(label, line, entry, account, amount, note="", version=1, payee="p"):
    return (label, dt.datetime(2021, 1, 1), 9, line, entry, dt.date(2020, 1, 15), payee, account, "$",
            Decimal(amount), True, False, note, Decimal(amount), "", version)


def labels_with_overlap():
    rows = []
    # a and b share postings 0..59; b repeats posting 0 twice; c holds a few of a's; d shares nothing.
    for i in range(100):
        rows.append(row("a", i, i, f"acct{i}", f"{i}.00"))
    for i in range(60):
        rows.append(row("b", 200 + i, i, f"acct{i}", f"{i}.00"))
    rows.append(row("b", 300, 61, "acct0", "0.00"))
    rows.append(row("b", 301, 62, "acct0", "0.00"))
    for i in range(5):
        rows.append(row("c", i, i, f"acct{i}", f"{i}.00"))
    for i in range(40):
        rows.append(row("d", i, i, f"other{i}", f"{i}.00", note=None))
    return rows


def content_key(r):
    return (r[5], r[6], r[7], r[8], r[9], r[10], r[11], r[12], r[13], r[14])


def exact_jaccard(rows):
    per = {}
    for r in rows:
        per.setdefault(r[0], Counter())[content_key(r)] += 1
    out = {}
    names = sorted(per)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            shared = sum((per[a] & per[b]).values())
            if shared:
                na, nb = sum(per[a].values()), sum(per[b].values())
                out[(a, b)] = (shared, na, nb, shared / (na + nb - shared))
    return out


def test_exact_similarity(spark):
    rows = labels_with_overlap()
    df = spark.createDataFrame(rows, LATEST_SCHEMA)
    got = {(r.label_a, r.label_b): (r.shared, r.rows_a, r.rows_b, round(r.jaccard, 12))
           for r in consolidation.source_overlap_similarity(df).collect()}
    want = {k: (s, a, b, round(j, 12)) for k, (s, a, b, j) in exact_jaccard(rows).items()}
    assert got == want


def test_approximate_similarity_bounds(spark):
    rows = labels_with_overlap()
    df = spark.createDataFrame(rows, LATEST_SCHEMA)
    exact = {k: v[3] for k, v in exact_jaccard(rows).items()}
    got = {(r.label_a, r.label_b): r.jaccard for r in consolidation.approx_source_similarity(df).collect()}
    for pair, j in exact.items():
        if j >= 0.2:
            assert pair in got and abs(got[pair] - j) <= 0.25 * j
    for pair, est in got.items():
        j = exact.get(pair, 0.0)
        assert j >= 0.05
        if j < 0.2:
            assert abs(est - j) <= 0.05


def test_overlaps_and_consolidation(spark):
    rows = labels_with_overlap()
    df = spark.createDataFrame(rows, LATEST_SCHEMA)
    overlaps = consolidation.find_overlaps(df).collect()
    assert len(overlaps) == 60
    first = [o for o in overlaps if o.ledger_account == "acct0"][0]
    assert first.labels == ["a", "b", "c"] and first.n_labels == 3 and first.n_rows == 5
    sources = spark.createDataFrame(
        [(1, "b", dt.datetime(2019, 1, 1)), (2, "a", dt.datetime(2019, 6, 1)), (3, "c", dt.datetime(2018, 1, 1)),
         (4, "d", dt.datetime(2020, 1, 1))],
        "source_id bigint, ledger_label string, first_loaded timestamp",
    )
    kept = consolidation.consolidate_sources(df, sources).collect()
    per_content = Counter(tuple(r)[3:13] for r in kept)
    # every CONTENT appears as often as in the label holding it most often
    most = Counter()
    per_label = {}
    for r in rows:
        per_label.setdefault(r[0], Counter())[content_key(r)] += 1
    for counts in per_label.values():
        for k, n in counts.items():
            most[k] = max(most[k], n)
    assert per_content == most
    by_label = Counter(r.ledger_label for r in kept)
    # c has the highest priority, so its five postings are kept; b comes next
    assert by_label["c"] == 5 and by_label["b"] == 57 and by_label["a"] == 40 and by_label["d"] == 40


def test_duplicate_transactions(spark):
    rows = [
        row("x", 1, 1, "Assets:Bank", "10.00"), row("x", 1, 2, "Income", "-10.00"),
        row("x", 5, 3, "Income", "-10.00"), row("x", 5, 4, "Assets:Bank", "10.00"),  # same postings, other order
        row("x", 9, 5, "Assets:Bank", "10.00"), row("x", 9, 6, "Income", "-10.00"), row("x", 9, 7, "Income", "0.00"),
        row("x", 12, 8, "Assets:Bank", "10.00", note=None), row("x", 12, 9, "Income", "-10.00"),
        row("x", 14, 10, "Assets:Bank", "10.00", note=None), row("x", 14, 11, "Income", "-10.00"),
        row("y", 3, 1, "Assets:Bank", "10.00"), row("y", 3, 2, "Income", "-10.00"),
    ]
    df = spark.createDataFrame(rows, LATEST_SCHEMA)
    got = sorted(tuple(r) for r in consolidation.duplicate_transactions(df).collect())
    assert got == [("x", 5, 1, 2, Decimal("10.00")), ("x", 14, 12, 2, Decimal("10.00"))]
    assert df.filter(F.col("ledger_note").isNull()).count() == 2
