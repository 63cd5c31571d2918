"""The paired diff and the counts of changes against a brute-force pairing, both ranking paths."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from postbook.operators import diff

COLS = (
    "ledger_label string, snapshot_seq bigint, {extra}ledger_line bigint, ledger_entry bigint, ledger_date date, "
    "ledger_payee string, ledger_account string, ledger_commodity string, ledger_amount decimal(14,2), "
    "ledger_cleared boolean, ledger_virtual boolean, ledger_note string, ledger_cost decimal(14,2), ledger_code string"
)


def content(rng):
    # Few distinct values so that copies and NULLs are common.
    note = rng.choice(["", None, "n"])
    amt = Decimal(rng.choice(["1.00", "2.00"]))
    return (dt.date(2020, 1, 1), "p", rng.choice(["a", "b"]), "$", amt, True, False, note, amt, "")


def make(seed):
    rng = random.Random(seed)
    batch, live = [], []
    for label in ("x", "y"):
        for entry in range(1, rng.randint(5, 40)):
            batch.append((label, 2, rng.choice([1, 5, 9]), entry) + content(rng))
        for entry in range(1, rng.randint(5, 40)):
            live.append((label, 2, rng.choice([1, 2]), rng.choice([1, 5, 9]), entry) + content(rng))
    return batch, live


def brute_force(batch, live):
    """Pair i-th with i-th: round 1 by (label, line, CONTENT), round 2 by (label, CONTENT)."""
    out = []
    b_left, l_left = list(batch), list(live)
    for key_b, key_l, order_b, order_l, change in [
        (lambda r: (r[0], r[2]) + r[4:], lambda r: (r[0], r[3]) + r[5:], lambda r: r[3], lambda r: (r[2], r[4]), "unmodified"),
        (lambda r: (r[0],) + r[4:], lambda r: (r[0],) + r[5:], lambda r: (r[2], r[3]), lambda r: (r[3], r[2], r[4]), "moved"),
    ]:
        groups_b, groups_l = {}, {}
        for r in b_left:
            groups_b.setdefault(key_b(r), []).append(r)
        for r in l_left:
            groups_l.setdefault(key_l(r), []).append(r)
        b_next, l_next = [], []
        for k in set(groups_b) | set(groups_l):
            bs = sorted(groups_b.get(k, []), key=order_b)
            ls = sorted(groups_l.get(k, []), key=order_l)
            n = min(len(bs), len(ls))
            for b, l in zip(bs[:n], ls[:n]):
                out.append((b[0], change, b[2], b[3], l[2], l[3], l[4]))
            b_next += bs[n:]
            l_next += ls[n:]
        b_left, l_left = b_next, l_next
    out += [(b[0], "new", b[2], b[3], None, None, None) for b in b_left]
    out += [(r[0], "removed", None, None, r[2], r[3], r[4]) for r in l_left]
    return Counter(out)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("hot_rows", [1 << 20, 3])
def test_pairing_matches_brute_force(spark, seed, hot_rows):
    batch_rows, live_rows = make(seed)
    batch = spark.createDataFrame(batch_rows, COLS.format(extra=""))
    live = spark.createDataFrame(live_rows, COLS.format(extra="version_from bigint, "))
    got = Counter(
        (r.ledger_label, r.change, r.batch_line, r.batch_entry, r.live_version_from, r.live_line, r.live_entry)
        for r in diff.paired_changes(batch, live, hot_rows=hot_rows).collect()
    )
    want = brute_force(batch_rows, live_rows)
    assert got == want
    counts = {
        r.ledger_label: (r.unmodified, r.moved, r.new, r.removed) for r in diff.counted_changes(batch, live).collect()
    }
    expected = {
        label: tuple(
            sum(n for row, n in want.items() if row[:2] == (label, change))
            for change in ("unmodified", "moved", "new", "removed")
        )
        for label in ("x", "y")
    }
    assert counts == expected


def test_pairing_shuffles_each_side_once_a_round(spark):
    """The first round finds its rows in buckets, so only the second one shuffles."""
    batch_rows, live_rows = make(1)
    batch = spark.createDataFrame(batch_rows, COLS.format(extra=""))
    live = spark.createDataFrame(live_rows, COLS.format(extra="version_from bigint, "))
    plan = diff.paired_changes(batch, live)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert plan.count("+- Window") == 2
    assert "Join" not in plan


def test_only_labels_above_the_bound_are_searched_for_hot_groups(spark, monkeypatch):
    batch_rows, live_rows = make(1)
    batch = spark.createDataFrame(batch_rows, COLS.format(extra=""))
    live = spark.createDataFrame(live_rows, COLS.format(extra="version_from bigint, "))
    both, total = diff._both_sides(batch, live), len(batch_rows) + len(live_rows)
    largest = max(sum(r[0] == label for r in batch_rows + live_rows) for label in ("x", "y"))
    assert 3 < diff._largest_group(both, (total, 0), 3) <= largest
    monkeypatch.delattr(diff, "row_hash")  # no posting is hashed where no label is large enough
    assert diff._largest_group(both, (total, 0), largest) == largest < total
