"""Transfer matching against a brute-force matcher over all pairs, on postings made up for the test."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from postbook.operators import transfers

LATEST_SCHEMA = (
    "ledger_label string, created_on timestamp, ledger_version bigint, ledger_line bigint, ledger_entry bigint, "
    "ledger_date date, ledger_payee string, ledger_account string, ledger_commodity string, "
    "ledger_amount decimal(14,2), ledger_cleared boolean, ledger_virtual boolean, ledger_note string, "
    "ledger_cost decimal(14,2), ledger_code string, version_from bigint"
)
LINK_SCHEMA = "parent_label string, parent_account string, child_label string, child_account string"
D = dt.date(2020, 1, 10)


def posting(label, account, line, entry, days, amount, commodity="$", version=1):
    date = None if days is None else D + dt.timedelta(days=days)
    return (label, version, line, entry, date, account, commodity, None if amount is None else Decimal(amount))


ONE_LINK = [("hq", "Due From:a", "a", "Due To")]
ONE_LINK_ROWS = [
    posting("hq", "Due From:a", 1, 1, 0, "100.00"),
    posting("hq", "Due From:a", 2, 2, 0, "100.00"),  # same amount, same day
    posting("hq", "Due From:a", 3, 3, 5, "50.00"),
    posting("hq", "Due From:a", 4, 4, 0, "70.00", commodity="EUR"),
    posting("hq", "Due From:a", 4, 4, 1, "20.00", version=2),  # same line and entry, later version
    posting("hq", "Due From:a", 6, 6, None, "20.00"),
    posting("hq", "Due From:a", 7, 7, 0, None),
    posting("hq", "Due From:a", 8, 8, 0, "100.00", commodity=None),
    posting("hq", "Cash", 5, 5, 0, "100.00"),  # not a linked account
    posting("a", "Due To", 10, 1, 1, "-100.00"),
    posting("a", "Due To", 11, 2, 3, "-100.00"),
    posting("a", "Due To", 12, 3, 9, "-50.00"),  # 4 days after the parent: too late
    posting("a", "Due To", 13, 4, 0, "-70.00"),  # commodity differs
    posting("a", "Due To", 14, 5, -1, "-20.00"),
]
# Two children on one parent account, two parents on one child account, a chain, and an account linked to itself.
MANY_LINKS = [("hq", "Due", "a", "Due"), ("hq", "Due", "b", "Due"), ("reg", "Due", "b", "Due"), ("a", "Due", "c", "Due"),
              ("c", "Due", "c", "Due")]


def random_rows():
    rng = random.Random(5)
    return [
        posting(rng.choice(["hq", "reg", "a", "b", "c"]), "Due", n // 3, n // 3, rng.randrange(25),
                rng.choice(["10.00", "-10.00", "0.00"]), version=n % 3)
        for n in range(240)
    ]


CASES = [(ONE_LINK_ROWS, ONE_LINK), (random_rows(), MANY_LINKS)]


def frames(spark, rows, links):
    rows = [
        (label, dt.datetime(2021, 1, 1), 9, line, entry, day, "payee", account, commodity, amount, True, False, "", amount,
         "", version)
        for label, version, line, entry, day, account, commodity, amount in rows
    ]
    return spark.createDataFrame(rows, LATEST_SCHEMA), spark.createDataFrame(links, LINK_SCHEMA)


def brute_force(rows, links, max_days=3):
    """Kept pairs as (link, parent posting, child posting), from all pairs in order."""
    pairs = []
    for link in links:
        for p in (r for r in rows if (r[0], r[5]) == link[:2]):
            for c in (r for r in rows if (r[0], r[5]) == link[2:]):
                if p is c or None in p or None in c or p[6] != c[6] or p[7] != -c[7] or abs((c[4] - p[4]).days) > max_days:
                    continue
                order = (abs((c[4] - p[4]).days), p[4], p[2], p[3], c[2], c[3], p[1], c[1], p[0], c[0])
                pairs.append((order, link, p, c))
    taken, kept = set(), []
    for _, link, p, c in sorted(pairs):
        if not {p[:4], c[:4]} & taken:
            taken |= {p[:4], c[:4]}
            kept.append((link, p, c))
    return kept


@pytest.mark.parametrize("rows, links", CASES)
def test_pairs_are_one_to_one_across_links(spark, rows, links):
    got = [tuple(r) for r in transfers.match_transfers(*frames(spark, rows, links)).collect()]
    want = [
        (*link, p[6], p[1], p[2], p[3], p[4], p[7], c[1], c[2], c[3], c[4], abs((c[4] - p[4]).days))
        for link, p, c in brute_force(rows, links)
    ]
    assert sorted(got) == sorted(want) and want


@pytest.mark.parametrize("rows, links", CASES)
def test_unmatched_postings_are_listed_and_matched_ones_eliminated(spark, rows, links):
    latest, org_links = frames(spark, rows, links)
    taken = {posting[:4] for _, p, c in brute_force(rows, links) for posting in (p, c)}
    want = Counter()
    for side, accounts in (("parent", {k[:2] for k in links}), ("child", {k[2:] for k in links})):
        want.update((side, r[0], r[2], r[3]) for r in rows if (r[0], r[5]) in accounts and r[:4] not in taken)
    got = transfers.unmatched_transfers(latest, org_links).collect()
    assert Counter((r.side, r.ledger_label, r.ledger_line, r.ledger_entry) for r in got) == want

    totals = defaultdict(Decimal)
    for r in rows:
        if r[:4] not in taken:
            totals[r[0], r[5], r[6]] += r[7] or 0
    summed = defaultdict(Decimal)
    for r in transfers.eliminate_transfers(latest, org_links).collect():
        summed[r.ledger_label, r.ledger_account, r.ledger_commodity] += r.ledger_amount or 0
    assert summed == totals


@pytest.mark.parametrize("rows, links", CASES)
def test_amounts_by_link_and_month(spark, rows, links):
    kept = brute_force(rows, links)
    taken = {posting[:4] for _, p, c in kept for posting in (p, c)}
    want = defaultdict(lambda: [Decimal(0)] * 4)

    def add(link, r, column):
        sums = list(want[(*link, r[6], r[4] and r[4].replace(day=1))])
        sums[column] += r[7] or 0
        want[(*link, r[6], r[4] and r[4].replace(day=1))] = sums

    for link, p, c in kept:
        add(link, p, 0)
        add(link, c, 2)
    for link in links:
        for r in rows:
            if r[:4] not in taken:
                if (r[0], r[5]) == link[:2]:
                    add(link, r, 1)
                if (r[0], r[5]) == link[2:]:
                    add(link, r, 3)
    got = transfers.transfer_imbalance_by_link(*frames(spark, rows, links)).collect()
    assert {tuple(r[:6]): list(r[6:10]) for r in got} == dict(want)
    assert all(r.net_amount == sum(r[6:10]) for r in got)


def test_thousands_of_equal_amounts_on_one_day(spark):
    rows = [posting(label, "Due", n, n, 0, amount) for n in range(5000) for label, amount in (("hq", "1.00"), ("a", "-1.00"))]
    got = transfers.match_transfers(*frames(spark, rows, [("hq", "Due", "a", "Due")])).collect()
    assert len(got) == 5000 and all(r.parent_line == r.child_line for r in got)


def test_ten_years_of_daily_fees_are_paired_by_day(spark):
    # The last fee has no counterpart on its day, only one two days later.
    days = 3650
    rows = [posting("hq", "Due", n, 0, n, "1.00") for n in range(days)]
    rows += [posting("a", "Due", n, 0, n + 2 * (n == days - 1), "-1.00") for n in range(days)]
    latest, links = frames(spark, rows, [("hq", "Due", "a", "Due")])
    assert Counter(r.days_apart for r in transfers.match_transfers(latest, links).collect()) == {0: days - 1, 2: 1}
    with transfers.Scratch(spark, "test") as scratch:
        both = transfers._side(latest, links, "parent").union(transfers._side(latest, links, "child"))
        assert transfers._same_day_pairs(both, links, scratch)[1].count() == 2
