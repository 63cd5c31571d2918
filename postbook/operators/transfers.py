"""Intra-organisation transfers: pairing a parent's posting with the child's opposite one.

Each ``org_links`` row names a parent account of one label mirrored by a child account of
another.  Two postings can be a transfer when their commodities are equal, their amounts
opposite and their dates at most `max_days` apart; the closest dates are paired first, and
no posting is used twice, whichever links name its account.

That choice is sequential, but only among postings that could compete: those on accounts
connected by links, with equal commodity and size, and without a gap of more than `max_days`
between their dates.  Each such run of postings is matched on its own, by one walk over its
postings for each distance in days, so equal amounts on one day cost no more than others.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections import defaultdict

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postbook.operators.reports import monthly_summary
from postbook.schemas import TOTAL
from postbook.session import Scratch

DEFAULT_MAX_DAYS = 3

# The matching step runs in Python workers; ship this module's code with the
# task so that executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINK = ["parent_label", "parent_account", "child_label", "child_account"]
KEY = ["ledger_label", "version_from", "ledger_line", "ledger_entry"]

PAIR_SCHEMA = (
    "parent_label string, parent_account string, child_label string, child_account string, "
    "ledger_commodity string, parent_version_from bigint, parent_line bigint, parent_entry bigint, parent_date date, "
    "parent_amount decimal(14,2), child_version_from bigint, child_line bigint, child_entry bigint, child_date date, "
    "days_apart int"
)


def _organisations(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The accounts that links connect, directly or through others, as (account, organisation).

    Both are hashes: a collision merges two organisations, which changes no match.
    """
    ends = links.select(F.xxhash64(*LINK[:2]).alias("account"), F.xxhash64(*LINK[2:]).alias("other"))
    edges = scratch.save(ends.union(ends.select("other", "account")).distinct())
    found = edges.select("account", F.col("account").alias("organisation")).distinct()
    while True:
        near = edges.join(found.withColumnRenamed("account", "other"), "other").groupBy("account").agg(
            F.min("organisation").alias("near")
        )
        step = scratch.save(
            found.join(near, "account")
            .select("account", F.least("organisation", "near").alias("organisation"), F.expr("near < organisation").alias("moved"))
        )
        found = step.select("account", "organisation")
        if step.where("moved").isEmpty():
            return found


def _side(latest: DataFrame, links: DataFrame, side: str) -> DataFrame:
    """Postings on the `side` accounts of the links, once for each link that names them."""
    on = (latest["ledger_label"] == links[f"{side}_label"]) & (latest["ledger_account"] == links[f"{side}_account"])
    return latest.join(links, on).select(
        F.lit(side).alias("side"), *LINK, *KEY, "ledger_date", "ledger_commodity", "ledger_amount"
    )


def _matcher(max_days: int):
    """A function that pairs the postings of one run, closest dates first."""

    def match(run: pa.Table) -> pa.Table:
        parents, children, row_of = defaultdict(list), defaultdict(set), {}
        for row, p in enumerate(run.to_pylist()):
            posting = (p["ledger_line"], p["ledger_entry"], p["version_from"], p["ledger_label"])
            if p["side"] == "parent":
                account = (p["child_label"], p["child_account"], -p["ledger_amount"])
                parents[p["ledger_date"], *posting[:2]].append((posting, account, row))
            else:
                children[p["child_label"], p["child_account"], p["ledger_amount"], p["ledger_date"]].add(posting)
                row_of[posting] = row
        queues = {place: sorted(found, reverse=True) for place, found in children.items()}
        taken = set()

        def first_free(place: tuple, parent: tuple) -> tuple | None:
            queue = queues.get(place, [])
            while queue and queue[-1] in taken:
                queue.pop()
            return next((c for c in reversed(queue) if c not in taken and c != parent), None)

        kept = []
        in_order = sorted(parents)
        for days in range(max_days + 1):
            for place in in_order:
                dates = {place[0] - dt.timedelta(days), place[0] + dt.timedelta(days)}
                while True:
                    options = []
                    for parent, account, row in parents[place]:
                        for date in dates if parent not in taken else ():
                            child = first_free((*account, date), parent)
                            if child:
                                order = (*child[:2], parent[2], child[2], parent[3], child[3])
                                options.append((order, parent, child, row))
                    if not options:
                        break
                    _, parent, child, row = min(options)
                    taken |= {parent, child}
                    kept.append((row, row_of[child], days))

        parent_rows, child_rows, apart = zip(*kept) if kept else ((), (), ())
        of_parent, of_child = run.take(pa.array(parent_rows, pa.int64())), run.take(pa.array(child_rows, pa.int64()))
        columns = [of_parent[c] for c in [*LINK, "ledger_commodity"]]
        columns += [of_parent[c] for c in ["version_from", "ledger_line", "ledger_entry", "ledger_date", "ledger_amount"]]
        columns += [of_child[c] for c in ["version_from", "ledger_line", "ledger_entry", "ledger_date"]]
        names = [field.split()[0] for field in PAIR_SCHEMA.split(", ")]
        return pa.table([*columns, pa.array(apart, pa.int32())], names)

    return match


def match_transfers(latest: DataFrame, org_links: DataFrame, max_days: int = DEFAULT_MAX_DAYS) -> DataFrame:
    """One row per transfer: its link and the keys, dates and amount of both postings.

    `latest` needs ``version_from``, so that postings are identified by their full key.
    Pairs are taken in ascending order of days apart, parent date, line and entry, child
    line and entry, then versions and labels.  Postings without a date, commodity or amount
    match nothing.
    """
    with Scratch(latest.sparkSession, "transfers") as scratch:
        links = org_links.select(*LINK).distinct()
        postings = _side(latest, links, "parent").union(_side(latest, links, "child")).dropna(
            subset=["ledger_date", "ledger_commodity", "ledger_amount"]
        )
        group = ["organisation", "ledger_commodity", "size"]
        postings = scratch.save(
            postings.withColumn("account", F.xxhash64(*LINK[:2])).join(_organisations(links, scratch), "account")
            .withColumn("size", F.abs("ledger_amount")).drop("account")
        )
        same_day, postings = _same_day_pairs(postings, links, scratch)
        # Runs are cut on distinct days, so a group's window holds days, not postings.
        by_day = Window.partitionBy(*group).orderBy("ledger_date")
        gap = F.datediff("ledger_date", F.lag("ledger_date").over(by_day)) > max_days
        days = postings.select(*group, "ledger_date").distinct().withColumn("gap", F.coalesce(gap, F.lit(False)).cast("int"))
        runs = days.select(*group, "ledger_date", F.sum("gap").over(by_day).alias("run"))
        others = postings.join(runs, [*group, "ledger_date"]).groupBy(*group, "run").applyInArrow(_matcher(max_days), PAIR_SCHEMA)
        return same_day.unionByName(others).checkpoint()


def _same_day_pairs(postings: DataFrame, links: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Pairs of one day on links whose two accounts no other link names, and the postings still free.

    Nothing else competes for these postings, and pairs of one day come first, so of equal
    amounts on a day the i-th of the parent belongs to the i-th of the child.  What is left on any day
    lies on one side only, which keeps the runs that are matched one by one short.
    """
    ends = links.select(F.struct(*LINK[:2]).alias("end"), *LINK).union(links.select(F.struct(*LINK[2:]).alias("end"), *LINK))
    used = ends.groupBy("end").agg(F.count("*").alias("n"), *[F.min(c).alias(c) for c in LINK]).where("n = 1")
    lone = scratch.save(used.groupBy(*LINK).count().where("count = 2").select(*LINK))
    paired_amount = F.when(F.col("side") == "parent", F.col("ledger_amount")).otherwise(-F.col("ledger_amount"))
    place = [*LINK, "ledger_commodity", "ledger_date", "parent_amount"]
    number = F.row_number().over(Window.partitionBy(*place, "side").orderBy("ledger_line", "ledger_entry", "version_from"))
    key = ["version_from", "ledger_line", "ledger_entry"]
    of_lone = postings.join(lone, LINK, "left_semi").withColumn("parent_amount", paired_amount).withColumn("number", number)
    sides = [F.max(F.when(F.col("side") == side, F.struct(*key))).alias(side) for side in ("parent", "child")]
    pairs = scratch.save(of_lone.groupBy(*place, "number").agg(*sides).where("parent IS NOT NULL AND child IS NOT NULL"))
    found = pairs.select(
        *LINK, "ledger_commodity",
        *[F.col(f"parent.{c}").alias(f"parent_{c.removeprefix('ledger_')}") for c in key], F.col("ledger_date").alias("parent_date"),
        F.col("parent_amount").cast("decimal(14,2)").alias("parent_amount"),
        *[F.col(f"child.{c}").alias(f"child_{c.removeprefix('ledger_')}") for c in key], F.col("ledger_date").alias("child_date"),
        F.lit(0).alias("days_apart"),
    )
    taken = [pairs.select(F.col(f"{side}_label").alias("ledger_label"), f"{side}.*") for side in ("parent", "child")]
    return found, scratch.save(postings.join(taken[0].union(taken[1]), KEY, "left_anti"))


def matched_postings(kept: DataFrame) -> DataFrame:
    """The postings of kept pairs, each with its side and link."""

    def of(side: str) -> DataFrame:
        names = [f"{side}_label", f"{side}_version_from", f"{side}_line", f"{side}_entry"]
        return kept.select(
            *[F.col(c).alias(k) for c, k in zip(names, KEY)], F.lit(side).alias("matched_side"), F.struct(*LINK).alias("matched_link")
        )

    return of("parent").union(of("child"))


def unmatched_transfers(latest: DataFrame, org_links: DataFrame, max_days: int = DEFAULT_MAX_DAYS) -> DataFrame:
    """Postings on linked accounts that no kept pair uses, once per side."""
    used = matched_postings(match_transfers(latest, org_links, max_days))
    columns = ["ledger_label", "ledger_account", "ledger_line", "ledger_entry", "ledger_date", "ledger_commodity", "ledger_amount"]

    def side(name: str) -> DataFrame:
        accounts = org_links.select(
            F.col(f"{name}_label").alias("ledger_label"), F.col(f"{name}_account").alias("ledger_account")
        )
        return (
            latest.join(accounts, ["ledger_label", "ledger_account"], "left_semi").join(used, KEY, "left_anti")
            .select(F.lit(name).alias("side"), *columns)
        )

    return side("parent").union(side("child"))


def eliminate_transfers(latest: DataFrame, org_links: DataFrame, max_days: int = DEFAULT_MAX_DAYS) -> DataFrame:
    """Monthly summary of the latest ledger without the postings of kept transfer pairs."""
    used = matched_postings(match_transfers(latest, org_links, max_days))
    return monthly_summary(latest.join(used, KEY, "left_anti"))


def transfer_imbalance_by_link(latest: DataFrame, org_links: DataFrame, max_days: int = DEFAULT_MAX_DAYS) -> DataFrame:
    """Matched, unmatched and net amounts per link, commodity and month, to reconcile balances.

    A matched posting counts under the link and on the side it was matched by; an unmatched
    one under every link that names its account.  Months are those of each posting, so the
    halves of a transfer can fall into two.  Missing amounts count as 0.
    """
    used = matched_postings(match_transfers(latest, org_links, max_days))
    links = org_links.select(*LINK).distinct()
    postings = _side(latest, links, "parent").union(_side(latest, links, "child")).join(used, KEY, "left")
    matched = F.col("matched_side").isNotNull()
    here = (F.col("matched_side") == F.col("side")) & (F.col("matched_link") == F.struct(*LINK))
    parent = F.col("side") == "parent"

    def total(which) -> F.Column:
        return F.coalesce(F.sum(F.when(which, F.col("ledger_amount"))), F.lit(0)).cast(TOTAL)

    sums = {
        "parent_matched": total(parent & matched),
        "parent_unmatched": total(parent & ~matched),
        "child_matched": total(~parent & matched),
        "child_unmatched": total(~parent & ~matched),
        "net_amount": total(F.lit(True)),
    }
    return (
        postings.where(~matched | here)
        .groupBy(*LINK, "ledger_commodity", F.trunc("ledger_date", "month").alias("ledger_month"))
        .agg(*[column.alias(name) for name, column in sums.items()])
    )
