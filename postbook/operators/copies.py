"""Transactions kept in two sources with differing dates, notes or marks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postbook.functions.text import row_hash

DEFAULT_MAX_DAYS = 7


def find_copied_transactions(latest: DataFrame, max_days: int = DEFAULT_MAX_DAYS) -> DataFrame:
    """Each transaction that another label also holds, with its nearest copy.

    A transaction is one label's postings at one line, dated by the earliest of them.  Copies have equal
    multisets of (account, commodity, amount) and dates at most `max_days` apart; accounts compare
    without case and outer spaces.  The nearest copy has the fewest days between, then the earliest
    date, the smallest label and the lowest line.  Transactions without a date have no copy.

    Postings are compared by their number and two sums of 64-bit hashes, so no transaction is gathered
    in one place.  Of all copies on one day, only those of the two smallest labels can be anyone's nearest;
    each transaction looks for them on every day within reach, so a payment that recurs for years
    is never compared with all its repeats.
    """
    parts = ["account", "ledger_commodity", "ledger_amount"]
    postings = latest.withColumn("account", F.lower(F.trim("ledger_account")))
    shape = ["postings", "sum_a", "sum_b"]
    transactions = postings.groupBy("ledger_label", "ledger_line").agg(
        F.min("ledger_date").alias("ledger_date"), F.count("*").alias("postings"),
        *[F.sum(row_hash(parts, salt).cast("decimal(20,0)")).alias(f"sum_{salt}") for salt in ("a", "b")],
    ).where("ledger_date IS NOT NULL")
    days = transactions.groupBy(*shape, "ledger_date", "ledger_label").agg(F.min("ledger_line").alias("line"))
    shared = days.groupBy(*shape).agg(F.min("ledger_label").alias("low"), F.max("ledger_label").alias("high")).where("low < high")
    days = days.join(shared.select(*shape), shape, "left_semi")

    place = F.row_number().over(Window.partitionBy(*shape, "ledger_date").orderBy("ledger_label"))
    nearest = days.withColumn("place", place).where("place <= 2").select(
        *shape, F.col("ledger_date").alias("other_date"), F.col("ledger_label").alias("other_label"), F.col("line").alias("other_line"))
    around = F.explode(F.sequence(F.date_sub("ledger_date", max_days), F.date_add("ledger_date", max_days)))
    apart = F.abs(F.datediff("other_date", "ledger_date")).alias("days_apart")
    found = (
        days.select(*shape, "ledger_date", "ledger_label", around.alias("other_date"))
        .join(nearest, [*shape, "other_date"]).where("other_label != ledger_label")
        .groupBy(*shape, "ledger_date", "ledger_label").agg(F.min(F.struct(apart, "other_date", "other_label", "other_line")).alias("copy"))
    )
    return transactions.join(found, [*shape, "ledger_date", "ledger_label"]).select(
        "ledger_label", "ledger_line", "ledger_date", "copy.other_label", "copy.other_line", "copy.other_date", "copy.days_apart")
