"""The yearly statement of the whole organisation, totalled up the hierarchy of accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postbook.operators.consolidation import content_counts
from postbook.operators.transfers import DEFAULT_MAX_DAYS, KEY, matched_postings, match_transfers
from postbook.schemas import CONTENT, TOTAL


def consolidated_statement(latest: DataFrame, org_links: DataFrame, end_month: int, max_days: int = DEFAULT_MAX_DAYS) -> DataFrame:
    """Movement and closing balance of each account and its parent accounts, per commodity and fiscal year.

    A posting (CONTENT) counts as often as the label that holds it most often has it, less the most copies that
    `match_transfers` pairs under one label.  'A:B:C' adds to 'A:B:C', 'A:B' and 'A'.  Fiscal years end in
    month `end_month` (1..12).  An account runs from its first year to the ledger's last, quiet
    years included.  Missing amounts count as 0; postings without a date are left out.  `latest` needs ``version_from``.
    """
    if not 1 <= end_month <= 12:
        raise ValueError("end_month must be between 1 and 12")
    dated = latest.where("ledger_date IS NOT NULL")
    paired = matched_postings(match_transfers(latest, org_links, max_days)).select(*KEY).distinct()
    held = content_counts(dated).select(*CONTENT, F.col("n").alias("held"), F.lit(0).alias("matched"))
    matched = content_counts(dated.join(paired, KEY, "left_semi")).select(*CONTENT, F.lit(0).alias("held"), F.col("n").alias("matched"))
    counted = held.unionByName(matched).groupBy(*CONTENT).agg((F.max("held") - F.max("matched")).alias("copies")).where("copies > 0")

    year = (F.year("ledger_date") + (F.month("ledger_date") > end_month).cast("int")).alias("fiscal_year")
    amount = F.coalesce("ledger_amount", F.lit(0).cast("decimal(14,2)")) * F.col("copies").cast("decimal(20,0)")
    accounts = counted.groupBy("ledger_account", "ledger_commodity", year).agg(F.sum(amount).cast(TOTAL).alias("movement"))
    names = F.split("ledger_account", ":")
    upwards = F.transform(F.sequence(F.lit(1), F.size(names)), lambda n: F.array_join(F.slice(names, 1, n), ":"))
    upwards = F.when(F.col("ledger_account").isNull(), F.array(F.lit(None).cast("string"))).otherwise(upwards)
    moves = accounts.withColumn("ledger_account", F.explode(upwards)).groupBy("ledger_account", "ledger_commodity", "fiscal_year").agg(
        F.sum("movement").cast(TOTAL).alias("movement"))

    # Each balance stands until the account moves again.
    in_order = Window.partitionBy("ledger_account", "ledger_commodity").orderBy("fiscal_year")
    last = accounts.agg(F.max("fiscal_year").alias("last_year"))
    until = F.coalesce(F.lead("fiscal_year").over(in_order) - 1, F.col("last_year"))
    balances = moves.join(F.broadcast(last)).withColumns({"until": until, "closing_balance": F.sum("movement").over(in_order).cast(TOTAL)})
    years = balances.withColumn("year", F.explode(F.sequence("fiscal_year", "until")))
    return years.select(
        "ledger_account", "ledger_commodity", F.col("year").alias("fiscal_year"),
        F.when(F.col("year") == F.col("fiscal_year"), F.col("movement")).otherwise(F.lit(0)).cast(TOTAL).alias("movement"), "closing_balance")
