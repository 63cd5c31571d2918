"""Query-facing reports over the live history.

The chain is: live postings -> latest ledger (label and newest version
attached) -> monthly summary -> running balances.  Sources and versions are
small tables (one row per source or load), broadcast to the postings, which
are not shuffled for them.  Aggregations combine partially before the shuffle, so
a hot source or account does not end up in one task; the balance windows run
on monthly sums, whose partitions hold at most one row per month and state.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postbook.functions.calendar import month_of
from postbook.schemas import CONTENT, TOTAL

SUMMARY_KEYS = ["ledger_label", "ledger_month", "ledger_account", "ledger_commodity", "ledger_cleared", "ledger_virtual"]


def null_safe_on(left: DataFrame, right: DataFrame, cols: Iterable[str]) -> Column:
    """Join condition equating `cols` of two frames with NULL equal to NULL."""
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def live_postings(content: DataFrame, source_ids: Sequence[int] | None = None) -> DataFrame:
    """History rows not yet closed, optionally only for the given source ids."""
    live = content.filter(F.col("version_to").isNull())
    if source_ids is not None:
        live = live.filter(F.col("source_id").isin(list(source_ids)))
    return live


def latest_versions(versions: DataFrame) -> DataFrame:
    """Newest version of each source and when it was created."""
    return (
        versions.filter(F.col("source_id").isNotNull())
        .groupBy("source_id")
        .agg(
            F.max("ledger_version").alias("ledger_version"),
            F.max_by("created_on", "ledger_version").alias("created_on"),
        )
        .select("source_id", "ledger_version", "created_on")
    )


LATEST_COLUMNS = ["ledger_label", "created_on", "ledger_version", "ledger_line", "ledger_entry"] + CONTENT


def latest_ledger(content: DataFrame, sources: DataFrame, versions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every live posting once, with its source's label and newest version.

    `keep` names extra content columns to carry along (such as
    ``version_from``) for callers that need the row's full key.
    """
    live = live_postings(content)
    labelled = live.join(F.broadcast(sources.select("source_id", "ledger_label")), "source_id")
    joined = labelled.join(F.broadcast(latest_versions(versions)), "source_id")
    return joined.select(*LATEST_COLUMNS, *keep)


def latest_ledger_all_versions(content: DataFrame, sources: DataFrame, versions: DataFrame) -> DataFrame:
    """The original latest view: each live posting once per version of its source."""
    live = live_postings(content)
    labelled = live.join(sources.select("source_id", "ledger_label"), "source_id")
    joined = labelled.join(
        versions.filter(F.col("source_id").isNotNull()).select("source_id", "ledger_version", "created_on"), "source_id"
    )
    return joined.select(*LATEST_COLUMNS)


def monthly_summary(postings: DataFrame, by_label: bool = True) -> DataFrame:
    """Exact monthly sums per label, account, commodity, cleared and virtual state."""
    keys = SUMMARY_KEYS if by_label else SUMMARY_KEYS[1:]
    out = (
        postings.withColumn("ledger_month", month_of(F.col("ledger_date")))
        .groupBy(*keys)
        .agg(F.sum("ledger_amount").cast(TOTAL).alias("ledger_amount"))
    )
    cols = ["ledger_label"] if by_label else []
    return out.select(*cols, "ledger_month", "ledger_account", "ledger_commodity", "ledger_amount", "ledger_cleared", "ledger_virtual")


def monthly_balances(summary: DataFrame, by: Sequence[str] = ("ledger_label", "ledger_account")) -> DataFrame:
    """Running balance at each active month, one row per summary row.

    The frame is the default RANGE frame, so all rows of one month share one
    balance; commodities and states are added together unless `by` splits them.
    NULL months sort after all others.
    """
    w = Window.partitionBy(*by).orderBy(F.col("ledger_month").asc_nulls_last())
    return summary.select(
        *SUMMARY_KEYS, F.sum("ledger_amount").over(w).cast(TOTAL).alias("ledger_balance")
    )


def account_register(latest: DataFrame) -> DataFrame:
    """Every live posting with its account's balance after it, in all and for cleared postings alone.

    `latest` is the latest ledger with version_from and source_id.  An account is one (label, account,
    commodity).  Postings run by date (undated ones last), line, entry, version and source; missing
    amounts count as 0.  Balances are carried from day to day over daily sums, so only the postings
    of one day are ever sorted together, however busy an account is.
    """
    account = ["ledger_label", "ledger_account", "ledger_commodity"]
    amount = F.coalesce("ledger_amount", F.lit(0))
    measures = {"posting_no": F.lit(1), "balance": amount, "cleared_balance": F.when(F.col("ledger_cleared"), amount).otherwise(0)}
    days = latest.groupBy(*account, "ledger_date").agg(*[F.sum(value).alias(name) for name, value in measures.items()])
    earlier = Window.partitionBy(*account).orderBy(F.col("ledger_date").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    opening = days.select(
        *[F.col(c).alias(f"_{c}") for c in [*account, "ledger_date"]],
        *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_{name}") for name in measures],
    )
    same_day = (
        Window.partitionBy(*account, "ledger_date").orderBy("ledger_line", "ledger_entry", "version_from", "source_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = latest.select("*", *[F.sum(value).over(same_day).alias(name) for name, value in measures.items()])
    on = F.lit(True)
    for c in [*account, "ledger_date"]:
        on = on & running[c].eqNullSafe(opening[f"_{c}"])
    after = {name: F.col(name) + F.col(f"_{name}") for name in measures}
    return running.join(opening, on).select(
        *account, after["posting_no"].cast("bigint").alias("posting_no"), "ledger_date", "ledger_line", "ledger_entry", "ledger_payee",
        "ledger_amount", "ledger_cleared", after["balance"].cast(TOTAL).alias("balance"),
        after["cleared_balance"].cast(TOTAL).alias("cleared_balance"),
    )


def _monthly_movements(summary: DataFrame) -> DataFrame:
    return (
        summary.filter(F.col("ledger_month").isNotNull())
        .groupBy("ledger_label", "ledger_account", "ledger_commodity", "ledger_month")
        .agg(F.sum("ledger_amount").alias("movement"))
    )


def month_end_balances(summary: DataFrame) -> DataFrame:
    """Closing balance of every account and commodity for every month, quiet months included.

    Each (label, account, commodity) runs from its first month with activity to
    the label's last month with any activity.
    """
    moves = _monthly_movements(summary)
    keys = ["ledger_label", "ledger_account", "ledger_commodity"]
    first = moves.groupBy(*keys).agg(F.min("ledger_month").alias("first_month"))
    last = moves.groupBy("ledger_label").agg(F.max("ledger_month").alias("last_month"))
    grid = first.join(last, "ledger_label").select(
        *keys, F.explode(F.sequence("first_month", "last_month", F.expr("INTERVAL 1 MONTH"))).alias("ledger_month")
    )
    m = moves.select(*[F.col(k).alias(f"_m_{k}") for k in keys + ["ledger_month"]], "movement")
    on = None
    for k in keys + ["ledger_month"]:
        term = grid[k].eqNullSafe(m[f"_m_{k}"])
        on = term if on is None else on & term
    filled = grid.join(m, on, "left").select(
        *keys, "ledger_month", F.coalesce(F.col("movement"), F.lit(0)).cast(TOTAL).alias("movement")
    )
    w = Window.partitionBy(*keys).orderBy("ledger_month")
    return filled.select(*keys, "ledger_month", "movement", F.sum("movement").over(w).cast(TOTAL).alias("balance"))


def fiscal_year_balances(summary: DataFrame, end_month: int) -> DataFrame:
    """Movement and closing balance per fiscal year ending in month `end_month` (1..12)."""
    if not 1 <= end_month <= 12:
        raise ValueError("end_month must be between 1 and 12")
    keys = ["ledger_label", "ledger_account", "ledger_commodity"]
    m = F.col("ledger_month")
    fiscal = (F.year(m) + F.when(F.month(m) > end_month, 1).otherwise(0)).cast("int")
    years = (
        summary.filter(m.isNotNull())
        .withColumn("fiscal_year", fiscal)
        .groupBy(*keys, "fiscal_year")
        .agg(F.sum("ledger_amount").cast(TOTAL).alias("movement"))
    )
    w = Window.partitionBy(*keys).orderBy("fiscal_year")
    return years.select(*keys, "fiscal_year", "movement", F.sum("movement").over(w).cast(TOTAL).alias("closing_balance"))


def trial_balance_by_fiscal_period(latest: DataFrame, end_month: int, months: int = 3) -> DataFrame:
    """Opening and closing balance, debits and credits of every account at each fiscal period end.

    The fiscal year ends in month `end_month` (1..12) and has periods of `months` months (1, 3,
    6 or 12).  Each (label, account, commodity) runs from its first period with a posting to
    the label's last, quiet periods included.  Missing amounts count as 0; postings without a
    date are left out.
    """
    if not 1 <= end_month <= 12 or months not in (1, 3, 6, 12):
        raise ValueError("end_month must be between 1 and 12, months 1, 3, 6 or 12")
    keys = ["ledger_label", "ledger_account", "ledger_commodity"]
    start = end_month % 12  # the fiscal year's first month, counted from 0
    month = F.year("ledger_date") * 12 + F.month("ledger_date") - 1
    amount = F.col("ledger_amount")
    moves = (
        latest.where("ledger_date IS NOT NULL")
        .groupBy(*keys, F.floor((month - start) / months).cast("int").alias("period"))
        .agg(
            F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0)).cast(TOTAL).alias("debits"),
            F.coalesce(F.sum(F.when(amount < 0, amount)), F.lit(0)).cast(TOTAL).alias("credits"),
        )
    )
    last = moves.groupBy("ledger_label").agg(F.max("period").alias("last_period"))
    in_order = Window.partitionBy(*keys).orderBy("period")
    until = F.coalesce(F.lead("period").over(in_order) - 1, F.col("last_period"))
    balances = moves.join(last, "ledger_label").select(
        *keys, F.col("period").alias("active"), "debits", "credits",
        F.sum(F.col("debits") + F.col("credits")).over(in_order).cast(TOTAL).alias("closing_balance"), until.alias("until"),
    )
    periods = balances.withColumn("period", F.explode(F.sequence("active", "until")))

    def moved(name: str):
        return F.when(F.col("period") == F.col("active"), F.col(name)).otherwise(F.lit(0)).cast(TOTAL)

    end = F.col("period") * months + start + months - 1
    year_end = F.floor(F.col("period") * months / 12) * 12 + start + 11
    return periods.select(
        *keys,
        F.floor(year_end / 12).cast("int").alias("fiscal_year"),
        (F.pmod("period", F.lit(12 // months)) + 1).cast("int").alias("fiscal_period"),
        F.last_day(F.make_date(F.floor(end / 12).cast("int"), (end % 12 + 1).cast("int"), F.lit(1))).alias("period_end"),
        (F.col("closing_balance") - moved("debits") - moved("credits")).cast(TOTAL).alias("opening_balance"),
        moved("debits").alias("debits"),
        moved("credits").alias("credits"),
        "closing_balance",
    )


def balance_as_of_date(latest: DataFrame, as_of) -> DataFrame:
    """Trial balance on a date: balance and posting count per label, account and commodity."""
    return (
        latest.filter(F.col("ledger_date") <= F.lit(as_of).cast("date"))
        .groupBy("ledger_label", "ledger_account", "ledger_commodity")
        .agg(F.sum("ledger_amount").cast(TOTAL).alias("balance"), F.count(F.lit(1)).alias("postings"))
    )


def ledger_balance_check(latest: DataFrame) -> DataFrame:
    """Per label and commodity: the sum of all live amounts, which double entry keeps at zero.

    A nonzero total points at an unbalanced transaction or a posting lost in a load.
    """
    return (
        latest.groupBy("ledger_label", "ledger_commodity")
        .agg(F.sum("ledger_amount").cast(TOTAL).alias("total"), F.count(F.lit(1)).alias("postings"))
        .withColumn("balanced", F.coalesce(F.col("total") == 0, F.lit(False)))
    )


# Reference SQL (DuckDB dialect) for the reports above, over tables registered under their names.

LATEST_VERSIONS_SQL = """
SELECT source_id, max(ledger_version) AS ledger_version, arg_max(created_on, ledger_version) AS created_on
FROM ledger_versions WHERE source_id IS NOT NULL GROUP BY source_id
"""

LIVE_POSTINGS_SQL = "SELECT * FROM ledger_content WHERE version_to IS NULL"

_CONTENT_SQL = ", ".join(f"c.{c}" for c in CONTENT)

LATEST_LEDGER_SQL = f"""
SELECT s.ledger_label, v.created_on, v.ledger_version, c.ledger_line, c.ledger_entry, {_CONTENT_SQL}
FROM ledger_content c
JOIN ledger_sources s ON s.source_id = c.source_id
JOIN ({LATEST_VERSIONS_SQL}) v ON v.source_id = c.source_id
WHERE c.version_to IS NULL
"""

LATEST_LEDGER_ALL_VERSIONS_SQL = f"""
SELECT s.ledger_label, v.created_on, v.ledger_version, c.ledger_line, c.ledger_entry, {_CONTENT_SQL}
FROM ledger_content c
JOIN ledger_sources s ON s.source_id = c.source_id
JOIN ledger_versions v ON v.source_id = c.source_id
WHERE c.version_to IS NULL
"""

MONTHLY_SUMMARY_SQL = f"""
SELECT ledger_label, CAST(date_trunc('month', ledger_date) AS DATE) AS ledger_month, ledger_account, ledger_commodity,
       CAST(sum(ledger_amount) AS DECIMAL(38,2)) AS ledger_amount, ledger_cleared, ledger_virtual
FROM ({LATEST_LEDGER_SQL}) l
GROUP BY ledger_label, ledger_month, ledger_account, ledger_commodity, ledger_cleared, ledger_virtual
"""

MONTHLY_BALANCES_SQL = f"""
SELECT ledger_label, ledger_month, ledger_account, ledger_commodity, ledger_cleared, ledger_virtual,
       CAST(sum(ledger_amount) OVER (PARTITION BY ledger_label, ledger_account ORDER BY ledger_month ASC NULLS LAST)
            AS DECIMAL(38,2)) AS ledger_balance
FROM ({MONTHLY_SUMMARY_SQL}) s
"""

MONTH_END_BALANCES_SQL = f"""
WITH m AS (
  SELECT ledger_label, ledger_account, ledger_commodity, ledger_month, sum(ledger_amount) AS amt
  FROM ({MONTHLY_SUMMARY_SQL}) s WHERE ledger_month IS NOT NULL
  GROUP BY ledger_label, ledger_account, ledger_commodity, ledger_month
), f AS (
  SELECT ledger_label, ledger_account, ledger_commodity, min(ledger_month) AS first_month
  FROM m GROUP BY ledger_label, ledger_account, ledger_commodity
), l AS (
  SELECT ledger_label, max(ledger_month) AS last_month FROM m GROUP BY ledger_label
), grid AS (
  SELECT f.ledger_label, f.ledger_account, f.ledger_commodity,
         CAST(unnest(generate_series(f.first_month, l.last_month, INTERVAL 1 MONTH)) AS DATE) AS ledger_month
  FROM f JOIN l ON f.ledger_label = l.ledger_label
)
SELECT g.ledger_label, g.ledger_account, g.ledger_commodity, g.ledger_month,
       CAST(coalesce(m.amt, 0) AS DECIMAL(38,2)) AS movement,
       CAST(sum(coalesce(m.amt, 0)) OVER (PARTITION BY g.ledger_label, g.ledger_account, g.ledger_commodity
                                          ORDER BY g.ledger_month) AS DECIMAL(38,2)) AS balance
FROM grid g LEFT JOIN m
  ON m.ledger_label = g.ledger_label AND m.ledger_account IS NOT DISTINCT FROM g.ledger_account
 AND m.ledger_commodity IS NOT DISTINCT FROM g.ledger_commodity AND m.ledger_month = g.ledger_month
"""

FISCAL_YEAR_BALANCES_SQL = f"""
WITH y AS (
  SELECT ledger_label, ledger_account, ledger_commodity,
         CAST(year(ledger_month) + CASE WHEN month(ledger_month) > 6 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
         sum(ledger_amount) AS movement
  FROM ({MONTHLY_SUMMARY_SQL}) s WHERE ledger_month IS NOT NULL
  GROUP BY ALL
)
SELECT ledger_label, ledger_account, ledger_commodity, fiscal_year, CAST(movement AS DECIMAL(38,2)) AS movement,
       CAST(sum(movement) OVER (PARTITION BY ledger_label, ledger_account, ledger_commodity ORDER BY fiscal_year)
            AS DECIMAL(38,2)) AS closing_balance
FROM y
"""

BALANCE_AS_OF_DATE_SQL = f"""
SELECT ledger_label, ledger_account, ledger_commodity, CAST(sum(ledger_amount) AS DECIMAL(38,2)) AS balance,
       count(*) AS postings
FROM ({LATEST_LEDGER_SQL}) l WHERE ledger_date <= DATE '2020-12-31'
GROUP BY ledger_label, ledger_account, ledger_commodity
"""

LEDGER_BALANCE_CHECK_SQL = f"""
SELECT ledger_label, ledger_commodity, CAST(sum(ledger_amount) AS DECIMAL(38,2)) AS total, count(*) AS postings,
       coalesce(sum(ledger_amount) = 0, false) AS balanced
FROM ({LATEST_LEDGER_SQL}) l GROUP BY ledger_label, ledger_commodity
"""

ACCOUNT_REGISTER_SQL = """
SELECT ledger_label, ledger_account, ledger_commodity, row_number() OVER w AS posting_no, ledger_date, ledger_line,
       ledger_entry, ledger_payee, ledger_amount, ledger_cleared,
       CAST(sum(coalesce(ledger_amount, 0)) OVER w AS DECIMAL(38, 2)) AS balance,
       CAST(sum(CASE WHEN ledger_cleared THEN coalesce(ledger_amount, 0) ELSE 0 END) OVER w AS DECIMAL(38, 2)) AS cleared_balance
FROM ledger_content JOIN ledger_sources USING (source_id)
WHERE version_to IS NULL AND source_id IN (SELECT source_id FROM ledger_versions)
WINDOW w AS (PARTITION BY ledger_label, ledger_account, ledger_commodity
             ORDER BY ledger_date NULLS LAST, ledger_line, ledger_entry, version_from, source_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
