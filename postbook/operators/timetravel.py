"""Point-in-time views of the type-2 history and what each version changed.

A history row is valid in versions ``[version_from, version_to)``.  Instead of
joining every row to every version it was valid in, the operators here turn
each row into at most two events (opened at ``version_from``, closed at
``version_to``), aggregate the events per version, and take running sums over
each source's versions.  The work is one pass over the history plus windows
over per-version aggregates, whose partitions hold one row per version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postbook.functions.stats import utc_date
from postbook.operators.reports import monthly_summary
from postbook.schemas import CONTENT, TOTAL

AS_OF_COLUMNS = ["ledger_label", "version_from", "ledger_line", "ledger_entry"] + CONTENT


def valid_at(version: Column) -> Column:
    """Rows of the history valid at `version`."""
    return (F.col("version_from") <= version) & (F.col("version_to").isNull() | (F.col("version_to") > version))


def postings_as_of_version(content: DataFrame, sources: DataFrame, version: int) -> DataFrame:
    """Every source as it stood at global version `version`."""
    rows = content.filter(valid_at(F.lit(version)))
    return rows.join(sources.select("source_id", "ledger_label"), "source_id").select(*AS_OF_COLUMNS)


def versions_as_of_time(versions: DataFrame, moment) -> DataFrame:
    """Each source's newest version created at or before `moment` (one row per source)."""
    return (
        versions.filter(F.col("source_id").isNotNull() & (F.col("created_on") <= F.lit(moment).cast("timestamp")))
        .groupBy("source_id")
        .agg(F.max("ledger_version").alias("as_of_version"))
    )


def postings_as_of_time(content: DataFrame, sources: DataFrame, versions: DataFrame, moment) -> DataFrame:
    """Every source as it stood at `moment`; sources without a version by then give nothing."""
    chosen = versions_as_of_time(versions, moment)
    rows = content.join(chosen, "source_id").filter(valid_at(F.col("as_of_version")))
    return rows.join(sources.select("source_id", "ledger_label"), "source_id").select(*AS_OF_COLUMNS)


def monthly_summary_as_of_time(content: DataFrame, sources: DataFrame, versions: DataFrame, moment) -> DataFrame:
    """The monthly summary as it stood at `moment`."""
    return monthly_summary(postings_as_of_time(content, sources, versions, moment))


def history_events(content: DataFrame, *extra: str) -> DataFrame:
    """Opened and closed events of history rows, one scan of the history.

    Columns: source_id, ledger_version (the event's version), opened (1/0),
    closed (1/0), signed_amount (+amount when opened, -amount when closed),
    plus `extra` content columns.
    """
    cols = ["ledger_amount", *extra]
    opened = F.struct(
        F.col("version_from").alias("ledger_version"),
        F.lit(1).alias("opened"),
        F.lit(0).alias("closed"),
        *[F.col(c) for c in cols],
    )
    closed = F.struct(
        F.col("version_to").alias("ledger_version"),
        F.lit(0).alias("opened"),
        F.lit(1).alias("closed"),
        *[F.col(c) for c in cols],
    )
    events = content.select(
        "source_id",
        F.explode(
            F.when(F.col("version_to").isNull(), F.array(opened)).otherwise(F.array(opened, closed))
        ).alias("e"),
    ).select("source_id", "e.*")
    return events.withColumn(
        "signed_amount", F.when(F.col("opened") == 1, F.col("ledger_amount")).otherwise(-F.col("ledger_amount"))
    )


# Rows closed no later than they were opened were never live.
_EVER_LIVE = "version_to IS NULL OR version_to > version_from"


def known_versions(versions: DataFrame, sources: DataFrame) -> DataFrame:
    return versions.join(sources.select("source_id", "ledger_label"), "source_id").select(
        "source_id", "ledger_label", "ledger_version", "created_on"
    )


def version_changes(content: DataFrame, sources: DataFrame, versions: DataFrame) -> DataFrame:
    """Postings opened and closed and the net amount, per version, account and commodity."""
    keys = ["source_id", "ledger_version", "ledger_account", "ledger_commodity"]
    per_version = (
        history_events(content, "ledger_account", "ledger_commodity")
        .groupBy(*keys)
        .agg(
            F.sum("opened").cast("bigint").alias("opened"),
            F.sum("closed").cast("bigint").alias("closed"),
            F.sum("signed_amount").cast(TOTAL).alias("net_amount"),
        )
    )
    return per_version.join(known_versions(versions, sources), ["source_id", "ledger_version"]).select(
        "ledger_label", "ledger_version", "created_on", "ledger_account", "ledger_commodity", "opened", "closed", "net_amount"
    )


def back_dated_changes(content: DataFrame, sources: DataFrame, versions: DataFrame) -> DataFrame:
    """Per version: rows opened or closed whose date lies in a month already ended at load time."""
    events = history_events(content, "ledger_account", "ledger_commodity", "ledger_date").filter(
        F.col("ledger_date").isNotNull()
    )
    known = known_versions(versions, sources)
    dated = events.join(known, ["source_id", "ledger_version"]).withColumn(
        "ledger_month", F.trunc("ledger_date", "month")
    )
    late = dated.filter(F.col("ledger_month") < F.trunc(utc_date(F.col("created_on")), "month"))
    return (
        late.groupBy("ledger_label", "ledger_version", "created_on", "ledger_month", "ledger_account", "ledger_commodity")
        .agg(
            F.sum("opened").cast("bigint").alias("opened"),
            F.sum("closed").cast("bigint").alias("closed"),
            F.sum("signed_amount").cast(TOTAL).alias("net_amount"),
        )
        .select(
            "ledger_label", "ledger_version", "created_on", "ledger_month", "ledger_account", "ledger_commodity",
            "opened", "closed", "net_amount",
        )
    )


def balance_history_by_version(content: DataFrame, sources: DataFrame, versions: DataFrame) -> DataFrame:
    """Balance and posting count per account and commodity after every version of each source."""
    keys = ["source_id", "ledger_account", "ledger_commodity"]
    events = history_events(content.filter(_EVER_LIVE), "ledger_account", "ledger_commodity")
    deltas = events.groupBy(*keys, "ledger_version").agg(
        F.sum(F.col("opened") - F.col("closed")).alias("d_rows"),
        F.sum("signed_amount").alias("d_amount"),
        F.sum(
            F.when(F.col("ledger_amount").isNull(), 0).otherwise(F.col("opened") - F.col("closed"))
        ).alias("d_amounts"),
    )
    known = known_versions(versions, sources)
    grid = deltas.select(*keys).distinct().join(known, "source_id")
    stacked = grid.select(
        *keys, "ledger_version", "ledger_label", "created_on", F.lit(True).alias("is_version"),
        F.lit(0).cast("bigint").alias("d_rows"), F.lit(None).cast(TOTAL).alias("d_amount"),
        F.lit(0).cast("bigint").alias("d_amounts"),
    ).unionByName(
        deltas.select(
            *keys, "ledger_version", F.lit(None).cast("string").alias("ledger_label"),
            F.lit(None).cast("timestamp").alias("created_on"), F.lit(False).alias("is_version"),
            F.col("d_rows").cast("bigint"), F.col("d_amount").cast(TOTAL), F.col("d_amounts").cast("bigint"),
        )
    )
    w = Window.partitionBy(*keys).orderBy("ledger_version").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = stacked.select(
        "*",
        F.sum("d_rows").over(w).alias("postings"),
        F.sum("d_amount").over(w).alias("balance_sum"),
        F.sum("d_amounts").over(w).alias("amounts"),
    )
    return running.filter(F.col("is_version") & (F.col("postings") > 0)).select(
        "ledger_label", "ledger_version", "created_on", "ledger_account", "ledger_commodity",
        F.when(F.col("amounts") > 0, F.col("balance_sum")).cast(TOTAL).alias("balance"),
        F.col("postings").cast("bigint").alias("postings"),
    )


def history_counts(content: DataFrame, versions: DataFrame) -> DataFrame:
    """For every version: postings of its source live just after it, and postings it retired."""
    deltas = (
        history_events(content.withColumn("ever_live", F.expr(_EVER_LIVE)), "ever_live")
        .groupBy("source_id", "ledger_version")
        .agg(
            F.sum(F.when(F.col("ever_live"), F.col("opened") - F.col("closed")).otherwise(0)).alias("d_rows"),
            F.sum("closed").alias("closed"),
        )
    )
    grid = versions.filter(F.col("source_id").isNotNull()).select("source_id", "ledger_version")
    stacked = grid.select(
        "source_id", "ledger_version", F.lit(True).alias("is_version"), F.lit(0).cast("bigint").alias("d_rows"),
        F.lit(0).cast("bigint").alias("closed"),
    ).unionByName(
        deltas.select(
            "source_id", "ledger_version", F.lit(False).alias("is_version"), F.col("d_rows").cast("bigint"),
            F.col("closed").cast("bigint"),
        )
    )
    w = Window.partitionBy("source_id").orderBy("ledger_version").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    peers = Window.partitionBy("source_id", "ledger_version")
    running = stacked.select(
        "*", F.sum("d_rows").over(w).alias("live_lines"), F.sum("closed").over(peers).alias("newly_obsolete")
    )
    return running.filter("is_version").select(
        "source_id", "ledger_version", F.col("live_lines").cast("bigint"), F.col("newly_obsolete").cast("bigint")
    )


_CONTENT_SQL = ", ".join(f"c.{c}" for c in CONTENT)

POSTINGS_AS_OF_VERSION_SQL = f"""
SELECT s.ledger_label, c.version_from, c.ledger_line, c.ledger_entry, {_CONTENT_SQL}
FROM ledger_content c JOIN ledger_sources s ON s.source_id = c.source_id
WHERE c.version_from <= (SELECT quantile_disc(ledger_version, 0.5) FROM ledger_versions)
  AND (c.version_to IS NULL OR c.version_to > (SELECT quantile_disc(ledger_version, 0.5) FROM ledger_versions))
"""

_AS_OF_TIME_SQL = f"""
SELECT s.ledger_label, c.version_from, c.ledger_line, c.ledger_entry, {_CONTENT_SQL}
FROM ledger_content c JOIN ledger_sources s ON s.source_id = c.source_id
JOIN (SELECT source_id, max(ledger_version) AS v FROM ledger_versions
      WHERE source_id IS NOT NULL AND created_on <= TIMESTAMPTZ '2021-01-01 00:00:00+00' GROUP BY source_id) a
  ON a.source_id = c.source_id
WHERE c.version_from <= a.v AND (c.version_to IS NULL OR c.version_to > a.v)
"""

POSTINGS_AS_OF_TIME_SQL = _AS_OF_TIME_SQL

MONTHLY_SUMMARY_AS_OF_TIME_SQL = f"""
SELECT ledger_label, CAST(date_trunc('month', ledger_date) AS DATE) AS ledger_month, ledger_account, ledger_commodity,
       CAST(sum(ledger_amount) AS DECIMAL(38,2)) AS ledger_amount, ledger_cleared, ledger_virtual
FROM ({_AS_OF_TIME_SQL}) p
GROUP BY ledger_label, ledger_month, ledger_account, ledger_commodity, ledger_cleared, ledger_virtual
"""

_EVENTS_SQL = """
SELECT source_id, version_from AS ledger_version, 1 AS opened, 0 AS closed, ledger_amount AS signed_amount,
       ledger_amount, ledger_account, ledger_commodity, ledger_date FROM ledger_content
UNION ALL
SELECT source_id, version_to, 0, 1, -ledger_amount, ledger_amount, ledger_account, ledger_commodity, ledger_date
FROM ledger_content WHERE version_to IS NOT NULL
"""

VERSION_CHANGES_SQL = f"""
SELECT s.ledger_label, v.ledger_version, v.created_on, e.ledger_account, e.ledger_commodity,
       CAST(sum(e.opened) AS BIGINT) AS opened, CAST(sum(e.closed) AS BIGINT) AS closed,
       CAST(sum(e.signed_amount) AS DECIMAL(38,2)) AS net_amount
FROM ({_EVENTS_SQL}) e
JOIN ledger_versions v ON v.source_id = e.source_id AND v.ledger_version = e.ledger_version
JOIN ledger_sources s ON s.source_id = v.source_id
GROUP BY s.ledger_label, v.ledger_version, v.created_on, e.ledger_account, e.ledger_commodity
"""

BACK_DATED_CHANGES_SQL = f"""
SELECT s.ledger_label, v.ledger_version, v.created_on, CAST(date_trunc('month', e.ledger_date) AS DATE) AS ledger_month,
       e.ledger_account, e.ledger_commodity,
       CAST(sum(e.opened) AS BIGINT) AS opened, CAST(sum(e.closed) AS BIGINT) AS closed,
       CAST(sum(e.signed_amount) AS DECIMAL(38,2)) AS net_amount
FROM ({_EVENTS_SQL}) e
JOIN ledger_versions v ON v.source_id = e.source_id AND v.ledger_version = e.ledger_version
JOIN ledger_sources s ON s.source_id = v.source_id
WHERE e.ledger_date IS NOT NULL
  AND date_trunc('month', e.ledger_date) < date_trunc('month', CAST(timezone('UTC', v.created_on) AS DATE))
GROUP BY ALL
"""

BALANCE_HISTORY_BY_VERSION_SQL = f"""
SELECT s.ledger_label, v.ledger_version, v.created_on, c.ledger_account, c.ledger_commodity,
       CAST(sum(c.ledger_amount) AS DECIMAL(38,2)) AS balance, count(*) AS postings
FROM ledger_versions v
JOIN ledger_sources s ON s.source_id = v.source_id
JOIN ledger_content c ON c.source_id = v.source_id AND c.version_from <= v.ledger_version
 AND (c.version_to IS NULL OR c.version_to > v.ledger_version)
GROUP BY s.ledger_label, v.ledger_version, v.created_on, c.ledger_account, c.ledger_commodity
"""

HISTORY_COUNTS_SQL = """
SELECT v.source_id, v.ledger_version,
  (SELECT count(*) FROM ledger_content c WHERE c.source_id = v.source_id AND c.version_from <= v.ledger_version
     AND (c.version_to IS NULL OR c.version_to > v.ledger_version)) AS live_lines,
  (SELECT count(*) FROM ledger_content c WHERE c.source_id = v.source_id AND c.version_to = v.ledger_version)
     AS newly_obsolete
FROM ledger_versions v WHERE v.source_id IS NOT NULL
"""
