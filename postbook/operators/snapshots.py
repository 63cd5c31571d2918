"""Announced snapshots: their status, their typed postings, and per-snapshot profiles.

Snapshots come either as register exports (raw text, typed here) or as
structured journal transactions (flattened).  A snapshot can be loaded when it
has rows and every register field parses ('ok'); 'empty' and 'invalid'
snapshots are held back whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postbook.functions.stats import stat_value
from postbook.operators.sequence import DEFAULT_HOT_ROWS, sequence_within
from postbook.session import materialize
from postbook.operators.typing import READ_REGISTER_SQL, TYPE_POSTINGS_SQL, type_postings
from postbook.schemas import BATCH_COLUMNS, TOTAL
from postbook.sources.journal import flatten_transactions
from postbook.sources.register import announced_snapshots, read_register, snapshot_folder


@dataclass
class Inputs:
    """Raw inputs of a load: manifests, register rows, journal transactions and known sources."""

    manifests: DataFrame
    register_rows: DataFrame
    journal_xacts: DataFrame
    sources: DataFrame
    ok: DataFrame | None = None
    status: DataFrame | None = None  # stored result of `pending_snapshots`, if there is one

    @classmethod
    def from_warehouse(cls, w) -> "Inputs":
        return cls(w.export_manifests, w.register_rows, w.journal_xacts, w.ledger_sources)


def number_entries(raw: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS, max_rows: int | None = None) -> DataFrame:
    """Entry numbers 1..n per register snapshot in file order, across all of its files.

    Where the rows of every file are numbered 1, 2, ... a row's number follows from the rows in the files
    before its own, and no posting is shuffled.  Other rows are sorted and counted.
    """
    files = materialize(_file_sizes(raw), "file-sizes")
    if files.where("NOT coalesce(export_file IS NOT NULL AND first = 1 AND last = rows AND numbers = rows, false)").isEmpty() and (
        files.groupBy("export_file").count().where("count > 1").isEmpty()
    ):
        before = Window.partitionBy("ledger_label", "snapshot_seq").orderBy("export_file").rowsBetween(Window.unboundedPreceding, -1)
        starts = files.select("export_file", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_before"))
        return raw.join(F.broadcast(starts), "export_file").select(*raw.columns, (F.col("_before") + F.col("file_row")).cast("bigint").alias("ledger_entry"))
    return sequence_within(
        raw, ["ledger_label", "snapshot_seq"], ["export_file", "file_row"], "ledger_entry", hot_rows=hot_rows,
        max_rows=max_rows,
    )


def _file_sizes(raw: DataFrame) -> DataFrame:
    """Rows, lowest, highest and number of different row numbers of each file.

    Each run of 64 numbers has a bit for every number that occurs, which counts them exactly without sorting rows.
    """
    file = ["ledger_label", "snapshot_seq", "export_file"]
    bit = F.expr("shiftleft(1L, cast(file_row & 63 AS int))")
    parts = raw.groupBy(*file, F.shiftright("file_row", 6).alias("part")).agg(
        F.count("*").alias("rows"), F.min("file_row").alias("first"), F.max("file_row").alias("last"),
        F.bit_count(F.bit_or(bit)).alias("numbers"),
    )
    return parts.groupBy(*file).agg(
        F.sum("rows").alias("rows"), F.min("first").alias("first"), F.max("last").alias("last"), F.sum("numbers").alias("numbers"))


def typed_register(inputs: Inputs) -> DataFrame:
    """Typed register postings of every announced snapshot, with the parse error of each row."""
    return type_postings(read_register(inputs.register_rows, inputs.manifests))


def pending_snapshots(inputs: Inputs) -> DataFrame:
    """Every announced snapshot with its size and status: 'ok', 'empty' or 'invalid'."""
    snaps = announced_snapshots(inputs.manifests)
    file_counts = typed_register(inputs).groupBy("export_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("error").isNotNull()).alias("bad"))
    register_counts = file_counts.groupBy(snapshot_folder().alias("snapshot_dir")).agg(
        F.sum("rows").alias("_register_rows"), F.sum("bad").alias("_bad_rows"))
    journal_counts = inputs.journal_xacts.groupBy("ledger_label", "snapshot_seq").agg(
        F.sum(F.coalesce(F.size("postings"), F.lit(0))).alias("_journal_rows")
    )
    known = inputs.sources.select("ledger_label").distinct().withColumn("_known", F.lit(True))
    joined = (
        snaps.join(register_counts, "snapshot_dir", "left")
        .join(journal_counts, ["ledger_label", "snapshot_seq"], "left")
        .join(known, "ledger_label", "left")
    )
    row_count = F.when(
        F.col("kind") == "register", F.coalesce(F.col("_register_rows"), F.lit(0))
    ).otherwise(F.coalesce(F.col("_journal_rows"), F.lit(0)))
    later = Window.partitionBy("ledger_label").orderBy(F.col("snapshot_seq").desc()).rangeBetween(
        Window.unboundedPreceding, -1
    )
    return joined.select(
        "snapshot_dir",
        "ledger_label",
        "snapshot_seq",
        "kind",
        F.col("announcements").cast("bigint").alias("announcements"),
        row_count.cast("bigint").alias("row_count"),
        F.when(row_count == 0, F.lit("empty"))
        .when((F.col("kind") == "register") & (F.col("_bad_rows") > 0), F.lit("invalid"))
        .otherwise(F.lit("ok"))
        .alias("status"),
        F.col("_known").isNull().alias("is_new"),
        "first_arrived",
        F.coalesce(F.min("first_arrived").over(later) < F.col("first_arrived"), F.lit(False)).alias("arrived_late"),
    )


def ok_snapshots(inputs: Inputs) -> DataFrame:
    """Snapshots that can be loaded, with their manifest details (one row per snapshot).

    The table has one row per snapshot and feeds several later steps, so it is
    computed once and written to the shared folder.
    """
    if inputs.ok is None:
        snaps = announced_snapshots(inputs.manifests).select("snapshot_dir", "hostname", "user_name", "journal_file")
        if inputs.status is not None:
            return inputs.status.filter(F.col("status") == "ok").join(snaps, "snapshot_dir")
        inputs.ok = materialize(pending_snapshots(inputs).filter(F.col("status") == "ok").join(snaps, "snapshot_dir"))
    return inputs.ok


def snapshot_postings(
    inputs: Inputs, snapshots: DataFrame | None = None, hot_rows: int = DEFAULT_HOT_ROWS, max_rows: int | None = None
) -> DataFrame:
    """Typed postings (BATCH_COLUMNS) of the given snapshots, by default of every 'ok' snapshot.

    `snapshots` needs columns ledger_label, snapshot_seq and kind.  Register
    rows are numbered in file order; journal postings by line and position.
    `max_rows` bounds the rows of any one snapshot when known (see
    `sequence_within`).
    """
    if snapshots is None:
        snapshots = ok_snapshots(inputs)
    if max_rows is None and "row_count" in snapshots.columns:
        max_rows = snapshots.agg(F.max("row_count")).first()[0] or 0
    keys = snapshots.select("ledger_label", "snapshot_seq", "kind").distinct()
    reg_keys = keys.filter(F.col("kind") == "register").drop("kind")
    jrn_keys = keys.filter(F.col("kind") == "journal").drop("kind")
    reg = read_register(inputs.register_rows, inputs.manifests).join(F.broadcast(reg_keys), ["ledger_label", "snapshot_seq"])
    typed = type_postings(reg)
    numbered = number_entries(typed, hot_rows=hot_rows, max_rows=max_rows).select(*BATCH_COLUMNS)
    journal = flatten_transactions(
        inputs.journal_xacts.join(F.broadcast(jrn_keys), ["ledger_label", "snapshot_seq"]), hot_rows=hot_rows, max_rows=max_rows
    )
    return numbered.unionByName(journal)


def next_snapshots(inputs: Inputs) -> DataFrame:
    """Each label's next snapshot: its 'ok' snapshot with the lowest sequence (one row per label)."""
    ok = ok_snapshots(inputs)
    first = ok.groupBy("ledger_label").agg(F.min("snapshot_seq").alias("snapshot_seq"))
    return ok.join(first, ["ledger_label", "snapshot_seq"])


def batch_profile(postings: DataFrame) -> DataFrame:
    """Rows and exact distinct non-NULL accounts per snapshot."""
    return postings.groupBy("ledger_label", "snapshot_seq").agg(
        F.count(F.lit(1)).alias("batch_lines"), F.count_distinct("ledger_account").alias("unique_accounts")
    )


def approx_batch_profile(postings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an estimated distinct account count (HyperLogLog++) per snapshot."""
    return postings.groupBy("ledger_label", "snapshot_seq").agg(
        F.count(F.lit(1)).alias("batch_lines"),
        F.approx_count_distinct("ledger_account", rsd).cast("double").alias("approx_unique_accounts"),
    )


def debit_credit_totals(postings: DataFrame) -> DataFrame:
    """Sums of positive and of negative amounts per snapshot, exact and rounded to whole units."""
    amt = F.col("ledger_amount")
    sums = postings.groupBy("ledger_label", "snapshot_seq").agg(
        F.sum(F.when(amt > 0, amt)).cast(TOTAL).alias("sum_debits"),
        F.sum(F.when(amt < 0, amt)).cast(TOTAL).alias("sum_credits"),
    )
    return sums.select(
        "ledger_label", "snapshot_seq", "sum_debits", "sum_credits",
        stat_value(F.col("sum_debits")).alias("debits_rounded"),
        stat_value(F.col("sum_credits")).alias("credits_rounded"),
    )


def unbalanced_transactions(postings: DataFrame, content: DataFrame, sources: DataFrame) -> DataFrame:
    """Transactions whose amounts do not sum to zero per commodity, in waiting snapshots and live history."""
    live = (
        content.filter(F.col("version_to").isNull())
        .join(sources.select("source_id", "ledger_label"), "source_id")
        .select("ledger_label", F.lit(None).cast("bigint").alias("snapshot_seq"), "ledger_line", "ledger_commodity", "ledger_amount")
    )
    waiting = postings.select("ledger_label", "snapshot_seq", "ledger_line", "ledger_commodity", "ledger_amount")
    sums = (
        waiting.unionByName(live)
        .groupBy("ledger_label", "snapshot_seq", "ledger_line", "ledger_commodity")
        .agg(F.sum("ledger_amount").cast(TOTAL).alias("imbalance"), F.count(F.lit(1)).alias("postings"))
    )
    return sums.filter(F.col("imbalance") != 0)


def register_sources(inputs: Inputs, load_time) -> DataFrame:
    """The sources table plus one row per label with an 'ok' snapshot that it does not know yet.

    New ids continue from the highest existing id, in code-point order of label.
    """
    sources = inputs.sources
    candidates = ok_snapshots(inputs).select("ledger_label").distinct()
    new = candidates.join(sources.select("ledger_label"), "ledger_label", "left_anti")
    top = sources.agg(F.max("source_id")).first()[0] or 0
    numbered = new.withColumn("_rank", F.row_number().over(Window.orderBy("ledger_label")))
    added = numbered.select(
        (F.lit(top) + F.col("_rank")).cast("bigint").alias("source_id"),
        "ledger_label",
        F.lit(load_time).cast("timestamp").alias("first_loaded"),
    )
    return sources.select("source_id", "ledger_label", "first_loaded").unionByName(added)


def resolve_source_ids(postings: DataFrame, sources: DataFrame) -> DataFrame:
    """Source id of every posting, looked up by exact label."""
    return postings.join(sources.select("ledger_label", "source_id"), "ledger_label")


def stale_sources(manifests: DataFrame, sources: DataFrame, moment: Column, max_age: int) -> DataFrame:
    """Labels whose newest announced snapshot is more than `max_age` days older than `moment`.

    The newest snapshot has the label's highest sequence; its age counts from its latest export
    time, or from its first arrival where no manifest states one.  Known sources that never
    announced a snapshot are listed too, without an age.
    """
    announced = manifests.groupBy("ledger_label", "snapshot_seq").agg(
        F.coalesce(F.max("exported_at"), F.min("arrived_at")).alias("last_exported")
    )
    newest = announced.groupBy("ledger_label").agg(
        F.max("snapshot_seq").alias("snapshot_seq"), F.max_by("last_exported", "snapshot_seq").alias("last_exported")
    )
    known = sources.select("ledger_label", F.lit(True).alias("is_loaded"))
    day = 24 * 60 * 60 * 1_000_000
    age = F.unix_micros(moment) - F.unix_micros("last_exported")
    return newest.join(known, "ledger_label", "full").where((age > max_age * day) | F.col("last_exported").isNull()).select(
        "ledger_label",
        F.col("snapshot_seq").cast("long").alias("snapshot_seq"),
        "last_exported",
        F.floor(age / day).cast("int").alias("age_days"),
        F.coalesce("is_loaded", F.lit(False)).alias("is_loaded"),
    )


def source_status(inputs: Inputs, versions: DataFrame, content: DataFrame) -> DataFrame:
    """One status line per label known to the store or announced in a manifest."""
    sources = inputs.sources
    labels = sources.select("ledger_label").unionByName(inputs.manifests.select("ledger_label")).distinct()
    per_version = versions.filter(F.col("source_id").isNotNull()).groupBy("source_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max("ledger_version").alias("last_version"),
        F.max_by("created_on", "ledger_version").alias("last_created_on"),
    )
    live = content.filter(F.col("version_to").isNull()).groupBy("source_id").agg(F.count(F.lit(1)).alias("_live"))
    pend = pending_snapshots(inputs).groupBy("ledger_label").agg(
        F.count(F.lit(1)).alias("pending"), F.count_if(F.col("status") == "ok").alias("pending_ok")
    )
    src = sources.select("source_id", "ledger_label", "first_loaded")
    return (
        labels.join(src, "ledger_label", "left")
        .join(per_version, "source_id", "left")
        .join(live, "source_id", "left")
        .join(pend, "ledger_label", "left")
        .select(
            "ledger_label",
            "source_id",
            "first_loaded",
            F.coalesce(F.col("versions"), F.lit(0)).cast("bigint").alias("versions"),
            "last_version",
            "last_created_on",
            F.coalesce(F.col("_live"), F.lit(0)).cast("bigint").alias("live_postings"),
            F.coalesce(F.col("pending"), F.lit(0)).cast("bigint").alias("pending"),
            F.coalesce(F.col("pending_ok"), F.lit(0)).cast("bigint").alias("pending_ok"),
        )
    )


# Reference SQL (DuckDB dialect) over the raw tables registered under their names.


ANNOUNCED_SQL = """
SELECT snapshot_dir, min(ledger_label) AS ledger_label, min(snapshot_seq) AS snapshot_seq, count(*) AS announcements,
       min(arrived_at) AS first_arrived,
       CASE WHEN starts_with(snapshot_dir, 'exports/') THEN 'register' ELSE 'journal' END AS kind
FROM export_manifests GROUP BY snapshot_dir
"""

PENDING_SNAPSHOTS_SQL = f"""
WITH a AS ({ANNOUNCED_SQL}),
 reg AS (SELECT regexp_extract(export_file, '(?s)^(.*/)', 1) AS snapshot_dir, count(*) AS n, count(error) AS bad
         FROM ({TYPE_POSTINGS_SQL}) t GROUP BY 1),
 jr AS (SELECT ledger_label, snapshot_seq, sum(coalesce(len(postings), 0)) AS n FROM journal_xacts GROUP BY 1, 2),
 c AS (
  SELECT a.*, CASE WHEN kind = 'register' THEN coalesce(reg.n, 0) ELSE coalesce(jr.n, 0) END AS row_count,
         coalesce(reg.bad, 0) AS bad
  FROM a LEFT JOIN reg ON reg.snapshot_dir = a.snapshot_dir
  LEFT JOIN jr ON jr.ledger_label = a.ledger_label AND jr.snapshot_seq = a.snapshot_seq
 )
SELECT snapshot_dir, ledger_label, snapshot_seq, kind, CAST(announcements AS BIGINT) AS announcements,
       CAST(row_count AS BIGINT) AS row_count,
       CASE WHEN row_count = 0 THEN 'empty' WHEN kind = 'register' AND bad > 0 THEN 'invalid' ELSE 'ok' END AS status,
       ledger_label NOT IN (SELECT ledger_label FROM ledger_sources WHERE ledger_label IS NOT NULL) AS is_new,
       first_arrived,
       coalesce((SELECT min(c2.first_arrived) FROM c c2 WHERE c2.ledger_label = c.ledger_label
                 AND c2.snapshot_seq > c.snapshot_seq) < first_arrived, false) AS arrived_late
FROM c
"""

NUMBER_ENTRIES_SQL = f"""
SELECT ledger_label, snapshot_seq, export_file, file_row,
       row_number() OVER (PARTITION BY ledger_label, snapshot_seq ORDER BY export_file, file_row) AS ledger_entry
FROM ({READ_REGISTER_SQL}) r
"""

FLATTEN_TRANSACTIONS_SQL = """
WITH e AS (
  SELECT j.ledger_label, j.snapshot_seq, j.xact_line, j.xact_date, j.payee, j.code, j.note, i,
         j.postings[i + 1] AS p
  FROM journal_xacts j, range(len(j.postings)) r(i) WHERE j.postings IS NOT NULL
)
SELECT ledger_label, snapshot_seq, xact_line AS ledger_line,
       row_number() OVER (PARTITION BY ledger_label, snapshot_seq ORDER BY xact_line, i) AS ledger_entry,
       xact_date AS ledger_date, payee AS ledger_payee, p.account AS ledger_account, p.commodity AS ledger_commodity,
       p.amount AS ledger_amount, p.cleared AS ledger_cleared, p.virtual AS ledger_virtual,
       regexp_replace(coalesce(nullif(p.note, ''), note, ''), '\\r\\n|\\n|\\r', '\\\\n', 'g') AS ledger_note,
       p.cost AS ledger_cost, coalesce(code, '') AS ledger_code
FROM e
"""

OK_POSTINGS_SQL = f"""
WITH ok AS (SELECT snapshot_dir, ledger_label, snapshot_seq, kind FROM ({PENDING_SNAPSHOTS_SQL}) p WHERE status = 'ok')
SELECT t.ledger_label, t.snapshot_seq, t.ledger_line,
       row_number() OVER (PARTITION BY t.ledger_label, t.snapshot_seq ORDER BY t.export_file, t.file_row) AS ledger_entry,
       t.ledger_date, t.ledger_payee, t.ledger_account, t.ledger_commodity, t.ledger_amount, t.ledger_cleared,
       t.ledger_virtual, t.ledger_note, t.ledger_cost, t.ledger_code
FROM ({TYPE_POSTINGS_SQL}) t JOIN ok ON ok.snapshot_dir = regexp_extract(t.export_file, '(?s)^(.*/)', 1)
UNION ALL
SELECT f.* FROM ({FLATTEN_TRANSACTIONS_SQL}) f
JOIN ok ON ok.kind = 'journal' AND ok.ledger_label = f.ledger_label AND ok.snapshot_seq = f.snapshot_seq
"""

BATCH_PROFILE_SQL = f"""
SELECT ledger_label, snapshot_seq, count(*) AS batch_lines, count(DISTINCT ledger_account) AS unique_accounts
FROM ({OK_POSTINGS_SQL}) b GROUP BY 1, 2
"""

DEBIT_CREDIT_TOTALS_SQL = f"""
WITH s AS (
  SELECT ledger_label, snapshot_seq,
         CAST(sum(CASE WHEN ledger_amount > 0 THEN ledger_amount END) AS DECIMAL(38,2)) AS sum_debits,
         CAST(sum(CASE WHEN ledger_amount < 0 THEN ledger_amount END) AS DECIMAL(38,2)) AS sum_credits
  FROM ({OK_POSTINGS_SQL}) b GROUP BY 1, 2
)
SELECT ledger_label, snapshot_seq, sum_debits, sum_credits, CAST(round(sum_debits, 0) AS BIGINT) AS debits_rounded,
       CAST(round(sum_credits, 0) AS BIGINT) AS credits_rounded
FROM s
"""

UNBALANCED_TRANSACTIONS_SQL = f"""
WITH u AS (
  SELECT ledger_label, snapshot_seq, ledger_line, ledger_commodity, ledger_amount FROM ({OK_POSTINGS_SQL}) b
  UNION ALL
  SELECT s.ledger_label, NULL, c.ledger_line, c.ledger_commodity, c.ledger_amount
  FROM ledger_content c JOIN ledger_sources s ON s.source_id = c.source_id WHERE c.version_to IS NULL
)
SELECT ledger_label, CAST(snapshot_seq AS BIGINT) AS snapshot_seq, ledger_line, ledger_commodity,
       CAST(sum(ledger_amount) AS DECIMAL(38,2)) AS imbalance, count(*) AS postings
FROM u GROUP BY ledger_label, snapshot_seq, ledger_line, ledger_commodity HAVING sum(ledger_amount) <> 0
"""

REGISTER_SOURCES_SQL = f"""
WITH new AS (
  SELECT DISTINCT ledger_label FROM ({PENDING_SNAPSHOTS_SQL}) p
  WHERE status = 'ok' AND ledger_label NOT IN (SELECT ledger_label FROM ledger_sources WHERE ledger_label IS NOT NULL)
)
SELECT source_id, ledger_label, first_loaded FROM ledger_sources
UNION ALL
SELECT CAST((SELECT coalesce(max(source_id), 0) FROM ledger_sources)
            + row_number() OVER (ORDER BY ledger_label COLLATE "binary") AS BIGINT),
       ledger_label, TIMESTAMPTZ '2026-01-01 00:00:00+00'
FROM new
"""

RESOLVE_SOURCE_IDS_SQL = f"""
SELECT b.ledger_label, b.snapshot_seq, b.ledger_entry, s.source_id
FROM ({OK_POSTINGS_SQL}) b JOIN ({REGISTER_SOURCES_SQL}) s ON s.ledger_label = b.ledger_label
"""

SOURCE_STATUS_SQL = f"""
WITH labels AS (SELECT ledger_label FROM ledger_sources UNION SELECT ledger_label FROM export_manifests),
 v AS (SELECT source_id, count(*) AS versions, max(ledger_version) AS last_version,
              arg_max(created_on, ledger_version) AS last_created_on
       FROM ledger_versions WHERE source_id IS NOT NULL GROUP BY 1),
 l AS (SELECT source_id, count(*) AS live FROM ledger_content WHERE version_to IS NULL GROUP BY 1),
 p AS (SELECT ledger_label, count(*) AS pending, count(*) FILTER (WHERE status = 'ok') AS pending_ok
       FROM ({PENDING_SNAPSHOTS_SQL}) x GROUP BY 1)
SELECT labels.ledger_label, s.source_id, s.first_loaded, CAST(coalesce(v.versions, 0) AS BIGINT) AS versions,
       v.last_version, v.last_created_on, CAST(coalesce(l.live, 0) AS BIGINT) AS live_postings,
       CAST(coalesce(p.pending, 0) AS BIGINT) AS pending, CAST(coalesce(p.pending_ok, 0) AS BIGINT) AS pending_ok
FROM labels LEFT JOIN ledger_sources s ON s.ledger_label = labels.ledger_label
LEFT JOIN v ON v.source_id = s.source_id LEFT JOIN l ON l.source_id = s.source_id
LEFT JOIN p ON p.ledger_label = labels.ledger_label
"""

STREAM_MANIFEST_DEDUP_SQL = f"""
WITH a AS ({ANNOUNCED_SQL})
SELECT snapshot_dir, ledger_label, snapshot_seq, first_arrived, CAST(announcements AS BIGINT) AS announcements,
       coalesce((SELECT min(b.first_arrived) FROM a b WHERE b.ledger_label = a.ledger_label
                 AND b.snapshot_seq > a.snapshot_seq) < first_arrived, false) AS arrived_late
FROM a
"""
