"""Casting raw register text to typed postings, and quarantining what does not parse.

A snapshot with any unparseable field is held back whole: loading it without
the bad rows would count their postings as removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postbook.functions.parsing import flag, line_number, money, posting_date
from postbook.schemas import PARSED_FIELDS

# Parser of each raw field that must parse, and the typed column it fills.
PARSERS = {
    "tx_line": ("ledger_line", line_number),
    "tx_date": ("ledger_date", posting_date),
    "tx_amount": ("ledger_amount", money),
    "tx_cleared": ("ledger_cleared", flag),
    "tx_virtual": ("ledger_virtual", flag),
    "tx_cost": ("ledger_cost", money),
}

# Raw fields copied as they are.
COPIED = {
    "tx_payee": "ledger_payee",
    "tx_account": "ledger_account",
    "tx_commodity": "ledger_commodity",
    "tx_note": "ledger_note",
    "tx_code": "ledger_code",
}

TYPED_COLUMNS = [
    "ledger_line", "ledger_date", "ledger_payee", "ledger_account", "ledger_commodity", "ledger_amount",
    "ledger_cleared", "ledger_virtual", "ledger_note", "ledger_cost", "ledger_code",
]


def type_postings(raw: DataFrame, keep: tuple[str, ...] = ("ledger_label", "snapshot_seq", "export_file", "file_row")) -> DataFrame:
    """Typed postings with an `error` column naming the first raw field that does not parse.

    Fields are checked in the order tx_line, tx_date, tx_amount, tx_cleared,
    tx_virtual, tx_cost; a failing value is NULL.  Other text is copied exactly.
    """
    parsed = {out: fn(F.col(src)) for src, (out, fn) in PARSERS.items()}
    copied = {out: F.col(src) for src, out in COPIED.items()}
    typed = raw.select(*keep, *[parsed.get(c, copied.get(c)).alias(c) for c in TYPED_COLUMNS], *PARSED_FIELDS)
    error = F.lit(None).cast("string")
    for src in reversed(PARSED_FIELDS):
        out = PARSERS[src][0]
        error = F.when(F.col(out).isNull(), F.lit(src)).otherwise(error)
    return typed.select(*keep, *TYPED_COLUMNS, error.alias("error"))


def quarantine_bad_values(raw: DataFrame) -> DataFrame:
    """Every raw field that fails to parse: one row per row and failing column, with the stored text."""
    checks = [
        F.struct(F.lit(src).alias("column_name"), F.col(src).alias("raw_value"), fn(F.col(src)).isNull().alias("bad"))
        for src, (_, fn) in PARSERS.items()
    ]
    exploded = raw.select(
        "ledger_label", "snapshot_seq", "export_file", "file_row", F.explode(F.array(*checks)).alias("c")
    )
    return exploded.filter(F.col("c.bad")).select(
        "ledger_label", "snapshot_seq", "export_file", "file_row", "c.column_name", "c.raw_value"
    )


# Reference SQL (DuckDB dialect).  Typed register rows of every announced register snapshot.
_DECIMAL_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _money_sql(col: str) -> str:
    t = f"trim(trim({col}, '$'))"
    return f"CASE WHEN regexp_full_match({t}, '{_DECIMAL_RE}') THEN TRY_CAST({t} AS DECIMAL(14,2)) END"


def _flag_sql(col: str) -> str:
    t = f"lower(trim({col}))"
    return (
        f"CASE WHEN {t} IN ('true', 't', 'yes', 'y', 'on', '1') THEN true "
        f"WHEN {t} IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END"
    )


READ_REGISTER_SQL = """
SELECT s.ledger_label, s.snapshot_seq, r.export_file, r.file_row, r.tx_line, r.tx_date, r.tx_payee, r.tx_account,
       r.tx_commodity, r.tx_amount, r.tx_cleared, r.tx_virtual, r.tx_note, r.tx_cost, r.tx_code
FROM register_rows r
JOIN (SELECT snapshot_dir, min(ledger_label) AS ledger_label, min(snapshot_seq) AS snapshot_seq FROM export_manifests
      WHERE starts_with(snapshot_dir, 'exports/') GROUP BY snapshot_dir) s
  ON regexp_extract(r.export_file, '(?s)^(.*/)', 1) = s.snapshot_dir
"""

_PARSED_SQL = f"""
SELECT ledger_label, snapshot_seq, export_file, file_row, tx_line, tx_date, tx_amount, tx_cleared, tx_virtual, tx_cost,
  CASE WHEN regexp_full_match(trim(tx_line), '[+-]?[0-9]+') THEN TRY_CAST(trim(tx_line) AS BIGINT) END AS ledger_line,
  CASE WHEN regexp_full_match(trim(tx_date), '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}|[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       THEN TRY_CAST(replace(trim(tx_date), '/', '-') AS DATE) END AS ledger_date,
  tx_payee AS ledger_payee, tx_account AS ledger_account, tx_commodity AS ledger_commodity,
  {_money_sql('tx_amount')} AS ledger_amount,
  {_flag_sql('tx_cleared')} AS ledger_cleared,
  {_flag_sql('tx_virtual')} AS ledger_virtual,
  tx_note AS ledger_note,
  {_money_sql('tx_cost')} AS ledger_cost,
  tx_code AS ledger_code
FROM ({READ_REGISTER_SQL}) raw
"""

TYPE_POSTINGS_SQL = f"""
SELECT ledger_label, snapshot_seq, export_file, file_row, ledger_line, ledger_date, ledger_payee, ledger_account,
       ledger_commodity, ledger_amount, ledger_cleared, ledger_virtual, ledger_note, ledger_cost, ledger_code,
       CASE WHEN ledger_line IS NULL THEN 'tx_line' WHEN ledger_date IS NULL THEN 'tx_date'
            WHEN ledger_amount IS NULL THEN 'tx_amount' WHEN ledger_cleared IS NULL THEN 'tx_cleared'
            WHEN ledger_virtual IS NULL THEN 'tx_virtual' WHEN ledger_cost IS NULL THEN 'tx_cost' END AS error
FROM ({_PARSED_SQL}) p
"""

QUARANTINE_BAD_VALUES_SQL = f"""
SELECT ledger_label, snapshot_seq, export_file, file_row, column_name, raw_value FROM (
  SELECT ledger_label, snapshot_seq, export_file, file_row, 'tx_line' AS column_name, tx_line AS raw_value,
         ledger_line IS NULL AS bad FROM ({_PARSED_SQL}) a
  UNION ALL SELECT ledger_label, snapshot_seq, export_file, file_row, 'tx_date', tx_date, ledger_date IS NULL
         FROM ({_PARSED_SQL}) b
  UNION ALL SELECT ledger_label, snapshot_seq, export_file, file_row, 'tx_amount', tx_amount, ledger_amount IS NULL
         FROM ({_PARSED_SQL}) c
  UNION ALL SELECT ledger_label, snapshot_seq, export_file, file_row, 'tx_cleared', tx_cleared, ledger_cleared IS NULL
         FROM ({_PARSED_SQL}) d
  UNION ALL SELECT ledger_label, snapshot_seq, export_file, file_row, 'tx_virtual', tx_virtual, ledger_virtual IS NULL
         FROM ({_PARSED_SQL}) e
  UNION ALL SELECT ledger_label, snapshot_seq, export_file, file_row, 'tx_cost', tx_cost, ledger_cost IS NULL
         FROM ({_PARSED_SQL}) f
) q WHERE bad
"""
