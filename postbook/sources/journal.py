"""Structured journal snapshots flattened to the register's typed posting layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postbook.functions.text import one_line, posting_note
from postbook.operators.sequence import DEFAULT_HOT_ROWS, sequence_within
from postbook.schemas import BATCH_COLUMNS


def flatten_transactions(xacts: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS, max_rows: int | None = None) -> DataFrame:
    """One typed posting row per element of each transaction's postings array.

    Entries number a snapshot's postings 1..n by transaction line, then by the
    posting's position in its transaction.  The note falls back to the
    transaction's note and is put on one line; a NULL code becomes ''.
    """
    exploded = xacts.select(
        "ledger_label", "snapshot_seq", "xact_line", "xact_date", "payee", "code", "note",
        F.posexplode("postings").alias("_pos", "p"),
    )
    postings = exploded.select(
        "ledger_label",
        "snapshot_seq",
        "_pos",
        F.col("xact_line").alias("ledger_line"),
        F.col("xact_date").alias("ledger_date"),
        F.col("payee").alias("ledger_payee"),
        F.col("p.account").alias("ledger_account"),
        F.col("p.commodity").alias("ledger_commodity"),
        F.col("p.amount").alias("ledger_amount"),
        F.col("p.cleared").alias("ledger_cleared"),
        F.col("p.virtual").alias("ledger_virtual"),
        one_line(posting_note(F.col("p.note"), F.col("note"))).alias("ledger_note"),
        F.col("p.cost").alias("ledger_cost"),
        F.coalesce(F.col("code"), F.lit("")).alias("ledger_code"),
    )
    numbered = sequence_within(
        postings, ["ledger_label", "snapshot_seq"], ["ledger_line", "_pos"], "ledger_entry", hot_rows=hot_rows,
        max_rows=max_rows,
    )
    return numbered.select(*BATCH_COLUMNS)
