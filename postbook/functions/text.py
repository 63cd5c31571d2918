"""Text expressions: notes, CSV rendering and row fingerprints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_line(c: Column) -> Column:
    """Every line break (CR LF, LF or CR) becomes the two characters backslash and n."""
    return F.regexp_replace(c, r"\r\n|\n|\r", r"\\n")


def posting_note(posting_note_col: Column, xact_note_col: Column) -> Column:
    """The posting's note unless NULL or empty, else the transaction's, else ''."""
    return F.coalesce(F.nullif(posting_note_col, F.lit("")), xact_note_col, F.lit(""))


def csv_field(c: Column) -> Column:
    """A fully quoted CSV field with inner quotes doubled; NULL is an empty unquoted field."""
    return F.when(c.isNull(), F.lit("")).otherwise(F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"')))


def csv_record(cols: Sequence[Column]) -> Column:
    """One CSV record (no terminator) of fully quoted fields."""
    return F.concat_ws(",", *[csv_field(c) for c in cols])


def row_hash(cols: Sequence[str], salt: str = "") -> Column:
    """A 64-bit hash of the values of `cols` in which NULL differs from every value.

    Spark's hash functions skip NULL arguments, so each value travels with its
    own NULL flag: ('a', NULL) and (NULL, 'a') hash differently.
    """
    parts: list[Column] = [F.lit(salt)] if salt else []
    for name in cols:
        parts.extend([F.col(name), F.col(name).isNull()])
    return F.xxhash64(*parts)
