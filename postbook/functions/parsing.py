"""Parsing of raw register text into typed posting values.

Each parser returns NULL for text that does not parse, so that callers can
flag the failing field instead of failing the whole job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postbook.schemas import MONEY

# A base-10 integer with an optional sign.
_INTEGER = r"^[+-]?[0-9]+$"
# A decimal number: optional sign, digits, optional fraction, optional exponent.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# yyyy/MM/dd or yyyy-MM-dd, one separator throughout.
_DATE = r"^[0-9]{4}([/-])[0-9]{2}\1[0-9]{2}$"

# Accepted spellings of booleans, compared case-insensitively.
TRUE_WORDS = ["true", "t", "yes", "y", "on", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "off", "0"]


def _blank_trimmed(c: Column) -> Column:
    return F.trim(c)


def line_number(c: Column) -> Column:
    """Transaction line: a base-10 integer, surrounding blanks allowed."""
    t = _blank_trimmed(c)
    return F.when(t.rlike(_INTEGER), t.try_cast("bigint"))


def posting_date(c: Column) -> Column:
    """Posting date written yyyy/MM/dd or yyyy-MM-dd, naming a real day."""
    t = _blank_trimmed(c)
    return F.when(t.rlike(_DATE), F.replace(t, F.lit("/"), F.lit("-")).try_cast("date"))


def money(c: Column) -> Column:
    """Amount or cost: '$' stripped from both ends, rounded half away from zero to cents.

    Text such as '$1,234.00', '-$12.00', '10 EUR' or '' does not parse, and
    neither does a value too wide for decimal(14,2).
    """
    t = _blank_trimmed(F.btrim(c, F.lit("$")))
    return F.when(t.rlike(_DECIMAL), t.try_cast(MONEY))


def flag(c: Column) -> Column:
    """Cleared or virtual flag in any case: true/t/yes/y/on/1 or false/f/no/n/off/0."""
    t = F.lower(_blank_trimmed(c))
    return F.when(t.isin(TRUE_WORDS), F.lit(True)).when(t.isin(FALSE_WORDS), F.lit(False))
