"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from postbook.schemas import TABLE_SCHEMAS


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of `root` registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    import os

    for name in TABLE_SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    if not os.path.exists(os.path.join(root, "ledger_stats.parquet")):
        con.execute(
            "CREATE TABLE ledger_stats (source_id BIGINT, ledger_version BIGINT, stats_label VARCHAR, stats_value BIGINT)"
        )
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def assert_same(df, con, sql: str) -> None:
    """The Spark frame and the SQL result hold the same columns and the same multiset of rows."""
    names, expected = sql_rows(con, sql)
    assert list(df.columns) == names, (df.columns, names)
    got = spark_rows(df)
    cg, ce = Counter(got), Counter(expected)
    if cg != ce:
        missing = list((ce - cg).elements())[:5]
        extra = list((cg - ce).elements())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}")
