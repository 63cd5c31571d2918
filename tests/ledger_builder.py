"""Small hand-made ledger warehouses for tests."""

from __future__ import annotations

import datetime as dt
import os

from postbook.schemas import TABLE_SCHEMAS

T0 = dt.datetime(2016, 6, 1, 12, 0, 0)


def write_warehouse(spark, root: str, snapshots: list[tuple[str, int, list[tuple]]], journal=(), content=(),
                    sources=(), versions=(), metadata=(), org_links=()) -> str:
    """Write a warehouse folder: register snapshots given as (label, seq, raw rows of eleven fields)."""
    os.makedirs(root, exist_ok=True)
    register_rows, manifests = [], []
    for i, (label, seq, rows) in enumerate(snapshots):
        folder = f"exports/{label}/{seq:04d}/"
        for n, raw in enumerate(rows, start=1):
            register_rows.append((folder + "register.csv", n, *raw))
        arrived = T0 + dt.timedelta(days=i)
        manifests.append((folder, label, seq, arrived, arrived, "host", "user", f"/books/{label}.journal"))
    tables = {
        "register_rows": register_rows,
        "export_manifests": manifests,
        "journal_xacts": list(journal),
        "ledger_content": list(content),
        "ledger_sources": list(sources),
        "ledger_versions": list(versions),
        "ledger_metadata": list(metadata),
        "org_links": list(org_links),
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root
