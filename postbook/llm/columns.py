"""Names for helper columns that do not clash with a caller's own."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_name(docs: DataFrame, wish: str) -> str:
    """`wish`, with as many leading underscores as it takes to be new in `docs`."""
    taken = {name.lower() for name in docs.columns}
    while wish.lower() in taken:
        wish = f"_{wish}"
    return wish
