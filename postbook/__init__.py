"""postbook: a versioned double-entry ledger warehouse on Spark DataFrames.

Repeated full snapshots of accounting postings are loaded from many sources,
compared with the live history (unmodified, moved, new, removed), and kept as
type-2 history with provenance and load statistics.  On that history the
package provides current and point-in-time views, monthly summaries, running
and fiscal-year balances, a calendar dimension, and detection of overlaps,
duplicates and transfers across sources.  Money is exact decimal throughout.
"""

from postbook.schemas import CONTENT

__all__ = ["CONTENT"]
