"""Cross-source analysis of the latest ledger: overlaps, consolidation, similarity, duplicates.

Postings compare by CONTENT with NULL equal to NULL.  Every operator first
collapses postings to one row per (label, CONTENT) with a count, a combine
that Spark performs partially before the shuffle, so a posting repeated many
times does not travel many times.  Pairs of labels are formed only within a
CONTENT (or sketch value) shared by them: at most one row per label there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postbook.functions.text import row_hash
from postbook.operators.reports import LATEST_VERSIONS_SQL, monthly_summary
from postbook.operators.sequence import DEFAULT_HOT_ROWS, sequence_within
from postbook.schemas import CONTENT, TOTAL
from postbook.session import materialize

# Buckets of the one-permutation MinHash sketch of each label's postings.
SKETCH_BUCKETS = 1024
# Estimated Jaccard at or above which a pair of labels is listed.
LIST_THRESHOLD = 0.11


def _same(a: str, b: str, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return cond


def content_counts(latest: DataFrame) -> DataFrame:
    """Live rows per (label, CONTENT)."""
    return latest.groupBy("ledger_label", *CONTENT).agg(F.count(F.lit(1)).alias("n"))


def find_overlaps(latest: DataFrame) -> DataFrame:
    """CONTENT live under two or more labels, with its sorted labels and total rows."""
    per = content_counts(latest)
    return (
        per.groupBy(*CONTENT)
        .agg(
            F.array_sort(F.collect_list("ledger_label")).alias("labels"),
            F.count(F.lit(1)).cast("int").alias("n_labels"),
            F.sum("n").cast("bigint").alias("n_rows"),
        )
        .filter(F.col("n_labels") >= 2)
    )


def source_priority(sources: DataFrame) -> DataFrame:
    """Rank of each label: earliest first loaded first, ties by label."""
    w = Window.orderBy(F.col("first_loaded").asc_nulls_last(), "ledger_label")
    return sources.select("ledger_label", F.row_number().over(w).alias("priority"))


def consolidate_sources(latest: DataFrame, sources: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """One ledger from all sources: cross-source copies dropped, repeats within a source kept.

    Within each label, rows of equal CONTENT are numbered 1..k by (line,
    entry); for each CONTENT and number i only the row of the highest-priority
    label that has an i-th copy is kept.  `latest` needs ``version_from`` to
    break ties between rows of equal line and entry.

    Only postings that live under two or more labels are numbered; all others pass through.
    """
    per_label = content_counts(latest)
    shared = materialize(
        per_label.groupBy(*CONTENT).agg(F.min("ledger_label").alias("low"), F.max("ledger_label").alias("high"))
        .where("low < high").select(*CONTENT), "shared-postings")
    alone = latest.alias("r").join(shared.alias("s"), _same("r", "s", CONTENT), "left_anti")
    common = latest.alias("r").join(shared.alias("s"), _same("r", "s", CONTENT), "left_semi")
    return alone.select("ledger_label", "ledger_line", "ledger_entry", *CONTENT).unionByName(_first_copies(common, sources, hot_rows))


def _first_copies(latest: DataFrame, sources: DataFrame, hot_rows: int) -> DataFrame:
    """The i-th copy of each posting from the label of highest priority that has one."""
    numbered = sequence_within(
        latest, ["ledger_label", *CONTENT], ["ledger_line", "ledger_entry", "version_from"], "_copy", hot_rows=hot_rows
    )
    counts = content_counts(latest).join(source_priority(sources), "ledger_label")
    ahead = Window.partitionBy(*CONTENT).orderBy("priority").rowsBetween(Window.unboundedPreceding, -1)
    covered = counts.select("ledger_label", *CONTENT, F.coalesce(F.max("n").over(ahead), F.lit(0)).alias("_covered"))
    kept = numbered.alias("r").join(
        covered.alias("c"), (F.col("r.ledger_label") == F.col("c.ledger_label")) & _same("r", "c", CONTENT)
    )
    return kept.filter(F.col("r._copy") > F.col("c._covered")).select(
        "r.ledger_label", "r.ledger_line", "r.ledger_entry", *[F.col(f"r.{c}") for c in CONTENT]
    )


def consolidated_monthly_summary(consolidated: DataFrame) -> DataFrame:
    """Monthly sums of the consolidated ledger, across labels."""
    return monthly_summary(consolidated, by_label=False)


def source_overlap_similarity(latest: DataFrame) -> DataFrame:
    """Multiset Jaccard similarity of every pair of labels sharing live CONTENT."""
    per = content_counts(latest)
    rows = per.groupBy("ledger_label").agg(F.sum("n").alias("rows"))
    shared_content = per.groupBy(*CONTENT).agg(F.count(F.lit(1)).alias("_labels")).filter(F.col("_labels") > 1)
    sh = per.alias("p").join(shared_content.alias("s"), _same("p", "s", CONTENT), "left_semi")
    pairs = sh.alias("a").join(
        sh.alias("b"), _same("a", "b", CONTENT) & (F.col("a.ledger_label") < F.col("b.ledger_label"))
    )
    shared = pairs.groupBy(F.col("a.ledger_label").alias("label_a"), F.col("b.ledger_label").alias("label_b")).agg(
        F.sum(F.least(F.col("a.n"), F.col("b.n"))).cast("bigint").alias("shared")
    )
    ra = rows.select(F.col("ledger_label").alias("label_a"), F.col("rows").cast("bigint").alias("rows_a"))
    rb = rows.select(F.col("ledger_label").alias("label_b"), F.col("rows").cast("bigint").alias("rows_b"))
    out = shared.join(ra, "label_a").join(rb, "label_b")
    return out.select(
        "label_a", "label_b", "shared", "rows_a", "rows_b",
        (F.col("shared") / (F.col("rows_a") + F.col("rows_b") - F.col("shared"))).cast("double").alias("jaccard"),
    )


def label_sketches(latest: DataFrame, buckets: int = SKETCH_BUCKETS, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """One-permutation MinHash sketch of each label's multiset of postings.

    Each live row becomes the element (CONTENT, copy number), hashed once;
    the hash picks a bucket, and each label keeps the smallest hash per
    bucket: a partially aggregated group-by, at most `buckets` rows per label.
    """
    numbered = sequence_within(
        latest, ["ledger_label", *CONTENT], ["ledger_line", "ledger_entry", "version_from"], "_copy", hot_rows=hot_rows
    )
    h = F.xxhash64(row_hash(CONTENT), F.col("_copy"))
    return (
        numbered.select("ledger_label", h.alias("h"))
        .groupBy("ledger_label", F.pmod(F.col("h"), F.lit(buckets)).alias("bucket"))
        .agg(F.min("h").alias("h"))
    )


def approx_source_similarity(
    latest: DataFrame, buckets: int = SKETCH_BUCKETS, threshold: float = LIST_THRESHOLD, hot_rows: int = DEFAULT_HOT_ROWS
) -> DataFrame:
    """Estimated Jaccard similarity of label pairs, listing pairs estimated at or above `threshold`.

    Candidate pairs share at least one (bucket, minimum) of their sketches;
    the estimate is the share of equal minima among buckets filled in either
    sketch.  No pass compares postings pairwise.
    """
    sk = label_sketches(latest, buckets, hot_rows)
    matches = (
        sk.alias("a")
        .join(
            sk.alias("b"),
            (F.col("a.bucket") == F.col("b.bucket"))
            & (F.col("a.h") == F.col("b.h"))
            & (F.col("a.ledger_label") < F.col("b.ledger_label")),
        )
        .groupBy(F.col("a.ledger_label").alias("label_a"), F.col("b.ledger_label").alias("label_b"))
        .agg(F.count(F.lit(1)).alias("equal"))
    )
    filled = sk.groupBy("ledger_label").agg(F.count(F.lit(1)).alias("filled"))
    a = sk.select(F.col("ledger_label").alias("label_a"), "bucket")
    b = sk.select(F.col("ledger_label").alias("label_b"), "bucket")
    both = (
        matches.select("label_a", "label_b")
        .join(a, "label_a")
        .join(b, ["label_b", "bucket"])
        .groupBy("label_a", "label_b")
        .agg(F.count(F.lit(1)).alias("both"))
    )
    fa = filled.select(F.col("ledger_label").alias("label_a"), F.col("filled").alias("fa"))
    fb = filled.select(F.col("ledger_label").alias("label_b"), F.col("filled").alias("fb"))
    est = (
        matches.join(both, ["label_a", "label_b"])
        .join(fa, "label_a")
        .join(fb, "label_b")
        .select("label_a", "label_b", (F.col("equal") / (F.col("fa") + F.col("fb") - F.col("both"))).alias("jaccard"))
    )
    return est.filter(F.col("jaccard") >= threshold).select("label_a", "label_b", F.col("jaccard").cast("double"))


def duplicate_transactions(latest: DataFrame) -> DataFrame:
    """Transactions entered twice within a label: same multiset of postings at another line.

    A transaction (label, line) is fingerprinted by its posting count and two
    independent sums of 64-bit row hashes (an order-independent multiset
    hash, summed as exact decimals), so no transaction's rows are gathered
    in one place.  Each transaction with an equal fingerprint at a lower line
    is listed with that lowest line.
    """
    amt = F.col("ledger_amount")
    tx = latest.groupBy("ledger_label", "ledger_line").agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum(row_hash(CONTENT, "a").cast("decimal(20,0)")).alias("_h1"),
        F.sum(row_hash(CONTENT, "b").cast("decimal(20,0)")).alias("_h2"),
        F.sum(F.when(amt > 0, amt)).cast(TOTAL).alias("debit_total"),
    )
    fingerprint = ["ledger_label", "postings", "_h1", "_h2"]
    originals = tx.groupBy(*fingerprint).agg(F.min("ledger_line").alias("original_line"))
    return (
        tx.join(originals, fingerprint)
        .filter(F.col("ledger_line") > F.col("original_line"))
        .select("ledger_label", "ledger_line", "original_line", F.col("postings").cast("bigint"), "debit_total")
    )


# Reference SQL (DuckDB dialect).

_C = ", ".join(CONTENT)
_SAME = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in CONTENT)

LATEST_WITH_KEY_SQL = f"""
SELECT s.ledger_label, c.version_from, c.ledger_line, c.ledger_entry, {", ".join("c." + c for c in CONTENT)}
FROM ledger_content c JOIN ledger_sources s ON s.source_id = c.source_id
WHERE c.version_to IS NULL AND c.source_id IN (SELECT source_id FROM ({LATEST_VERSIONS_SQL}) v)
"""

FIND_OVERLAPS_SQL = f"""
WITH per AS (SELECT ledger_label, {_C}, count(*) AS n FROM ({LATEST_WITH_KEY_SQL}) l GROUP BY ALL)
SELECT {_C}, list_sort(list(ledger_label)) AS labels, CAST(count(*) AS INTEGER) AS n_labels,
       CAST(sum(n) AS BIGINT) AS n_rows
FROM per GROUP BY {_C} HAVING count(*) >= 2
"""

CONSOLIDATE_SOURCES_SQL = f"""
WITH n AS (SELECT *, row_number() OVER (PARTITION BY ledger_label, {_C}
                                        ORDER BY ledger_line, ledger_entry, version_from) AS k
           FROM ({LATEST_WITH_KEY_SQL}) l),
 pr AS (SELECT ledger_label, row_number() OVER (ORDER BY first_loaded ASC NULLS LAST, ledger_label) AS priority
        FROM ledger_sources),
 np AS (SELECT n.*, pr.priority FROM n JOIN pr ON pr.ledger_label = n.ledger_label),
 best AS (SELECT {_C}, k, min(priority) AS p FROM np GROUP BY {_C}, k)
SELECT a.ledger_label, a.ledger_line, a.ledger_entry, {", ".join("a." + c for c in CONTENT)}
FROM np a JOIN best b ON {_SAME} AND a.k = b.k AND a.priority = b.p
"""

CONSOLIDATED_MONTHLY_SUMMARY_SQL = f"""
SELECT CAST(date_trunc('month', ledger_date) AS DATE) AS ledger_month, ledger_account, ledger_commodity,
       CAST(sum(ledger_amount) AS DECIMAL(38,2)) AS ledger_amount, ledger_cleared, ledger_virtual
FROM ({CONSOLIDATE_SOURCES_SQL}) c
GROUP BY ledger_month, ledger_account, ledger_commodity, ledger_cleared, ledger_virtual
"""

SOURCE_OVERLAP_SIMILARITY_SQL = f"""
WITH per AS (SELECT ledger_label, {_C}, count(*) AS n FROM ({LATEST_WITH_KEY_SQL}) l GROUP BY ALL),
 rows AS (SELECT ledger_label, sum(n) AS r FROM per GROUP BY 1),
 sh AS (SELECT a.ledger_label AS label_a, b.ledger_label AS label_b, sum(least(a.n, b.n)) AS shared
        FROM per a JOIN per b ON {_SAME} AND a.ledger_label < b.ledger_label GROUP BY 1, 2)
SELECT sh.label_a, sh.label_b, CAST(shared AS BIGINT) AS shared, CAST(ra.r AS BIGINT) AS rows_a,
       CAST(rb.r AS BIGINT) AS rows_b, CAST(shared AS DOUBLE) / (ra.r + rb.r - shared) AS jaccard
FROM sh JOIN rows ra ON ra.ledger_label = sh.label_a JOIN rows rb ON rb.ledger_label = sh.label_b
"""

_ROW_KEY = " || chr(31) || ".join(f"coalesce(CAST({c} AS VARCHAR), chr(0) || 'null')" for c in CONTENT)

DUPLICATE_TRANSACTIONS_SQL = f"""
WITH t AS (
  SELECT ledger_label, ledger_line, count(*) AS postings,
         CAST(sum(CASE WHEN ledger_amount > 0 THEN ledger_amount END) AS DECIMAL(38,2)) AS debit_total,
         string_agg(md5({_ROW_KEY}), ',' ORDER BY md5({_ROW_KEY})) AS fp
  FROM ({LATEST_WITH_KEY_SQL}) l GROUP BY ledger_label, ledger_line
), o AS (SELECT ledger_label, fp, min(ledger_line) AS original_line FROM t GROUP BY 1, 2)
SELECT t.ledger_label, t.ledger_line, o.original_line, CAST(t.postings AS BIGINT) AS postings, t.debit_total
FROM t JOIN o ON o.ledger_label = t.ledger_label AND o.fp = t.fp WHERE t.ledger_line > o.original_line
"""
