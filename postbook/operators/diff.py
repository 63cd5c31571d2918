"""Comparing a snapshot with the live history of its source.

Paired diff (the default): duplicates pair one to one and CONTENT compares
NULL-safe.  Round 1 pairs the i-th batch row (by entry) with the i-th live row
(by version_from, entry) among rows of equal (label, line, CONTENT): those are
*unmodified*.  Round 2 pairs leftovers of equal (label, CONTENT): batch rows by
(line, entry) with live rows by (line, version_from, entry): those *moved*.
Remaining batch rows are *new*, remaining live rows *removed*.

Each round numbers the rows of both sides within their group and brings rows of
equal group and number together by grouping, so nothing is joined.  Where only
counts matter, they follow from how often each posting occurs on either side.

Set semantics (the original tests): plain equality, where any NULL matches
nothing, and multiplicity is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postbook.functions.text import row_hash
from postbook.operators.sequence import DEFAULT_HOT_ROWS, sequence_within
from postbook.operators.snapshots import OK_POSTINGS_SQL, PENDING_SNAPSHOTS_SQL, REGISTER_SOURCES_SQL
from postbook.schemas import CONTENT
from postbook.session import materialize_bucketed

SNAPSHOT = ["ledger_label", "snapshot_seq"]
PARTNERS = ["batch_line", "batch_entry", "live_version_from", "live_line", "live_entry"]
DIFF_COLUMNS = [*SNAPSHOT, "change", *PARTNERS]

BATCH_SIDE = ["ledger_label", "snapshot_seq", "ledger_line", "ledger_entry"] + CONTENT
LIVE_SIDE = ["ledger_label", "snapshot_seq", "version_from", "ledger_line", "ledger_entry"] + CONTENT

_BATCH, _LIVE, _PAIR = 1, 2, 3  # what a row holds: the sum of its sides


def _prefixed(df: DataFrame, prefix: str, cols: list[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in cols])


def _match(keys: list[str], null_safe: bool = True) -> Column:
    cond = F.lit(True)
    for k in keys:
        left, right = F.col("b_" + k), F.col("l_" + k)
        cond = cond & (left.eqNullSafe(right) if null_safe else left == right)
    return cond


def _both_sides(batch: DataFrame, live: DataFrame) -> DataFrame:
    """Batch and live rows in one frame: `holds` tells the side, PARTNERS hold its key."""
    none = F.lit(None).cast("bigint")
    key = [F.col("ledger_line"), F.col("ledger_entry")]
    sides = (
        (batch, _BATCH, [*key, none, none, none]),
        (live, _LIVE, [none, none, F.col("version_from"), *key]),
    )
    one, other = (
        df.select(*SNAPSHOT, "ledger_line", *CONTENT, F.lit(holds).alias("holds"),
                  *[c.cast("bigint").alias(name) for c, name in zip(partners, PARTNERS)])
        for df, holds, partners in sides
    )
    return one.unionByName(other)


def paired_changes(
    batch: DataFrame,
    live: DataFrame,
    hot_rows: int = DEFAULT_HOT_ROWS,
    sizes: tuple[int | None, int | None] = (None, None),
) -> DataFrame:
    """Classify batch and live rows, pairing duplicates one to one.

    `batch` has BATCH_SIDE columns (the next snapshot of each label); `live`
    has LIVE_SIDE columns: the live rows of those labels with the snapshot's
    sequence.  Returns DIFF_COLUMNS plus the CONTENT of every posting that is
    not unmodified (NULLs for those).  `sizes` optionally bounds the rows of
    batch and live, which lets small inputs skip the hot-group check.
    """
    if sizes[0] is None or sizes[1] is None:
        sizes = (batch.count(), live.count())
    both = _both_sides(batch, live)
    hot = _largest_group(both, sizes, hot_rows) > hot_rows
    group = [*SNAPSHOT, "ledger_line", *CONTENT]
    if not hot:
        both = materialize_bucketed(both, ["ledger_label", "ledger_line"], sum(sizes))
    first = _paired(both.withColumn("spread", row_hash(group)), group, hot, hot_rows)

    # Pairs of round 1 pass through round 2 on their own, without their CONTENT.
    paired = F.col("holds") == _PAIR
    left = first.select(
        F.when(paired, F.col("spread")).otherwise(row_hash([*SNAPSHOT, *CONTENT])).alias("spread"),
        *SNAPSHOT, *[F.when(~paired, F.col(c)).alias(c) for c in CONTENT], "holds", *PARTNERS,
    ).withColumn("unmodified", paired)
    second = _paired(left if hot else left.repartition("spread"), [*SNAPSHOT, *CONTENT, "unmodified"], hot, hot_rows)
    change = (
        F.when(F.col("unmodified"), F.lit("unmodified")).when(paired, F.lit("moved"))
        .when(F.col("holds") == _BATCH, F.lit("new")).otherwise(F.lit("removed"))
    )
    return second.select(*SNAPSHOT, change.alias("change"), *PARTNERS, *CONTENT)


def _largest_group(both: DataFrame, sizes: tuple[int, int], hot_rows: int) -> int:
    """A bound on the rows of any group, measured only when the inputs could hold a hot one.

    Groups of round 1 (label, line, CONTENT) lie inside groups of round 2
    (label, CONTENT), so the largest round-2 group over both inputs bounds both rounds.
    Only labels with more than `hot_rows` rows can hold a hot one, so no other rows are grouped.
    """
    total = sizes[0] + sizes[1]
    if total <= hot_rows:
        return total
    large = both.groupBy(*SNAPSHOT).count().where(F.col("count") > hot_rows).select(*SNAPSHOT).collect()
    if not large:
        return hot_rows
    rows = both.join(F.broadcast(both.sparkSession.createDataFrame(large, both.select(*SNAPSHOT).schema)), SNAPSHOT, "left_semi")
    return rows.groupBy(row_hash([*SNAPSHOT, *CONTENT])).count().agg(F.max("count")).first()[0] or 0


def _paired(rows: DataFrame, group: list[str], hot: bool, hot_rows: int) -> DataFrame:
    """Merge the i-th batch row with the i-th live row of each group; the rest stay single.

    `spread` is a hash that is equal within a group.  The rows of an ordinary group already lie
    together, which serves the numbering and the merging.  Hot groups are numbered in parts and
    merged by group and number, so they stay spread over many tasks.
    """
    keys = ["spread", *group]
    order = [
        F.coalesce("batch_line", "live_line"), F.coalesce("live_version_from", F.lit(0)),
        F.coalesce("batch_entry", "live_entry"),
    ]
    if hot:
        numbered = sequence_within(rows, [*keys, "holds"], order, "number", hot_rows=hot_rows)
    else:
        within = Window.partitionBy(*keys, "holds").orderBy(*order)
        numbered = rows.withColumn("number", F.row_number().over(within))
    return numbered.groupBy(*keys, "number").agg(
        F.sum("holds").cast("int").alias("holds"), *[F.max(c).alias(c) for c in PARTNERS]
    )


def change_counts(changes: DataFrame) -> DataFrame:
    """Unmodified, moved, new and removed postings per label and snapshot, from `paired_changes`."""
    return changes.groupBy(*SNAPSHOT).agg(
        *[F.count_if(F.col("change") == kind).cast("bigint").alias(kind) for kind in ("unmodified", "moved", "new", "removed")]
    )


def counted_changes(batch: DataFrame, live: DataFrame) -> DataFrame:
    """The same counts straight from both sides, without numbering or pairing any row.

    Of the copies of a posting at one line, as many as both sides hold are unmodified; of
    the leftovers of equal CONTENT, as many as both sides hold have moved.  Entries and
    versions play no part, and every step is a sum, so frequent postings are summed up
    before they are shuffled.  Two independent 64-bit hashes stand for CONTENT, which keeps the
    shuffled rows short, and lines without leftovers are summed up without it.
    """
    columns = [*SNAPSHOT, "ledger_line", row_hash(CONTENT).alias("h1"), row_hash(CONTENT, "leftover").alias("h2")]
    both = batch.select(*columns, F.lit(1).alias("b"), F.lit(0).alias("l")).unionByName(
        live.select(*columns, F.lit(0).alias("b"), F.lit(1).alias("l")))
    shared = F.least("b", "l")
    lines = both.groupBy(*SNAPSHOT, "ledger_line", "h1", "h2").agg(F.sum("b").alias("b"), F.sum("l").alias("l"))
    leftover = [F.when(F.col("b") != F.col("l"), F.col(h)).alias(h) for h in ("h1", "h2")]
    contents = lines.groupBy(*SNAPSHOT, *leftover).agg(
        F.sum(shared).alias("unmodified"), F.sum(F.col("b") - shared).alias("b"), F.sum(F.col("l") - shared).alias("l"))
    return contents.groupBy(*SNAPSHOT).agg(
        F.sum("unmodified").alias("unmodified"), F.sum(shared).alias("moved"),
        F.sum(F.col("b") - shared).alias("new"), F.sum(F.col("l") - shared).alias("removed"))


def consecutive_changes(postings: DataFrame, live: DataFrame) -> DataFrame:
    """Change counts of every snapshot against its predecessor, all snapshots at once.

    `postings` holds the postings of every snapshot to compare (BATCH_SIDE,
    entries are not needed), `live` the live rows of their labels without
    snapshot_seq.  The first snapshot of a label is compared with its live
    rows, each later one with the previous snapshot.  Returns one row per
    snapshot with previous_seq.
    """
    order = Window.partitionBy("ledger_label").orderBy("snapshot_seq")
    seqs = postings.select(*SNAPSHOT).distinct().withColumn("previous_seq", F.lag("snapshot_seq").over(order))
    columns = [*SNAPSHOT, "ledger_line", *CONTENT]
    firsts = seqs.filter(F.col("previous_seq").isNull()).select(*SNAPSHOT)
    from_history = live.join(F.broadcast(firsts), "ledger_label").select(*columns)
    from_previous = (
        postings.withColumnRenamed("snapshot_seq", "previous_seq")
        .join(F.broadcast(seqs.filter(F.col("previous_seq").isNotNull())), ["ledger_label", "previous_seq"])
        .select(*columns)
    )
    counts = counted_changes(postings, from_history.unionByName(from_previous))
    return counts.join(seqs, SNAPSHOT).select(*SNAPSHOT, "previous_seq", "unmodified", "moved", "new", "removed")


# -- set semantics ---------------------------------------------------------

def unmodified_postings(batch: DataFrame, live: DataFrame) -> DataFrame:
    """Batch rows with a live row of equal line and CONTENT (plain equality); entries play no part."""
    keys = ["ledger_label", "ledger_line"] + CONTENT
    b = _prefixed(batch, "b_", BATCH_SIDE)
    l = _prefixed(live, "l_", keys)
    return b.join(l, _match(keys, null_safe=False), "left_semi").select(
        *[F.col("b_" + c).alias(c) for c in ["ledger_label", "snapshot_seq", "ledger_entry", "ledger_line"]]
    )


def moved_postings(batch: DataFrame, live: DataFrame) -> DataFrame:
    """Batch rows not unmodified whose CONTENT is live at some line, with the lowest such line."""
    keys = ["ledger_label", "ledger_line"] + CONTENT
    b = _prefixed(batch, "b_", BATCH_SIDE)
    l = _prefixed(live, "l_", keys)
    rest = b.join(l, _match(keys, null_safe=False), "left_anti")
    lowest = live.groupBy("ledger_label", *CONTENT).agg(F.min("ledger_line").alias("moved_from_line"))
    lw = _prefixed(lowest, "l_", ["ledger_label", *CONTENT, "moved_from_line"])
    return rest.join(lw, _match(["ledger_label"] + CONTENT, null_safe=False)).select(
        F.col("b_ledger_label").alias("ledger_label"),
        F.col("b_snapshot_seq").alias("snapshot_seq"),
        F.col("b_ledger_entry").alias("ledger_entry"),
        F.col("b_ledger_line").alias("ledger_line"),
        F.col("l_moved_from_line").alias("moved_from_line"),
    )


def new_postings(batch: DataFrame, live: DataFrame) -> DataFrame:
    """Batch rows whose CONTENT matches no live row of their label (plain equality)."""
    keys = ["ledger_label"] + CONTENT
    b = _prefixed(batch, "b_", BATCH_SIDE)
    l = _prefixed(live, "l_", keys)
    return b.join(l, _match(keys, null_safe=False), "left_anti").select(
        *[F.col("b_" + c).alias(c) for c in BATCH_SIDE]
    )


def removed_postings(batch: DataFrame, live: DataFrame) -> DataFrame:
    """Live rows whose CONTENT no row of the label's snapshot has (plain equality)."""
    keys = ["ledger_label"] + CONTENT
    b = _prefixed(batch, "b_", keys)
    l = _prefixed(live, "l_", LIVE_SIDE)
    return l.join(b, _match(keys, null_safe=False), "left_anti").select(
        *[F.col("l_" + c).alias(c) for c in ["ledger_label", "version_from", "ledger_line", "ledger_entry"]]
    )


# Reference SQL (DuckDB dialect) over the raw tables.

_CONTENT_LIST = ", ".join(CONTENT)


def _same(a: str, b: str, cols: list[str], null_safe: bool = True) -> str:
    op = "IS NOT DISTINCT FROM" if null_safe else "="
    return " AND ".join(f"{a}.{c} {op} {b}.{c}" for c in cols)


NEXT_BATCH_SQL = f"""
WITH nxt AS (SELECT ledger_label, min(snapshot_seq) AS snapshot_seq FROM ({PENDING_SNAPSHOTS_SQL}) p
             WHERE status = 'ok' GROUP BY ledger_label)
SELECT b.* FROM ({OK_POSTINGS_SQL}) b JOIN nxt ON nxt.ledger_label = b.ledger_label AND nxt.snapshot_seq = b.snapshot_seq
"""

NEXT_LIVE_SQL = f"""
WITH nxt AS (SELECT ledger_label, min(snapshot_seq) AS snapshot_seq FROM ({PENDING_SNAPSHOTS_SQL}) p
             WHERE status = 'ok' GROUP BY ledger_label)
SELECT s.ledger_label, nxt.snapshot_seq, c.version_from, c.ledger_line, c.ledger_entry, {", ".join("c." + c for c in CONTENT)}
FROM ledger_content c JOIN ledger_sources s ON s.source_id = c.source_id
JOIN nxt ON nxt.ledger_label = s.ledger_label WHERE c.version_to IS NULL
"""

DIFF_SNAPSHOTS_SQL = f"""
WITH b AS ({NEXT_BATCH_SQL}), l AS ({NEXT_LIVE_SQL}),
b1 AS (SELECT *, row_number() OVER (PARTITION BY ledger_label, ledger_line, {_CONTENT_LIST} ORDER BY ledger_entry) AS k
       FROM b),
l1 AS (SELECT *, row_number() OVER (PARTITION BY ledger_label, ledger_line, {_CONTENT_LIST}
                                    ORDER BY version_from, ledger_entry) AS k FROM l),
u AS (SELECT b1.ledger_label, b1.snapshot_seq, b1.ledger_line AS bl, b1.ledger_entry AS be, l1.version_from AS lv,
             l1.ledger_line AS ll, l1.ledger_entry AS le
      FROM b1 JOIN l1 ON b1.ledger_label = l1.ledger_label AND b1.ledger_line = l1.ledger_line
       AND {_same("b1", "l1", CONTENT)} AND b1.k = l1.k),
b2 AS (SELECT *, row_number() OVER (PARTITION BY ledger_label, {_CONTENT_LIST} ORDER BY ledger_line, ledger_entry) AS k2
       FROM b1 WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.ledger_label = b1.ledger_label AND u.be = b1.ledger_entry)),
l2 AS (SELECT *, row_number() OVER (PARTITION BY ledger_label, {_CONTENT_LIST}
                                    ORDER BY ledger_line, version_from, ledger_entry) AS k2
       FROM l1 WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.ledger_label = l1.ledger_label AND u.lv = l1.version_from
                                 AND u.ll = l1.ledger_line AND u.le = l1.ledger_entry)),
m AS (SELECT coalesce(b2.ledger_label, l2.ledger_label) AS ledger_label,
             coalesce(b2.snapshot_seq, l2.snapshot_seq) AS snapshot_seq,
             CASE WHEN b2.ledger_label IS NOT NULL AND l2.ledger_label IS NOT NULL THEN 'moved'
                  WHEN b2.ledger_label IS NOT NULL THEN 'new' ELSE 'removed' END AS change,
             b2.ledger_line AS bl, b2.ledger_entry AS be, l2.version_from AS lv, l2.ledger_line AS ll,
             l2.ledger_entry AS le
      FROM b2 FULL JOIN l2 ON b2.ledger_label = l2.ledger_label AND {_same("b2", "l2", CONTENT)} AND b2.k2 = l2.k2)
SELECT ledger_label, snapshot_seq, 'unmodified' AS change, bl AS batch_line, be AS batch_entry, lv AS live_version_from,
       ll AS live_line, le AS live_entry FROM u
UNION ALL
SELECT ledger_label, snapshot_seq, change, bl, be, lv, ll, le FROM m
"""

CHANGE_COUNTS_SQL = f"""
SELECT ledger_label, snapshot_seq, count(*) FILTER (WHERE change = 'unmodified') AS unmodified,
       count(*) FILTER (WHERE change = 'moved') AS moved, count(*) FILTER (WHERE change = 'new') AS new,
       count(*) FILTER (WHERE change = 'removed') AS removed
FROM ({DIFF_SNAPSHOTS_SQL}) d GROUP BY ledger_label, snapshot_seq
"""

CHANGED_SOURCES_SQL = f"""
SELECT d.ledger_label, s.source_id, d.snapshot_seq
FROM (SELECT DISTINCT ledger_label, snapshot_seq FROM ({DIFF_SNAPSHOTS_SQL}) x WHERE change <> 'unmodified') d
LEFT JOIN ledger_sources s ON s.ledger_label = d.ledger_label
"""

UNMODIFIED_POSTINGS_SQL = f"""
WITH b AS ({NEXT_BATCH_SQL}), l AS ({NEXT_LIVE_SQL})
SELECT b.ledger_label, b.snapshot_seq, b.ledger_entry, b.ledger_line FROM b
WHERE EXISTS (SELECT 1 FROM l WHERE l.ledger_label = b.ledger_label AND l.ledger_line = b.ledger_line
              AND {_same("l", "b", CONTENT, null_safe=False)})
"""

MOVED_POSTINGS_SQL = f"""
WITH b AS ({NEXT_BATCH_SQL}), l AS ({NEXT_LIVE_SQL})
SELECT b.ledger_label, b.snapshot_seq, b.ledger_entry, b.ledger_line,
       (SELECT min(l.ledger_line) FROM l WHERE l.ledger_label = b.ledger_label
        AND {_same("l", "b", CONTENT, null_safe=False)}) AS moved_from_line
FROM b
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.ledger_label = b.ledger_label AND l.ledger_line = b.ledger_line
                  AND {_same("l", "b", CONTENT, null_safe=False)})
  AND EXISTS (SELECT 1 FROM l WHERE l.ledger_label = b.ledger_label AND {_same("l", "b", CONTENT, null_safe=False)})
"""

NEW_POSTINGS_SQL = f"""
WITH b AS ({NEXT_BATCH_SQL}), l AS ({NEXT_LIVE_SQL})
SELECT b.* FROM b
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.ledger_label = b.ledger_label AND {_same("l", "b", CONTENT, null_safe=False)})
"""

REMOVED_POSTINGS_SQL = f"""
WITH b AS ({NEXT_BATCH_SQL}), l AS ({NEXT_LIVE_SQL})
SELECT l.ledger_label, l.version_from, l.ledger_line, l.ledger_entry FROM l
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.ledger_label = l.ledger_label AND {_same("b", "l", CONTENT, null_safe=False)})
"""

_VERSIONS_SQL = f"""
WITH ch AS (SELECT DISTINCT ledger_label FROM ({DIFF_SNAPSHOTS_SQL}) d WHERE change <> 'unmodified'),
 src AS ({REGISTER_SOURCES_SQL})
SELECT src.source_id, ch.ledger_label, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS created_on,
       CAST((SELECT coalesce(max(ledger_version), 0) FROM ledger_versions) + row_number() OVER (ORDER BY src.source_id)
            AS BIGINT) AS ledger_version
FROM ch JOIN src ON src.ledger_label = ch.ledger_label
"""

CREATE_VERSIONS_SQL = _VERSIONS_SQL

CLOSE_POSTINGS_SQL = f"""
WITH d AS ({DIFF_SNAPSHOTS_SQL}), v AS ({_VERSIONS_SQL})
SELECT c.source_id, c.version_from, v.ledger_version AS version_to, c.ledger_line, c.ledger_entry,
       {", ".join("c." + c for c in CONTENT)}
FROM d JOIN v ON v.ledger_label = d.ledger_label
JOIN ledger_content c ON c.source_id = v.source_id AND c.version_from = d.live_version_from
 AND c.ledger_line = d.live_line AND c.ledger_entry = d.live_entry
WHERE d.change IN ('removed', 'moved') AND c.version_to IS NULL
"""

INSERT_POSTINGS_SQL = f"""
WITH d AS ({DIFF_SNAPSHOTS_SQL}), v AS ({_VERSIONS_SQL}), b AS ({NEXT_BATCH_SQL})
SELECT v.source_id, v.ledger_version AS version_from, CAST(NULL AS BIGINT) AS version_to, b.ledger_line, b.ledger_entry,
       {", ".join("b." + c for c in CONTENT)}
FROM d JOIN v ON v.ledger_label = d.ledger_label
JOIN b ON b.ledger_label = d.ledger_label AND b.ledger_entry = d.batch_entry
WHERE d.change IN ('new', 'moved')
"""

LOAD_METADATA_SQL = f"""
WITH v AS ({_VERSIONS_SQL}),
 nxt AS (SELECT ledger_label, min(snapshot_seq) AS snapshot_seq FROM ({PENDING_SNAPSHOTS_SQL}) p
         WHERE status = 'ok' GROUP BY ledger_label),
 m AS (SELECT e.ledger_label, min(hostname) AS hostname, min(user_name) AS user_name, min(journal_file) AS journal_file
       FROM export_manifests e JOIN nxt ON nxt.ledger_label = e.ledger_label AND nxt.snapshot_seq = e.snapshot_seq
       GROUP BY e.ledger_label)
SELECT v.source_id, v.ledger_version, x.metadata_label, x.metadata_value
FROM v JOIN m ON m.ledger_label = v.ledger_label,
LATERAL (VALUES ('hostname', m.hostname), ('user', m.user_name), ('load date', '2026-01-01 00:00:00 +0000'),
                ('filename', m.journal_file), ('label', v.ledger_label)) x(metadata_label, metadata_value)
"""

_COALESCED = ", ".join(f"coalesce(b.{c}, l.{c}) AS {c}" for c in CONTENT)

# Counts only depend on multiplicities: per (line, CONTENT) min(batch, live) rows stay unmodified;
# the leftovers of equal CONTENT pair as moved; the rest are new or removed.
DIFF_CONSECUTIVE_SNAPSHOTS_SQL = f"""
WITH p AS ({OK_POSTINGS_SQL}),
 s AS (SELECT ledger_label, snapshot_seq,
              lag(snapshot_seq) OVER (PARTITION BY ledger_label ORDER BY snapshot_seq) AS previous_seq
       FROM (SELECT DISTINCT ledger_label, snapshot_seq FROM p) x),
 b AS (SELECT ledger_label, snapshot_seq, ledger_line, {_CONTENT_LIST}, count(*) AS n FROM p
       GROUP BY ledger_label, snapshot_seq, ledger_line, {_CONTENT_LIST}),
 l AS (
   SELECT s.ledger_label, s.snapshot_seq, c.ledger_line, {", ".join("c." + c for c in CONTENT)}, count(*) AS n
   FROM s JOIN ledger_sources src ON src.ledger_label = s.ledger_label
   JOIN ledger_content c ON c.source_id = src.source_id AND c.version_to IS NULL
   WHERE s.previous_seq IS NULL
   GROUP BY s.ledger_label, s.snapshot_seq, c.ledger_line, {", ".join("c." + c for c in CONTENT)}
   UNION ALL
   SELECT s.ledger_label, s.snapshot_seq, q.ledger_line, {", ".join("q." + c for c in CONTENT)}, count(*) AS n
   FROM s JOIN p q ON q.ledger_label = s.ledger_label AND q.snapshot_seq = s.previous_seq
   GROUP BY s.ledger_label, s.snapshot_seq, q.ledger_line, {", ".join("q." + c for c in CONTENT)}
 ),
 j AS (
   SELECT coalesce(b.ledger_label, l.ledger_label) AS ledger_label, coalesce(b.snapshot_seq, l.snapshot_seq) AS snapshot_seq,
          {_COALESCED}, coalesce(b.n, 0) AS nb, coalesce(l.n, 0) AS nl
   FROM b FULL JOIN l ON b.ledger_label = l.ledger_label AND b.snapshot_seq = l.snapshot_seq
    AND b.ledger_line = l.ledger_line AND {_same("b", "l", CONTENT)}
 ),
 u AS (
   SELECT ledger_label, snapshot_seq, sum(least(nb, nl)) AS um, sum(nb - least(nb, nl)) AS lb,
          sum(nl - least(nb, nl)) AS ll
   FROM j GROUP BY ledger_label, snapshot_seq, {_CONTENT_LIST}
 )
SELECT s.ledger_label, s.snapshot_seq, s.previous_seq, CAST(sum(um) AS BIGINT) AS unmodified,
       CAST(sum(least(lb, ll)) AS BIGINT) AS moved, CAST(sum(lb) - sum(least(lb, ll)) AS BIGINT) AS new,
       CAST(sum(ll) - sum(least(lb, ll)) AS BIGINT) AS removed
FROM u JOIN s ON s.ledger_label = u.ledger_label AND s.snapshot_seq = u.snapshot_seq
GROUP BY s.ledger_label, s.snapshot_seq, s.previous_seq
"""
