"""Edits: which posting a load changed into which, in place of a removal and an insertion.

A load closes the row of an edited posting and opens another that differs in one field.  All
possible pairs are taken closest lines first, and no row twice.  They are never listed: a pair is
certain as soon as each of its rows is the other's best choice, so every pass finds each row's
nearest counterpart, keeps the pairs that choose each other, and goes on with the rest.

Tables with a row for each posting are joined by sorting both sides.  Their compressed files look small
enough to be sent to every task, which the driver would have to hold uncompressed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postbook.functions.text import row_hash
from postbook.operators.lifelines import continuations
from postbook.operators.sequence import DEFAULT_HOT_ROWS
from postbook.operators.timetravel import known_versions
from postbook.schemas import CONTENT
from postbook.session import Scratch

# What can be edited, by name, and the columns that hold it; the first column is shown.
FIELDS = {
    "date": ["ledger_date"],
    "payee": ["ledger_payee"],
    "account": ["ledger_account"],
    "commodity": ["ledger_commodity"],
    "amount": ["ledger_amount", "ledger_cost"],
    "cleared": ["ledger_cleared"],
    "virtual": ["ledger_virtual"],
    "note": ["ledger_note"],
    "code": ["ledger_code"],
}

# Lines of a journal that are searched together.
BLOCK_LINES = 4096

_GROUP = ["source_id", "at", "field", "rest_a", "rest_b"]
_PLACE = ["line", "version_from", "entry", "id"]


def edited_postings(
    content: DataFrame, sources: DataFrame, versions: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """One row per edited posting: the version, the field, its old and new value, and both rows' places.

    Old rows are those that a version closed, new rows those that it opened, without postings that only
    moved and rows that never lived.  Two of them can be one posting if exactly one field differs, NULL
    being equal to NULL.  Pairs are taken by distance between their lines, then old line, old
    version_from, old entry, new line and new entry.
    """
    with Scratch(content.sparkSession, "edits") as scratch:
        rows = scratch.save(
            content.where("version_to IS NULL OR version_to > version_from")
            .join(sources.select("source_id"), "source_id", "left_semi").withColumn("id", F.monotonically_increasing_id())
        )
        moves = scratch.save(continuations(rows, hot_rows))
        known = known_versions(versions, sources).groupBy("source_id", "ledger_label", F.col("ledger_version").alias("at")).agg(
            F.min("created_on").alias("created_on"))
        closed = rows.where("version_to IS NOT NULL").withColumn("at", F.col("version_to"))
        opened = rows.withColumn("at", F.col("version_from"))
        # Only versions that closed and opened rows can have edited any.
        at = ["source_id", "at"]
        editing = scratch.save(closed.select(*at).distinct().join(opened.select(*at).distinct(), at).join(known, at, "left_semi"))
        closed = closed.join(editing, at, "left_semi").join(moves.select("id").hint("merge"), "id", "left_anti")
        opened = opened.join(editing, at, "left_semi").join(moves.select(F.col("next").alias("id")).hint("merge"), "id", "left_anti")
        choices = _by_unchanged_fields(closed.withColumn("old", F.lit(True)).unionByName(opened.withColumn("old", F.lit(False))))
        choices = scratch.save(choices.withColumn("key", F.xxhash64(*_GROUP)))
        both = choices.groupBy("key").agg(F.min("old").alias("low"), F.max("old").alias("high")).where("low <> high")
        choices = scratch.save(choices.join(both.hint("merge"), "key", "left_semi").drop("key"))

        pairs = None
        while True:
            choices = scratch.save(_with_nearest(choices, block_lines).where("best IS NOT NULL"))
            # Both rows of a pair name it as their best: it comes before all others that use either.
            chosen = choices.groupBy("id", "old").agg(F.min("best").alias("best"))
            kept = scratch.save(chosen.groupBy("best").count().where("count = 2").select("best.*"))
            if kept.isEmpty():
                break
            pairs = kept if pairs is None else pairs.unionByName(kept)
            used = kept.select(F.col("old_id").alias("id"), F.lit(True).alias("old")).union(kept.select("new_id", F.lit(False)))
            choices = choices.drop("best").join(used.hint("merge"), ["id", "old"], "left_anti")
        return _described(kept if pairs is None else pairs, rows, known).checkpoint()


def _by_unchanged_fields(changed: DataFrame) -> DataFrame:
    """Each row once for every field, with 128 bits of hash over all other fields."""
    names = []
    for field, columns in FIELDS.items():
        others = [c for c in CONTENT if c not in columns]
        names.append(F.struct(F.lit(field).alias("field"), row_hash(others, "a").alias("rest_a"), row_hash(others, "b").alias("rest_b")))
    place = [F.col("ledger_line").alias("line"), "version_from", F.col("ledger_entry").alias("entry"), "id"]
    return changed.select("source_id", "at", "old", *place, F.explode(F.array(*names)).alias("f")).select(
        "source_id", "at", "f.*", "old", *_PLACE)


def _with_nearest(choices: DataFrame, block_lines: int) -> DataFrame:
    """Add `best`: the first pair, in the order pairs are taken, of each row with one of its group.

    The nearest counterparts above and below are looked for within a block of lines and, where it has
    none, in the nearest block that does, so a large group is spread over many tasks.
    """
    up = F.struct(*_PLACE)
    # Of several rows at the nearest line above, the first counts, hence the changed signs.
    down = F.struct("line", *[(-F.col(c)).alias(c) for c in _PLACE[1:]])
    rows = choices.withColumn("block", F.floor(F.col("line") / block_lines))
    ends = {
        f"{side}_{way}": pick(F.when(F.col("old") == (side == "old"), place))
        for side in ("old", "new") for way, pick, place in (("before", F.max, down), ("after", F.min, up))
    }
    block = Window.partitionBy(*_GROUP, "block")
    group = Window.partitionBy(*_GROUP)

    def order(name: str, column: str) -> Column:
        return F.col(column) if name.endswith("before") else F.col(column).desc()

    near = rows.select("*", *[
        end.over(block.orderBy(order(name, "line")).rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias(name)
        for name, end in ends.items()])
    blocks = rows.groupBy(*_GROUP, "block").agg(*[end.alias(name) for name, end in ends.items()])
    far = blocks.select(*_GROUP, "block", *[
        (F.max if name.endswith("before") else F.min)(name)
        .over(group.orderBy(order(name, "block")).rowsBetween(Window.unboundedPreceding, -1)).alias(f"far_{name}")
        for name in ends])

    def pair(way: str) -> Column:
        other = F.when(F.col("old"), F.coalesce(f"new_{way}", f"far_new_{way}")).otherwise(F.coalesce(f"old_{way}", f"far_old_{way}"))
        sign = -1 if way == "before" else 1
        found = {c: other[c] * (1 if c == "line" else sign) for c in _PLACE}
        old, new = ({c: F.when(F.col("old") == side, F.col(c)).otherwise(found[c]) for c in _PLACE} for side in (True, False))
        return F.when(other.isNotNull(), F.struct(
            F.abs(F.col("line") - other["line"]).alias("distance"),
            old["line"].alias("old_line"), old["version_from"].alias("old_version_from"), old["entry"].alias("old_entry"),
            new["line"].alias("new_line"), new["entry"].alias("new_entry"), old["id"].alias("old_id"), new["id"].alias("new_id"), "field",
        ))

    return near.join(far.hint("merge"), [*_GROUP, "block"]).select(*choices.columns, F.least(pair("before"), pair("after")).alias("best"))


def _described(pairs: DataFrame, rows: DataFrame, known: DataFrame) -> DataFrame:
    """The pairs with their version and the text of the edited field before and after."""
    shown = F.create_map(*[part for field, columns in FIELDS.items() for part in (F.lit(field), F.col(columns[0]).cast("string"))])
    ends = F.explode(F.array(F.col("old_id"), F.col("new_id"))).alias("id")
    # Both rows of a pair are looked up in one join, so the texts are shuffled once.
    values = pairs.select("*", ends).hint("merge").join(rows, "id").withColumn("value", shown[F.col("field")])
    is_old = F.col("id") == F.col("old_id")
    return values.groupBy("old_id", "new_id", "field", "old_version_from", "old_line", "old_entry", "new_line", "new_entry").agg(
        F.max("source_id").alias("source_id"), F.max(F.when(is_old, F.col("version_to"))).alias("at"),
        F.max(F.when(is_old, F.col("value"))).alias("old_value"), F.max(F.when(~is_old, F.col("value"))).alias("new_value"),
    ).join(known, ["source_id", "at"]).select(
        "source_id", "ledger_label", F.col("at").alias("ledger_version"), "created_on", "field", "old_version_from", "old_line", "old_entry",
        "new_line", "new_entry", "old_value", "new_value",
    )
