"""Merging the histories of two stores, as if all their loads had gone into one.

Every load replaces what its label holds by its own source's postings.  Where both stores loaded
the same journal, their loads alternate, and a posting stays open through every unbroken run of
loads that hold it, whichever store they came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postbook.functions.text import row_hash
from postbook.operators.reports import latest_ledger
from postbook.operators.sequence import DEFAULT_HOT_ROWS, sequence_within
from postbook.schemas import CONTENT
from postbook.session import materialize, materialize_bucketed
from postbook.sources.warehouse import StoreTables


def joined_labels(main: StoreTables, branch: StoreTables) -> DataFrame:
    """The label that each label of `branch` gets in the merged store: branch_label, ledger_label, shared.

    A label that both stores have stays.  Any other joins the label of `main` that shares most live postings
    with it (of several, the first), if these are more than half the live postings of the smaller
    of the two; else it stays as well.  `shared` is their number, NULL where the label stays.
    """
    labels = branch.sources.select("ledger_label").distinct()
    missing = labels.join(main.sources.select("ledger_label"), "ledger_label", "left_anti")
    ours = _hashed_counts(latest_ledger(main.content, main.sources, main.versions)).withColumnsRenamed({"ledger_label": "main_label", "n": "main_n"})
    theirs = _hashed_counts(latest_ledger(branch.content, branch.sources, branch.versions).join(F.broadcast(missing), "ledger_label", "left_semi"))
    shared = ours.join(theirs, ["h1", "h2"]).groupBy("ledger_label", "main_label").agg(
        F.sum(F.least("main_n", "n")).alias("shared"))
    best = shared.groupBy("ledger_label").agg(F.min(F.struct((-F.col("shared")).alias("less"), "main_label")).alias("best")).select(
        "ledger_label", "best.main_label", (-F.col("best.less")).alias("shared"))
    joined = (
        best.join(ours.groupBy("main_label").agg(F.sum("main_n").alias("main_rows")), "main_label")
        .join(theirs.groupBy("ledger_label").agg(F.sum("n").alias("rows")), "ledger_label")
        .where(2 * F.col("shared") > F.least("main_rows", "rows")).select("ledger_label", "main_label", "shared")
    )
    return labels.join(joined, "ledger_label", "left").select(
        F.col("ledger_label").alias("branch_label"), F.coalesce("main_label", "ledger_label").alias("ledger_label"), "shared")


def _hashed_counts(latest: DataFrame) -> DataFrame:
    """Live rows per label and CONTENT, for which two independent 64-bit hashes stand."""
    hashes = [row_hash(CONTENT).alias("h1"), row_hash(CONTENT, "shared").alias("h2")]
    return latest.select("ledger_label", *hashes).groupBy("ledger_label", "h1", "h2").agg(F.count("*").alias("n"))


def merged_loads(main: StoreTables, branch: StoreTables, labels: DataFrame, top_version: int) -> DataFrame:
    """All loads of both stores in their common order, with new version ids above `top_version`.

    Loads run by time, those of `main` first, then by their old version.  `place` counts the loads of
    a label, and `stretch` numbers its unbroken series of loads of one source.  One row per load.
    """
    renamed = branch.sources.withColumnRenamed("ledger_label", "branch_label").join(labels, "branch_label")
    loads = None
    for store, sources, versions in ((0, main.sources, main.versions), (1, renamed, branch.versions)):
        found = versions.join(sources.select("source_id", "ledger_label"), "source_id").groupBy("ledger_label", "source_id", "ledger_version").agg(
            F.min("created_on").alias("created_on")).withColumn("store", F.lit(store))
        loads = found if loads is None else loads.unionByName(found)
    order = ["created_on", "store", "ledger_version", "source_id"]
    of_label = Window.partitionBy("ledger_label").orderBy(*order)
    same = (F.lag("store").over(of_label) == F.col("store")) & (F.lag("source_id").over(of_label) == F.col("source_id")) & (
        F.lag("ledger_version").over(of_label) < F.col("ledger_version"))
    return (
        loads.withColumn("new_version", (F.lit(top_version) + F.row_number().over(Window.orderBy(*order))).cast("bigint"))
        .withColumn("place", F.row_number().over(of_label)).withColumn("breaks", F.when(same, 0).otherwise(1))
        .withColumn("stretch", F.sum("breaks").over(of_label)).drop("breaks")
    )


def merged_history(main: DataFrame, branch: DataFrame, loads: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """One row per posting and unbroken run of its label's loads that hold it, from the two history tables.

    Of postings equal in line and CONTENT, the i-th lasts while loads hold at least i.  Returns ledger_label,
    version_from, version_to (new ids), ledger_line, CONTENT and entries numbered anew for each version.
    """
    stretches = loads.groupBy("ledger_label", "store", "source_id", "stretch").agg(
        F.min("place").alias("first"), F.sort_array(F.collect_list("ledger_version")).alias("loaded"))
    rows = main.withColumn("store", F.lit(0)).unionByName(branch.withColumn("store", F.lit(1))).join(F.broadcast(stretches), ["store", "source_id"])

    def place_of(version: str):
        """Place of the first load of the stretch that is not before `version`."""
        return F.col("first") + F.size(F.filter("loaded", lambda loaded: loaded < F.col(version)))

    begin = place_of("version_from")
    end = F.when(F.col("version_to").isNull(), F.col("first") + F.size("loaded")).otherwise(place_of("version_to"))
    posting = ["ledger_label", "ledger_line", *CONTENT]
    steps = F.array(
        F.struct(F.col("begin").alias("place"), F.lit(1).alias("step"), F.col("ledger_entry").alias("entry")),
        F.struct(F.col("end").alias("place"), F.lit(-1).alias("step"), F.lit(None).cast("bigint").alias("entry")))
    held = rows.withColumns({"begin": begin, "end": end}).where("begin < end").select(*posting, "ledger_entry", "begin", "end")
    # Written by place in the journal, which all steps on equal postings share.
    held = materialize_bucketed(held, ["ledger_label", "ledger_line"], main.count() + branch.count())
    changes = (
        held.select(*posting, F.explode(steps).alias("s"))
        .groupBy(*posting, "s.place").agg(F.sum("s.step").alias("step"), F.min("s.entry").alias("entry")).where("step <> 0")
    )
    after = F.sum("step").over(Window.partitionBy(*posting).orderBy("place"))
    copies = changes.withColumn("after", after).withColumn("before", F.col("after") - F.col("step")).select(
        *posting, "place", "entry", (F.col("step") > 0).alias("opens"),
        F.explode(F.sequence(F.least("before", "after") + 1, F.greatest("before", "after"))).alias("copy"))
    # Many equal postings at one line are spread by their number.
    copies = copies.repartition(*posting, "copy")
    closing = F.lead("place").over(Window.partitionBy(*posting, "copy").orderBy("place"))
    runs = copies.withColumn("closing", closing).where("opens")
    opened = loads.select("ledger_label", "place", F.col("new_version").alias("version_from"))
    closed = loads.select("ledger_label", F.col("place").alias("closing"), F.col("new_version").alias("version_to"))
    history = runs.join(F.broadcast(opened), ["ledger_label", "place"]).join(F.broadcast(closed), ["ledger_label", "closing"], "left")
    return sequence_within(
        materialize(history, "merged-history"), ["ledger_label", "version_from"], ["ledger_line", "entry", *CONTENT, "copy"], "ledger_entry", hot_rows=hot_rows
    ).select("ledger_label", "version_from", "version_to", "ledger_line", "ledger_entry", *CONTENT)
