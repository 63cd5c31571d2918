"""Skew-safe numbering gives the same numbers as a per-group window, hot groups included."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from postbook.operators.sequence import sequence_within


def test_hot_groups_number_like_a_window(spark):
    # One NULL group holds 70% of the rows; three small groups share the rest.
    df = spark.range(0, 6000).select(
        F.when(F.col("id") % 10 < 7, F.lit(None)).otherwise((F.col("id") % 3).cast("string")).alias("g"),
        ((F.col("id") * 7919) % 100003).alias("o"),
    )
    got = sequence_within(df, ["g"], ["o"], "n", hot_rows=500)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("o")).cast("bigint"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_numbers_are_consecutive_from_one(spark):
    df = spark.range(0, 3000).select((F.col("id") % 2).alias("g"), F.col("id").alias("o"))
    got = sequence_within(df, ["g"], ["o"], "n", hot_rows=100)
    stats = got.groupBy("g").agg(F.min("n"), F.max("n"), F.count("*"), F.countDistinct("n")).collect()
    for _, lo, hi, n, distinct in stats:
        assert lo == 1 and hi == n == distinct


def test_known_bound_skips_the_size_check(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("b", 2)], "g string, o int")
    got = {(r.g, r.o): r.n for r in sequence_within(df, ["g"], ["o"], "n", max_rows=3).collect()}
    assert got == {("a", 1): 1, ("a", 3): 2, ("b", 2): 1}


def test_entries_of_a_split_snapshot_do_not_depend_on_the_path(spark):
    from postbook.operators.snapshots import number_entries

    # Made-up register rows: one snapshot spread over three files, listed out of order.
    rows = [("l", 1, f"exports/l/0001/f{f}.csv", r) for f in (2, 0, 1) for r in range(1, 400)]
    df = spark.createDataFrame(rows, "ledger_label string, snapshot_seq bigint, export_file string, file_row bigint")
    windowed = {(r.export_file, r.file_row): r.ledger_entry for r in number_entries(df).collect()}
    split = {(r.export_file, r.file_row): r.ledger_entry for r in number_entries(df, hot_rows=50).collect()}
    assert windowed == split
    assert windowed[("exports/l/0001/f0.csv", 1)] == 1 and windowed[("exports/l/0001/f2.csv", 399)] == 3 * 399


def test_numbered_files_are_counted_without_sorting_postings(spark):
    from postbook.operators.snapshots import number_entries

    schema = "ledger_label string, snapshot_seq bigint, export_file string, file_row bigint"
    whole = [("l", 1, f"exports/l/0001/f{f}.csv", r) for f in (1, 0) for r in range(1, 60)]
    numbered = number_entries(spark.createDataFrame(whole, schema))
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "row_number" not in plan
    assert [r.ledger_entry for r in numbered.orderBy("export_file", "file_row").collect()] == list(range(1, 119))
    # A missing, a repeated and a shifted row number: rows are then sorted, in large snapshots too.
    for odd in (whole[:30] + whole[31:], whole[:30] + whole[31:] + whole[:1], [(*r[:3], r[3] + 5) for r in whole]):
        for hot_rows in (50, 1000):
            found = number_entries(spark.createDataFrame(odd, schema), hot_rows=hot_rows).orderBy("export_file", "file_row", "ledger_entry").collect()
            assert [r.ledger_entry for r in found] == list(range(1, len(odd) + 1))
