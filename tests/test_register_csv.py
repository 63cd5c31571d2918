"""Register rows written as CSV files and read back are unchanged, awkward text included."""

import gzip

import pytest
from pyspark.sql import functions as F

from postbook.schemas import REGISTER_ROWS
from postbook.sources import register


def test_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up register rows for the test: quotes, commas, line breaks, blanks, '' versus NULL, Unicode.
    rows = [
        ("exports/a/0001/r.csv", 1, "1", "2016/01/05", "Café \"Zürich\"", "Assets:Bank ", "$", "1000", "true", "false",
         "line one\nline two", "$1000.00", ""),
        ("exports/a/0001/r.csv", 2, "1", "2016/01/05", " spaced ", "Equity", "$", "-1000", "true", "false", None,
         "$-1000.00", None),
        ("exports/a/0001/r.csv", 3, "5", "2016-01-06", "a,b", "x\r\ny", "EUR", "1.5", "t", "f", '"""', "1.50", "7"),
        ("exports/a/0001/s.csv", 1, "", None, "", "", "", "", "", "", "", "", ""),
    ]
    df = spark.createDataFrame(rows, REGISTER_ROWS)
    path = str(tmp_path / "csv")
    register.write_register_csv(df, path)
    back = register.read_register_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


@pytest.mark.parametrize("line_break", ["\r\n", "\r", "\n"])
def test_first_line_break_inside_a_field(spark, tmp_path, line_break):
    # Made-up rows: the file's first line break lies inside a note.
    rows = [("exports/a/0001/r.csv", n, "1", "2016/01/05", "p", "a", "$", "1", "true", "false", f"x{line_break}y", "1", "") for n in (1, 2)]
    register.write_register_csv(spark.createDataFrame(rows, REGISTER_ROWS), str(tmp_path / "csv"))
    assert sorted(map(tuple, register.read_register_csv(spark, str(tmp_path / "csv")).collect())) == rows


def test_plain_export_folder(spark, tmp_path):
    # Made-up exports: labels with signs that paths encode, a note over two lines, a file to leave alone.
    rows = [
        ("exports/club + café/0001/a b.csv", 1, "1", "2016/01/05", "p", "a", "$", "1", "true", "false", "x\r\ny", "1", ""),
        ("exports/club + café/0001/a b.csv", 2, "1", "2016/01/05", "p", "b", "$", "-1", "true", "false", None, "-1", None),
        ("exports/100%/0012/r.csv", 1, "7", "2016/01/06", 'say "x"', "a", "$", "2", "true", "false", "", "2", ""),
    ]
    table = spark.createDataFrame(rows, REGISTER_ROWS)
    for line in register.register_csv_lines(table).orderBy("export_file", "file_row").collect():
        file = tmp_path / line.export_file
        file.parent.mkdir(parents=True, exist_ok=True)
        with open(file, "a", encoding="utf-8", newline="") as out:
            out.write(line.csv_line + "\n")
    (tmp_path / "exports" / "README.txt").write_text("not an export")
    back = register.read_register_exports(spark, str(tmp_path))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)

    manifests = register.announce_exports(back, F.lit("2020-01-01 00:00:00+00:00"))
    found = {(r.snapshot_dir, r.ledger_label, r.snapshot_seq) for r in manifests.collect()}
    assert found == {("exports/club + café/0001/", "club + café", 1), ("exports/100%/0012/", "100%", 12)}
    assert register.read_register(back, manifests).count() == 3


def test_written_files_are_compressed_and_read_back_without_a_shuffle(spark, tmp_path):
    # Made-up rows: one file of many equal postings.
    rows = [("exports/a/0001/r.csv", n, "1", "2016/01/05", "p", "a", "$", "1", "true", "false", "x", "1", "") for n in range(1, 1001)]
    table = spark.createDataFrame(rows, REGISTER_ROWS)
    register.write_register_csv(table, str(tmp_path / "csv"))
    file, = (tmp_path / "csv").glob("*/part-*")
    text = "".join(line.csv_line + "\n" for line in register.register_csv_lines(table).orderBy("file_row").collect())
    assert gzip.decompress(file.read_bytes()).decode() == text and file.stat().st_size < len(text) / 10

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = register.read_register_csv(spark, str(tmp_path / "csv"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_file_stats_count_line_feeds_and_bytes(spark):
    rows = [
        ("exports/a/0001/r.csv", 1, "1", "d", "é", "a", "$", "1", "t", "f", "x\ny", "1", None),
        ("exports/a/0001/r.csv", 2, "1", "d", 'p "q"', "a", "$", "1", "t", "f", "", "1", ""),
    ]
    df = spark.createDataFrame(rows, REGISTER_ROWS)
    manifests = spark.createDataFrame(
        [("exports/a/0001/", "a", 1, None, None, None, None, None)],
        "snapshot_dir string, ledger_label string, snapshot_seq bigint, exported_at timestamp, arrived_at timestamp, "
        "hostname string, user_name string, journal_file string",
    )
    r = register.register_file_stats(df, manifests).first()
    text = "".join(line + "\n" for line in (x.csv_line for x in register.register_csv_lines(df).orderBy("file_row").collect()))
    assert r.lines == text.count("\n") == 3
    assert r.bytes == len(text.encode("utf-8"))
