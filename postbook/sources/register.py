"""Register exports: the raw eleven-field text rows, as a table and as CSV files.

An export is a folder ``exports/<label>/<seq>/`` of CSV files.  They can be read
as they lie, or come as the ``register_rows`` table (file, 1-based row, eleven raw
text fields); its rows can be rendered to the fully quoted CSV the exporter writes,
written as files, and read back with a fixed text schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postbook.functions.text import csv_record
from postbook.schemas import EXPORT_MANIFESTS, RAW_FIELDS, RAW_REGISTER

REGISTER_PREFIX = "exports/"


def snapshot_folder(path_col: str = "export_file") -> F.Column:
    """The folder of an export file, with its trailing slash: the snapshot it belongs to.

    It is worked out for every row, often more than once, so it is cut off without a regular expression.
    """
    path = F.col(path_col)
    return F.left(path, F.length(path) - F.length(F.substring_index(path, "/", -1)))


def announced_snapshots(manifests: DataFrame) -> DataFrame:
    """One row per announced snapshot folder, redelivered manifests folded into one.

    Columns: snapshot_dir, ledger_label, snapshot_seq, announcements,
    first_arrived, hostname, user_name, journal_file, kind ('register' or 'journal').
    """
    return (
        manifests.groupBy("snapshot_dir")
        .agg(
            F.min("ledger_label").alias("ledger_label"),
            F.min("snapshot_seq").alias("snapshot_seq"),
            F.count(F.lit(1)).alias("announcements"),
            F.min("arrived_at").alias("first_arrived"),
            F.min("hostname").alias("hostname"),
            F.min("user_name").alias("user_name"),
            F.min("journal_file").alias("journal_file"),
        )
        .withColumn(
            "kind",
            F.when(F.col("snapshot_dir").startswith(REGISTER_PREFIX), F.lit("register")).otherwise(F.lit("journal")),
        )
    )


def read_register(register_rows: DataFrame, manifests: DataFrame) -> DataFrame:
    """Raw register rows of every announced snapshot, with its label and sequence.

    The snapshot of a row is the folder of its file; rows of files no manifest
    announces are left out.  The eleven text fields pass through unchanged.
    The manifest side has one row per snapshot and is broadcast, so that no
    register row is shuffled to find its snapshot.
    """
    snaps = announced_snapshots(manifests).filter(F.col("kind") == "register").select(
        "snapshot_dir", "ledger_label", "snapshot_seq"
    )
    rows = register_rows.withColumn("snapshot_dir", snapshot_folder())
    return rows.join(F.broadcast(snaps), "snapshot_dir").select(
        "ledger_label", "snapshot_seq", "export_file", "file_row", *RAW_FIELDS
    )


def register_csv_lines(register_rows: DataFrame) -> DataFrame:
    """Each row rendered as one fully quoted eleven-field CSV record (no terminator)."""
    return register_rows.select("export_file", "file_row", csv_record([F.col(f) for f in RAW_FIELDS]).alias("csv_line"))


def register_file_stats(register_rows: DataFrame, manifests: DataFrame) -> DataFrame:
    """Line-feed and UTF-8 byte counts of every announced export file, as its CSV text.

    A file's text is its records in row order, each followed by a line feed,
    so the counts are sums over records and need no file to be written.  Nor is any record
    rendered: to the text of its fields come two quotes for each, inner quotes once more, and commas.
    """
    rows = read_register(register_rows, manifests)
    file = ["export_file", "ledger_label", "snapshot_seq"]
    text = F.col("text")
    size, quotes = F.octet_length(text), sum((F.col(f).isNotNull().cast("int") * 2 for f in RAW_FIELDS), F.lit(0))
    without = {mark: size - F.octet_length(F.replace(text, F.lit(mark), F.lit(""))) for mark in ("\n", '"')}
    per_record = rows.select(*file, F.concat_ws("", *RAW_FIELDS).alias("text"), quotes.alias("quotes")).select(
        *file, (without["\n"] + 1).alias("lf"), (size + without['"'] + F.col("quotes") + len(RAW_FIELDS)).alias("bytes"))
    return per_record.groupBy(*file).agg(F.sum("lf").cast("bigint").alias("lines"), F.sum("bytes").cast("bigint").alias("bytes"))


def write_register_csv(register_rows: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write one CSV file per export file, records in row order.

    Files land under ``<path>/export_file=<escaped name>/``, compressed with gzip unless `compression`
    is "none"; Spark reads both alike.  All rows of one export file go to one task, which writes them
    sorted by row.
    """
    lines = register_csv_lines(register_rows)
    (
        lines.repartition("export_file")
        .sortWithinPartitions("export_file", "file_row")
        .select("export_file", "csv_line")
        .write.mode("errorifexists")
        .partitionBy("export_file")
        .option("compression", compression)
        .text(path)
    )


def read_register_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read register CSV files written by `write_register_csv`, in the form of ``register_rows``."""
    schema = T.StructType(list(RAW_REGISTER.fields) + [T.StructField("export_file", T.StringType())])
    return _in_file_order(_csv_reader(spark).schema(schema).option("basePath", path).csv(path))


def read_register_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read the files ``exports/<label>/<seq>/*.csv`` below `path`, in the form of ``register_rows``."""
    records = (
        _csv_reader(spark).schema(RAW_REGISTER).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
        .csv(f"{path.rstrip('/')}/{REGISTER_PREFIX}")
    )
    # The path comes URL-encoded, except that a plus sign stands for itself.
    file = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return _in_file_order(records.select(F.regexp_extract(file, r"(exports/[^/]+/[^/]+/[^/]+)$", 1).alias("export_file"), *RAW_FIELDS))


def announce_exports(register_rows: DataFrame, arrived_at: F.Column) -> DataFrame:
    """Manifests for exports that came without any: one for each snapshot folder that has rows.

    Label and sequence come from the folder's name; host, user and journal are unknown.
    """
    folder = F.split("snapshot_dir", "/")
    values = {
        "snapshot_dir": F.col("snapshot_dir"), "ledger_label": folder[1], "snapshot_seq": folder[2],
        "exported_at": arrived_at, "arrived_at": arrived_at,
    }
    return register_rows.select(snapshot_folder().alias("snapshot_dir")).distinct().select(
        *[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in EXPORT_MANIFESTS.fields]
    )


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    """Quoted empty fields read as '', empty unquoted fields as NULL, doubled quotes as one, and
    line breaks inside quotes stay in the value."""
    return (
        spark.read.option("multiLine", "true")
        .option("lineSep", "\n")  # else Spark takes a file's first line break, which may lie inside a field
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "\u0001")
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
    )


def _in_file_order(records: DataFrame) -> DataFrame:
    """Number each file's records from 1.  Files are read whole, since records may span lines, so
    the order in which a task reads them is the order in the file.  The table of first records has
    one row per file and is broadcast, so that no record is shuffled."""
    records = records.withColumn("_order", F.monotonically_increasing_id())
    firsts = records.groupBy("export_file").agg(F.min("_order").alias("_first"))
    return records.join(F.broadcast(firsts), "export_file").select(
        "export_file", (F.col("_order") - F.col("_first") + 1).alias("file_row"), *RAW_FIELDS
    )


# Reference SQL (DuckDB dialect).

_CSV_FIELDS_SQL = ", ".join(
    f"""CASE WHEN {f} IS NULL THEN '' ELSE '"' || replace({f}, '"', '""') || '"' END""" for f in RAW_FIELDS
)

WRITE_REGISTER_CSV_SQL = f"SELECT export_file, file_row, concat_ws(',', {_CSV_FIELDS_SQL}) AS csv_line FROM register_rows"

REGISTER_FILE_STATS_SQL = f"""
WITH s AS (SELECT snapshot_dir, min(ledger_label) AS ledger_label, min(snapshot_seq) AS snapshot_seq
           FROM export_manifests WHERE starts_with(snapshot_dir, 'exports/') GROUP BY 1),
 r AS (SELECT export_file, concat_ws(',', {_CSV_FIELDS_SQL}) AS csv_line FROM register_rows)
SELECT r.export_file, s.ledger_label, s.snapshot_seq,
       CAST(sum(1 + length(csv_line) - length(replace(csv_line, chr(10), ''))) AS BIGINT) AS lines,
       CAST(sum(octet_length(encode(csv_line)) + 1) AS BIGINT) AS bytes
FROM r JOIN s ON regexp_extract(r.export_file, '(?s)^(.*/)', 1) = s.snapshot_dir
GROUP BY r.export_file, s.ledger_label, s.snapshot_seq
"""
