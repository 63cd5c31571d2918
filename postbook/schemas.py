"""Column lists and schemas of the ledger warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten columns that decide whether two postings are the same posting.
CONTENT = [
    "ledger_date",
    "ledger_payee",
    "ledger_account",
    "ledger_commodity",
    "ledger_amount",
    "ledger_cleared",
    "ledger_virtual",
    "ledger_note",
    "ledger_cost",
    "ledger_code",
]

# The eleven raw text fields of a register export, in file order.
RAW_FIELDS = [
    "tx_line",
    "tx_date",
    "tx_payee",
    "tx_account",
    "tx_commodity",
    "tx_amount",
    "tx_cleared",
    "tx_virtual",
    "tx_note",
    "tx_cost",
    "tx_code",
]

# Raw fields that must parse; the order is the order in which errors are reported.
PARSED_FIELDS = ["tx_line", "tx_date", "tx_amount", "tx_cleared", "tx_virtual", "tx_cost"]

MONEY = T.DecimalType(14, 2)
TOTAL = T.DecimalType(38, 2)

CONTENT_FIELDS = [
    T.StructField("ledger_date", T.DateType()),
    T.StructField("ledger_payee", T.StringType()),
    T.StructField("ledger_account", T.StringType()),
    T.StructField("ledger_commodity", T.StringType()),
    T.StructField("ledger_amount", MONEY),
    T.StructField("ledger_cleared", T.BooleanType()),
    T.StructField("ledger_virtual", T.BooleanType()),
    T.StructField("ledger_note", T.StringType()),
    T.StructField("ledger_cost", MONEY),
    T.StructField("ledger_code", T.StringType()),
]


def _long(name: str) -> T.StructField:
    return T.StructField(name, T.LongType())


def _str(name: str) -> T.StructField:
    return T.StructField(name, T.StringType())


def _ts(name: str) -> T.StructField:
    return T.StructField(name, T.TimestampType())


LEDGER_CONTENT = T.StructType(
    [_long("source_id"), _long("version_from"), _long("version_to"), _long("ledger_line"), _long("ledger_entry")]
    + CONTENT_FIELDS
)
LEDGER_SOURCES = T.StructType([_long("source_id"), _str("ledger_label"), _ts("first_loaded")])
LEDGER_VERSIONS = T.StructType([_long("source_id"), _ts("created_on"), _long("ledger_version")])
LEDGER_METADATA = T.StructType(
    [_long("source_id"), _long("ledger_version"), _str("metadata_label"), _str("metadata_value")]
)
LEDGER_STATS = T.StructType([_long("source_id"), _long("ledger_version"), _str("stats_label"), _long("stats_value")])

REGISTER_ROWS = T.StructType([_str("export_file"), _long("file_row")] + [_str(f) for f in RAW_FIELDS])
RAW_REGISTER = T.StructType([_str(f) for f in RAW_FIELDS])

JOURNAL_POSTING = T.StructType(
    [
        _str("account"),
        _str("commodity"),
        T.StructField("amount", MONEY),
        T.StructField("cost", MONEY),
        T.StructField("cleared", T.BooleanType()),
        T.StructField("virtual", T.BooleanType()),
        _str("note"),
    ]
)
JOURNAL_XACTS = T.StructType(
    [
        _str("ledger_label"),
        _long("snapshot_seq"),
        _long("xact_line"),
        T.StructField("xact_date", T.DateType()),
        _str("payee"),
        _str("code"),
        _str("note"),
        T.StructField("postings", T.ArrayType(JOURNAL_POSTING)),
    ]
)
EXPORT_MANIFESTS = T.StructType(
    [
        _str("snapshot_dir"),
        _str("ledger_label"),
        _long("snapshot_seq"),
        _ts("exported_at"),
        _ts("arrived_at"),
        _str("hostname"),
        _str("user_name"),
        _str("journal_file"),
    ]
)
ORG_LINKS = T.StructType([_str("parent_label"), _str("parent_account"), _str("child_label"), _str("child_account")])

# Tables of a ledger warehouse directory, by name.
TABLE_SCHEMAS = {
    "register_rows": REGISTER_ROWS,
    "journal_xacts": JOURNAL_XACTS,
    "export_manifests": EXPORT_MANIFESTS,
    "ledger_content": LEDGER_CONTENT,
    "ledger_sources": LEDGER_SOURCES,
    "ledger_versions": LEDGER_VERSIONS,
    "ledger_metadata": LEDGER_METADATA,
    "ledger_stats": LEDGER_STATS,
    "org_links": ORG_LINKS,
    "branch_content": LEDGER_CONTENT,
    "branch_sources": LEDGER_SOURCES,
    "branch_versions": LEDGER_VERSIONS,
    "branch_metadata": LEDGER_METADATA,
    "branch_stats": LEDGER_STATS,
}

# The five tables of the versioned store.
STORE_TABLES = ["ledger_sources", "ledger_versions", "ledger_metadata", "ledger_stats", "ledger_content"]

# Columns of a typed batch posting: where it came from, its place, then CONTENT.
BATCH_COLUMNS = ["ledger_label", "snapshot_seq", "ledger_line", "ledger_entry"] + CONTENT

# Columns of the history table as loads report it: the label instead of the source id.
HISTORY_COLUMNS = ["ledger_label", "version_from", "version_to", "ledger_line", "ledger_entry"] + CONTENT
