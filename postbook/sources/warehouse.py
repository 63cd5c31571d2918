"""Access to the tables of a ledger warehouse directory.

A warehouse directory holds one Parquet dataset per table
(``<root>/<name>.parquet``): the raw inputs waiting to be loaded
(``register_rows``, ``journal_xacts``, ``export_manifests``, ``org_links``)
and the five store tables (``ledger_sources``, ``ledger_versions``,
``ledger_metadata``, ``ledger_stats``, ``ledger_content``).  Every table is
read with its declared schema, never inferred.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from postbook.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, root: str, name: str, required: bool = True) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema.

    A table that is absent reads as empty when ``required`` is false.
    """
    schema = TABLE_SCHEMAS[name]
    path = f"{root.rstrip('/')}/{name}.parquet"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if required or "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


@dataclass
class Warehouse:
    """Lazily read tables of one warehouse directory."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, required=not name.endswith("_stats"))
        return self._cache[name]

    @property
    def register_rows(self) -> DataFrame:
        return self.table("register_rows")

    @property
    def journal_xacts(self) -> DataFrame:
        return self.table("journal_xacts")

    @property
    def export_manifests(self) -> DataFrame:
        return self.table("export_manifests")

    @property
    def ledger_content(self) -> DataFrame:
        return self.table("ledger_content")

    @property
    def ledger_sources(self) -> DataFrame:
        return self.table("ledger_sources")

    @property
    def ledger_versions(self) -> DataFrame:
        return self.table("ledger_versions")

    @property
    def ledger_metadata(self) -> DataFrame:
        return self.table("ledger_metadata")

    @property
    def ledger_stats(self) -> DataFrame:
        return self.table("ledger_stats")

    @property
    def org_links(self) -> DataFrame:
        return self.table("org_links")

    def store(self) -> "StoreTables":
        return StoreTables(
            sources=self.ledger_sources,
            versions=self.ledger_versions,
            metadata=self.ledger_metadata,
            stats=self.ledger_stats,
            content=self.ledger_content,
        )

    def branch_store(self) -> "StoreTables":
        """The store of a second office, kept beside the main one in tables named ``branch_*``."""
        return StoreTables(**{part: self.table(f"branch_{part}") for part in ("sources", "versions", "metadata", "stats", "content")})


@dataclass
class StoreTables:
    """The five tables of the versioned store, as DataFrames."""

    sources: DataFrame
    versions: DataFrame
    metadata: DataFrame
    stats: DataFrame
    content: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "ledger_sources": self.sources,
            "ledger_versions": self.versions,
            "ledger_metadata": self.metadata,
            "ledger_stats": self.stats,
            "ledger_content": self.content,
        }
