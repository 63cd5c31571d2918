"""Session settings and scratch locations for ledger jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every ledger job relies on: UTC dates, exact decimals, adaptive plans.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "postbook", **conf: str) -> SparkSession:
    """Start (or reuse) a session with the recommended settings plus `conf`."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the session: ``spark.checkpoint.dir`` or the context's checkpoint
    folder.  Where neither is set, a folder under the session's warehouse
    directory (the shared table storage of the cluster) is named and set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_postbook_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/postbook/{name}-{uuid.uuid4().hex}"


# Removes the shuffle files of a query once it has ended (since Spark 4.1).
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Queries run inside have the setting `name` at `value`."""
    conf = spark.conf
    before = conf.get(name, None)
    conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            conf.unset(name)
        else:
            conf.set(name, before)


def shuffle_files_removed(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries run inside leave no shuffle files; for tables that are written and then read from their files."""
    return _setting(spark, _SHUFFLE_CLEANUP, "true")


def _written(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` as Parquet and read it back; nothing needs its shuffle files any more then."""
    with shuffle_files_removed(df.sparkSession):
        df.write.partitionBy(*partition_by).option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Rows and bytes of Parquet that one task sorts at a time without spilling them.
_BUCKET_ROWS = 1_000_000
_SORTED_BYTES = 32 << 20


def _bucketed(df: DataFrame, path: str, columns: Sequence[str], rows: int) -> DataFrame:
    """Write `df`, of about `rows` rows, in buckets by `columns` and read it back.

    Grouping by these columns and any others then needs no shuffle, and files hold a row in a fraction
    of what a shuffle takes for it.  Only Spark's tables know their buckets, so the files are registered
    as one until it is resolved.  Each writing task sorts its rows by bucket, so it is given no more than it can hold.
    """
    spark, name = df.sparkSession, f"postbook_{uuid.uuid4().hex}"
    few = min(spark.sparkContext.defaultParallelism, rows // 100_000)
    writer = df.write.format("parquet").bucketBy(max(1, few, rows // _BUCKET_ROWS), *columns)
    with shuffle_files_removed(spark), _setting(spark, "spark.sql.files.maxPartitionBytes", str(_SORTED_BYTES)):
        writer.option("compression", "zstd").option("path", path).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the files stay: they lie outside the tables' own folder
    return table


class Scratch:
    """Intermediate tables of one job, in a new folder under the shared checkpoint folder.

    ``save`` computes a DataFrame once and reads it back from Parquet, which cuts its
    lineage and shows Spark its real size; executors can be lost without losing it.
    Leaving the ``with`` block removes the folder, so results that outlive the block
    must not read from it: return ``df.checkpoint()``, whose files Spark itself cleans up.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.path = scratch_path(spark, name)
        self._count = 0

    def save(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        self._count += 1
        return _written(df, f"{self.path}/{self._count}", partition_by)

    def save_bucketed(self, df: DataFrame, columns: Sequence[str], rows: int) -> DataFrame:
        """Like ``save``, with equal values of `columns` together, so that later groupings by them need no shuffle."""
        self._count += 1
        return _bucketed(df, f"{self.path}/{self._count}", columns, rows)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error: object) -> None:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df, name: str = "stage", partition_by: tuple[str, ...] = ()):
    """Compute `df` once, write it as Parquet in the shared folder, and read it back.

    Used where a result feeds several later steps or driver-side decisions:
    it is neither recomputed nor, with nondeterministic parts, recomputed
    differently, its lineage is cut, and Spark sees its real size when
    choosing join strategies.  With `partition_by`, readers filtering on those
    columns read only the matching folders.
    """
    return _written(df, scratch_path(df.sparkSession, name), partition_by)


def materialize_bucketed(df: DataFrame, columns: Sequence[str], rows: int) -> DataFrame:
    """Like `materialize`, with equal values of `columns` together, so that later groupings by them need no shuffle."""
    return _bucketed(df, scratch_path(df.sparkSession, "buckets"), columns, rows)
