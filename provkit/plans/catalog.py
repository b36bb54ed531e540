"""Catalog namespaces and load-once tables.

Tables loaded from one source folder live in their own catalog database, so two
sources never share a table by accident. With a persistent metastore the database and
its tables survive between runs, and a load that already happened is skipped; with
Spark's in-memory catalog each application gets a fresh database folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from provkit.config import warehouse_root


def source_database(spark: SparkSession, source_dir: str) -> str:
    """Name of the catalog database for tables loaded from ``source_dir`` (created if absent)."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    name = f"src_{digest}"
    if not spark.catalog.databaseExists(name):
        app = spark.sparkContext.applicationId.replace("-", "_")
        location = f"{warehouse_root(spark)}/{name}_{app}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def table_path(source_dir: str, table: str) -> str:
    """Path of a source table stored as ``<source_dir>/<table>.parquet``."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def files_version(spark: SparkSession, path: str) -> str:
    """A short name for the present state of a file or folder: its size, file count and
    modification time."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    content = store.getContentSummary(folder)
    state = (content.getLength(), content.getFileCount(), store.getFileStatus(folder).getModificationTime())
    return hashlib.sha1(repr(state).encode("utf-8")).hexdigest()[:12]


def load_table_once(
    spark: SparkSession,
    table: str,
    rows: DataFrame,
) -> DataFrame:
    """Create ``table`` from ``rows`` only if no table of that name exists; return the table.

    Creating and filling happen in one command, so a failed load leaves no half-filled
    table behind. An existing table is left unchanged.
    """
    if not spark.catalog.tableExists(table):
        rows.write.mode("errorifexists").format("parquet").saveAsTable(table)
    return spark.table(table)
