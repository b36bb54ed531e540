"""Loading a growing provenance log piece by piece: only files that are new since the last load are read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provkit.plans.catalog import source_database, table_path
from provkit.plans.provenance import LOG_COLUMNS, RECORD_COLUMNS, clean_records

#: What tells one log line from another; ``_line`` is the fingerprint of its text.
LINE_KEY = ("log_file", "line_no", "_line")
FILE_KEY = ["path", "length", "modificationTime"]


def files_to_load(spark: SparkSession, path: str, manifest: str) -> DataFrame:
    """``path``, ``length`` and ``modificationTime`` of the files under ``path`` that ``manifest`` does not list.

    Files are listed, not opened. A file that has changed since it was loaded counts as new.
    """
    present = spark.read.format("binaryFile").load(path).select(*FILE_KEY)
    if not spark.catalog.tableExists(manifest):
        return present
    return present.join(spark.table(manifest), FILE_KEY, "left_anti")


def load_new_records(spark: SparkSession, path: str, table: str) -> int:
    """Append the cleaned records of new log files to ``table``; return the number of files read.

    The files of every load are listed in ``<table>_files``, after their records are in the table. A
    load that fails in between is simply repeated: lines that the table already holds are left out,
    as are lines delivered again in a later file, so each line counts once. The first delivery that
    was loaded stays. Only the keys of earlier records are read, not their contents. Loads of one
    table must not run at the same time.
    """
    manifest = f"{table}_files"
    files = files_to_load(spark, path, manifest).collect()
    if not files:
        return 0
    lines = spark.read.parquet(*[f.path for f in files]).select(*LOG_COLUMNS)
    records = clean_records(lines, (*RECORD_COLUMNS, "_line"))
    if spark.catalog.tableExists(table):
        known = spark.table(table).select(*(F.col(c).alias(f"known_{c}") for c in LINE_KEY))
        same = [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in LINE_KEY]
        records = records.join(known, same, "left_anti")
    records.write.mode("append").format("parquet").saveAsTable(table)
    listed = spark.createDataFrame(files, "path string, length long, modificationTime timestamp")
    listed.write.mode("append").format("parquet").saveAsTable(manifest)
    return len(files)


def log_increment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned log records, after adding those of files that landed since the last call."""
    table = f"{source_database(spark, source_dir)}.loaded_log_records"
    load_new_records(spark, table_path(source_dir, "lineage_log"), table)
    return spark.table(table).drop("_line")
