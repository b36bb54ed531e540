"""Readers for files on any Hadoop file system (local, HDFS, object stores).

These are thin on purpose: Spark's own readers do the planning, pushdown and
parallel scanning. They add the two things jobs keep needing - the source file of each
row, and an error when a glob matches nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def parquet_scan(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str] = ()) -> DataFrame:
    """Read Parquet; with ``columns``, only those columns are read from the files."""
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.parquet(*paths)
    return df.select(*columns) if columns else df


def json_scan(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read JSON Lines from one path, a glob or several paths as one table.

    Without a schema, Spark infers one over all files: the keys of every file are
    unioned and sorted by name, integers become ``bigint``, and a line that is not JSON
    gives a row of NULLs (with its text in ``_corrupt_record``).
    """
    paths = [path] if isinstance(path, str) else list(path)
    reader = spark.read.option("mode", "PERMISSIVE").option("lineSep", "\n")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(paths)


def text_scan(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One row per line: ``file_name`` (the source file) and ``value`` (the line).

    A glob that matches no file is an error, raised by Spark when the scan is planned.
    Lines end at ``\\n`` only, so a carriage return stays part of its line.
    """
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.option("lineSep", "\n").text(paths)
    return df.select(F.col("_metadata.file_path").alias("file_name"), "value")
