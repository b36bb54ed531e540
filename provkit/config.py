"""Locations and run identifiers shared by jobs.

Jobs never invent machine-local folders: scratch data goes under the session's
``spark.checkpoint.dir`` (a shared folder on a cluster), exports under
``provkit.output.dir`` and catalog tables under the session's warehouse.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "provkit.output.dir"
OBJECT_STORE_CONF = "provkit.object_store.uri"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def run_suffix() -> str:
    """A suffix unique to one run: wall-clock milliseconds plus a random tag.

    One suffix is shared by every destination of a run, so the outputs of a fan-out
    can be matched to each other.
    """
    return f"{int(time.time() * 1000)}_{uuid.uuid4().hex[:8]}"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session's ``spark.checkpoint.dir``.

    When the session names none, a folder under the warehouse is used; the warehouse
    is shared storage wherever managed tables work at all.
    """
    root = _conf(spark, CHECKPOINT_CONF) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{warehouse_root(spark)}/_checkpoints"
    return root.rstrip("/")


def scratch_path(spark: SparkSession, kind: str) -> str:
    """A new, unused folder path under the checkpoint root for one run's scratch data."""
    return f"{checkpoint_root(spark)}/provkit-{kind}-{run_suffix()}"


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder under which file exports are written (``provkit.output.dir``).

    Falls back to ``<warehouse>/exports`` so exports sit next to the managed tables.
    """
    root = _conf(spark, OUTPUT_DIR_CONF)
    return (root or f"{warehouse_root(spark)}/exports").rstrip("/")


def object_store_root(spark: SparkSession) -> str:
    """Object-store URI prefix (``provkit.object_store.uri``), e.g. ``s3a://bucket/path``.

    Any Hadoop file-system URI works; without the setting, exports go to
    ``<output root>/object-store``.
    """
    root = _conf(spark, OBJECT_STORE_CONF)
    return (root or f"{output_root(spark)}/object-store").rstrip("/")
