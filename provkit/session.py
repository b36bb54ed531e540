"""Building a SparkSession with the settings these jobs are designed for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings the jobs rely on; callers may override any of them.
RECOMMENDED_CONF = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Timestamps in logs are UTC epoch seconds.
    "spark.sql.session.timeZone": "UTC",
    # Running counts keep their state in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "provkit",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with :data:`RECOMMENDED_CONF` plus ``conf``.

    Set ``spark.checkpoint.dir`` (a folder all executors share) and, for exports,
    ``provkit.output.dir``; on small local data a lower
    ``spark.sql.adaptive.coalescePartitions.minPartitionSize`` keeps partitioned
    writes parallel.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
