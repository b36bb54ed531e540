"""Provenance-log lines typed as they land, each delivered line once.

A stream reads newly landed files, types and labels their lines like the batch scan, and drops
lines that were delivered before. It remembers a fixed-size key per line for a bounded time, so its state
does not grow with the age of the log. Progress, state and the list of finished files live in
folders: a restarted query goes on where it stopped, and no line is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from provkit.config import scratch_path
from provkit.operators.run_logs import line_fingerprint, log_scan
from provkit.plans.catalog import table_path
from provkit.plans.provenance import LOG_SCAN_SQL
from provkit.streaming.word_counts import BATCH_BYTES, streaming_lines

LOG_SCHEMA = "log_file string, line_no bigint, arrived_at timestamp, value string"
#: A line may be delivered again, or land behind newer ones, by this much.
REDELIVERY_DELAY = "30 days"


class LateLinesError(RuntimeError):
    """Lines landed too late to be compared with those before them."""


def records_once(lines: DataFrame, delay: str = REDELIVERY_DELAY) -> DataFrame:
    """A stream of log lines, typed by ``log_scan``, without repeated deliveries.

    Deliveries are the same if file, line number and text are. Which of them passes is left to the
    order of arrival, so ``arrived_at`` is not kept. Lines are compared as text and parsed after
    that, in as many tasks as the state has partitions, however few files they landed in.
    """
    line = line_fingerprint(F.col("value"))
    keyed = lines.withColumns({"_x": line["x"], "_m": line["m"]}).withWatermark("arrived_at", delay)
    once = keyed.dropDuplicatesWithinWatermark(["log_file", "line_no", "_x", "_m"])
    return log_scan(once).drop("arrived_at")


def start_log_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_bytes_per_trigger: int = BATCH_BYTES,
    delay: str = REDELIVERY_DELAY,
) -> StreamingQuery:
    """Start, or resume with the same ``checkpoint``, typing the files that have landed in ``source``.

    The query appends Parquet to ``output`` and stops when it has read all files present.
    """
    lines = streaming_lines(spark, source, max_bytes_per_trigger, LOG_SCHEMA)
    writer = records_once(lines, delay).writeStream.format("parquet").outputMode("append")
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start(output)


def finished(query: StreamingQuery) -> None:
    """Wait for a query of :func:`start_log_stream`; fail if it had to leave out late lines."""
    query.awaitTermination()
    late = sum(op.numRowsDroppedByWatermark for p in query.recentProgress for op in p.stateOperators)
    if late:
        raise LateLinesError(f"{late} lines landed later than the delay allows")


def log_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The provenance log read as a stream, resumed once: every delivered line once, typed."""
    output, progress = scratch_path(spark, "log-stream-out"), scratch_path(spark, "log-stream-progress")
    for _ in range(2):
        finished(start_log_stream(spark, table_path(source_dir, "lineage_log"), output, progress))
    return spark.read.parquet(output).drop("inputs", "outputs")


# Reference SQL (DuckDB dialect) stating what log_stream_job returns.
LOG_LINES_ONCE_SQL = f"SELECT DISTINCT * EXCLUDE (arrived_at) FROM ({LOG_SCAN_SQL})"
