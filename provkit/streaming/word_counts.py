"""Running token counts over text lines that arrive as files, with Structured Streaming.

Lines land as Parquet line-table files (``file_name``, ``line_no``, ``value``). Each
micro-batch tokenizes its new lines with the same Java split rule as the batch word
count and updates per-word counts held in Spark's state store. Progress and state live
in a checkpoint folder, so a restarted query resumes exactly where it stopped.

The sink is append-only: every micro-batch appends the words whose counts changed,
tagged with the batch id. Counts only grow, so the current count of a word is the
largest value written for it, and a batch replayed after a failure writes the same
values again without changing any result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from provkit.sources.lines import lines_matching_glob
from provkit.operators.words import tokenize

#: New files that one micro-batch reads, in bytes; a larger file is a batch of its own.
BATCH_BYTES = 16 << 30

LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("value", StringType()),
    ]
)


def streaming_lines(
    spark: SparkSession,
    source: str,
    max_bytes_per_trigger: int = BATCH_BYTES,
    schema: StructType | str = LINE_SCHEMA,
) -> DataFrame:
    """A stream of lines from the line-table files under ``source`` (a folder, a glob or
    one file), oldest file first."""
    reader = (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .option("latestFirst", "false")
    )
    path = source.rstrip("/")
    if not any(ch in path for ch in "*?[{") and path.endswith(".parquet"):
        # A single table file. The file source treats a plain path as a folder, so the
        # file is named by a glob that matches exactly it ("x.parque[t]").
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def running_word_counts(lines: DataFrame) -> DataFrame:
    """Streaming ``(word, count)`` over all lines seen so far."""
    return tokenize(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def _append_batch(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(output)

    return write


def start_word_count_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_bytes_per_trigger: int = BATCH_BYTES,
    available_now: bool = True,
    file_glob: str | None = None,
) -> StreamingQuery:
    """Start (or resume, with the same ``checkpoint``) the running word count.

    With ``available_now`` the query processes every file present at start, in
    batches of about ``max_bytes_per_trigger`` bytes of files, and then stops. With ``file_glob`` only
    lines of matching files count.
    """
    lines = streaming_lines(spark, source, max_bytes_per_trigger)
    counts = running_word_counts(lines_matching_glob(lines, file_glob) if file_glob else lines)
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_append_batch(output))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_word_counts(spark: SparkSession, output: str) -> DataFrame:
    """The latest count of every word written by :func:`start_word_count_stream`."""
    written = spark.read.schema("word string, count bigint, batch_id bigint")
    try:
        rows = written.parquet(output)
    except Exception as err:  # no batch has produced output yet
        if "PATH_NOT_FOUND" not in str(err):
            raise
        rows = spark.createDataFrame([], "word string, count bigint, batch_id bigint")
    return (
        rows.groupBy("word")
        .agg(F.max("count").cast("bigint").alias("count"))
    )


def run_word_count_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_bytes_per_trigger: int = BATCH_BYTES,
    file_glob: str | None = None,
) -> DataFrame:
    """Process all files under ``source`` to completion, then resume once from the saved
    progress (picking up any file that landed meanwhile); return the current counts."""
    for _ in range(2):
        query = start_word_count_stream(
            spark, source, output, checkpoint, max_bytes_per_trigger, file_glob=file_glob
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return current_word_counts(spark, output)


def word_count_stream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running word counts over the corpus line table read as a stream, resumed once
    from its saved progress; returns the final counts."""
    from provkit.config import scratch_path
    from provkit.plans.catalog import table_path
    from provkit.plans.corpus import CORPUS_GLOB

    return run_word_count_stream(
        spark,
        table_path(source_dir, "word_lines"),
        output=scratch_path(spark, "word-count-stream-out"),
        checkpoint=scratch_path(spark, "word-count-stream-progress"),
        file_glob=CORPUS_GLOB,
    )
