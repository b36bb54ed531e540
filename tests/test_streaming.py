"""The running word count resumes from saved progress and matches the batch count."""

from __future__ import annotations

import os

from provkit.config import run_suffix
from provkit.operators.words import word_counts
from provkit.streaming.word_counts import current_word_counts, start_word_count_stream


def test_restart_from_saved_progress_gives_the_batch_result(spark, scratch):
    base = os.path.join(scratch, f"stream_{run_suffix()}")
    landing, out, progress = f"{base}/landing", f"{base}/out", f"{base}/progress"
    # Made-up lines, landed as three files one after another.
    files = [
        [("f0", 0, "a b a"), ("f0", 1, ""), ("f0", 2, "x  y ")],
        [("f1", 0, "a A"), ("f1", 1, " ")],
        [("f2", 0, "b b b")],
    ]

    def land(i):
        spark.createDataFrame(files[i], "file_name string, line_no bigint, value string").coalesce(1).write.parquet(
            f"{landing}/part={i}"
        )

    land(0)
    land(1)
    start_word_count_stream(spark, landing, out, progress, max_bytes_per_trigger=1).awaitTermination()
    assert spark.read.parquet(out).select("batch_id").distinct().count() == 2
    land(2)
    start_word_count_stream(spark, landing, out, progress).awaitTermination()
    start_word_count_stream(spark, landing, out, progress).awaitTermination()

    streamed = {r.word: r["count"] for r in current_word_counts(spark, out).collect()}
    all_lines = spark.createDataFrame([r for f in files for r in f], "file_name string, line_no bigint, value string")
    batch = {r.word: r["count"] for r in word_counts(all_lines).collect()}
    assert streamed == batch
    assert batch["a"] == 3 and batch[""] == 2
