"""The streamed log equals the batch scan without redeliveries, also over restarts."""

from __future__ import annotations

import datetime as dt

import pytest

from provkit.config import run_suffix
from provkit.streaming.log_records import (
    LOG_LINES_ONCE_SQL,
    LOG_SCHEMA,
    LateLinesError,
    finished,
    log_stream_job,
    records_once,
    start_log_stream,
)
from tests.compare import assert_same_rows
from tests.conftest import source_dir

T0 = dt.datetime(2026, 1, 1)
END = '{"applicationID":"app","applicationExecutionID":"e-%d","ended":true}'


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_log_stream_matches_reference_sql(spark, size):
    src = source_dir(size)
    assert assert_same_rows(log_stream_job(spark, src), src, LOG_LINES_ONCE_SQL) > 10_000


def test_redeliveries_are_dropped_across_batches_and_late_lines_are_reported(spark, scratch):
    base = f"{scratch}/log_stream_{run_suffix()}"
    landing, out, progress = f"{base}/landing", f"{base}/out", f"{base}/progress"

    def land(i: int, *lines: tuple[int, int]) -> None:
        rows = [("f", no, T0 + dt.timedelta(hours=hour), END % no) for no, hour in lines]
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.parquet(f"{landing}/part={i}")

    def run() -> list[int]:
        finished(start_log_stream(spark, landing, out, progress, max_bytes_per_trigger=1, delay="1 day"))
        return sorted(r.line_no for r in spark.read.parquet(out).collect())

    land(0, (0, 0), (1, 0), (1, 1))
    land(1, (1, 5), (2, 6))
    assert run() == [0, 1, 2]
    land(2, (0, 20), (3, 21))
    assert run() == [0, 1, 2, 3]
    land(3, (4, 500))
    assert run() == [0, 1, 2, 3, 4]
    land(4, (5, 501))
    land(5, (6, 2))
    with pytest.raises(LateLinesError):
        run()


def test_lines_are_parsed_after_redeliveries_are_dropped(spark, scratch):
    landing = f"{scratch}/log_stream_{run_suffix()}"
    spark.createDataFrame([("f", 0, T0, END % 0)], LOG_SCHEMA).write.parquet(landing)
    plan = records_once(spark.readStream.schema(LOG_SCHEMA).parquet(landing))._jdf.queryExecution().analyzed().toString()
    assert 0 < plan.rindex("from_json") < plan.index("DeduplicateWithinWatermark")
