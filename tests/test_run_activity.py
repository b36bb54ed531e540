"""Overlapping writers, bursts of activity, durations and piecewise log loads."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from provkit.config import run_suffix
from provkit.operators.run_activity import duration_quantiles, duration_sketches, overlapping_writers, run_sessions
from provkit.plans import log_loads, provenance
from tests.compare import assert_same_rows
from tests.conftest import source_dir
from tests.plans import assert_no_python


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_overlapping_writers_match_reference_sql(spark, size):
    src = source_dir(size)
    df = provenance.overlapping_writers_job(spark, src)
    assert_same_rows(df, src, provenance.OVERLAPPING_WRITERS_SQL)
    assert_no_python(df)


@pytest.mark.parametrize("span", [1, 5_000_000, 10**12])
def test_overlaps_are_counted_across_cells(spark, span):
    draw = random.Random(7)
    rows = [(draw.choice(["a", "b", None]), f"r{draw.randrange(40)}", draw.randrange(60)) for _ in range(150)]
    access = spark.createDataFrame([*rows, ("a", "r1", None), ("c", "alone", 3)], "dataset string, run string, t long")
    access = access.selectExpr(
        "'output' as direction", "dataset", "nullif(run, 'r2') as applicationID", "run as applicationExecutionID", "timestamp_seconds(t) as event_time"
    )
    times = defaultdict(list)
    for dataset, run, t in rows:
        if dataset:
            times[dataset, run].append(t)
    expected = {}
    for (dataset, run), mine in times.items():
        theirs = [t for (d, r), t in times.items() if d == dataset and r != run]
        others = sum(min(t) <= max(mine) and min(mine) <= max(t) for t in theirs)
        if others:
            expected[dataset, run] = (len(mine), others)
    found = overlapping_writers(access, span).collect()
    assert {(r.dataset, r.applicationExecutionID): (r.writes, r.others) for r in found} == expected
    assert overlapping_writers(access.limit(0)).isEmpty()


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_run_sessions_match_reference_sql(spark, size):
    src = source_dir(size)
    df = provenance.run_sessions_job(spark, src)
    assert assert_same_rows(df, src, provenance.RUN_SESSIONS_SQL) > 10
    assert_no_python(df)


def test_a_burst_ends_after_more_than_the_silence(spark):
    rows = [("a", "r1", 0, 5), ("a", "r1", 60, None), ("a", "r2", 121, 7), (None, None, 500, None), ("a", "r3", None, 9)]
    records = spark.createDataFrame(rows, "applicationID string, applicationExecutionID string, t long, duration long")
    records = records.withColumn("event_time", F.timestamp_seconds("t"))
    found = run_sessions(records, "60 seconds").collect()
    plain = {(r.applicationID, r.first_time.timestamp(), r.last_time.timestamp(), r.records, r.total_duration, r.runs_started) for r in found}
    assert plain == {("a", 0, 60, 2, 5, 1), ("a", 121, 121, 1, 7, 1), (None, 500, 500, 1, None, 1)}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_duration_quantiles_are_close_in_rank(spark, size):
    records = provenance.log_records(spark, source_dir(size)).where("duration is not null")
    day = F.to_date("event_time").alias("day")
    exact = defaultdict(list)
    for r in records.select("applicationID", day, "duration").collect():
        exact[r.applicationID, r.day].append(r.duration)
    found = provenance.duration_quantiles_job(spark, source_dir(size)).collect()
    assert {(r.applicationID, r.day) for r in found} == set(exact)
    # All days together, from the same sketches.
    whole = duration_quantiles(duration_sketches(records), ["applicationID"]).collect()
    for r in whole:
        exact[r.applicationID, "all"] = [d for (app, day), values in exact.items() if app == r.applicationID and day != "all" for d in values]
    for r in [*found, *whole]:
        values = exact[r.applicationID, r.day if "day" in r else "all"]
        assert (r.records, r.longest) == (len(values), max(values))
        for rank, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below, up_to = (sum(v < value for v in values), sum(v <= value for v in values))
            assert below / len(values) - 0.01 <= rank <= up_to / len(values) + 0.01


def test_each_log_line_is_loaded_once_from_new_files_only(spark, scratch):
    src, landing = source_dir("odd"), f"{scratch}/landing_{run_suffix()}"
    table = f"default.records_{run_suffix()}"
    lines = provenance.log_lines(spark, src)
    half = F.pmod(F.xxhash64("log_file", "line_no", "value"), F.lit(2))
    lines.where(half == 0).repartition(2).write.parquet(landing)
    assert log_loads.load_new_records(spark, landing, table) == 2
    assert log_loads.load_new_records(spark, landing, table) == 0
    before = spark.table(table).count()
    # The next files deliver some lines again.
    lines.where((half == 1) | (F.col("line_no") % 3 == 0)).coalesce(1).write.mode("append").parquet(landing)
    assert log_loads.load_new_records(spark, landing, table) == 1
    found = spark.table(table).drop("_line", "arrived_at")
    expected = provenance.log_records(spark, src).drop("arrived_at")
    assert found.count() == expected.count() > before > 0
    assert found.exceptAll(expected.select(found.columns)).isEmpty()


def test_a_load_that_failed_before_its_files_were_listed_can_be_repeated(spark):
    src, table = source_dir("odd"), f"default.records_{run_suffix()}"
    path = f"{src}/lineage_log.parquet"
    assert log_loads.load_new_records(spark, path, table) == 1
    count = spark.table(table).count()
    spark.sql(f"ALTER TABLE {table}_files RENAME TO {table}_lost")
    assert log_loads.load_new_records(spark, path, table) == 1
    assert spark.table(table).count() == count
