"""Provenance-log operators on made-up log lines and on the source tables."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from provkit.config import run_suffix
from provkit.operators.run_logs import (
    column_edges,
    column_usage,
    dataset_access,
    dataset_edges,
    log_dedup,
    log_repair,
    log_scan,
    run_summary,
    write_run_logs,
)
from provkit.plans import provenance
from tests.compare import assert_same_rows
from tests.conftest import source_dir
from tests.plans import plan_text

T0 = dt.datetime(2026, 1, 1)


def make_log(spark, values):
    rows = [("log-a", i, T0 + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "log_file string, line_no bigint, arrived_at timestamp, value string")


# Made-up provenance records: two runs reuse linkId 7; run B has a record without linkId.
INPUT_A = '{"applicationID":"app","applicationExecutionID":"e-1","timestamp":"100","duration":5,"user":"u","linkId":7,"inputs":[{"dataSourceType":"HIVE","dataSourceFormat":"","source":"db.s","fields":["id","x"]},{"dataSourceType":"HIVE","source":"db.t","fields":["ID","x"]}]}'
OUTPUT_A = '{"applicationID":"app","applicationExecutionID":"e-1","timestamp":"101","duration":"6ms","user":"u","linkId":7,"dataQuery":"create table db.o as select id, x","outputs":[{"dataSourceType":"HIVE","destination":"db.o","fields":["x","id"]}]}'
OUTPUT_B = '{"applicationID":"app","applicationExecutionID":"e-2","timestamp":"200","duration":1,"user":"u","linkId":7,"outputs":[{"dataSourceType":"HIVE","destination":"db.p","fields":["x"]}]}'
TEXT_B = '{"applicationID":"app","applicationExecutionID":"e-2","timestamp":"201","duration":1,"inputs":[{"dataSourceType":"HDFS","dataSourceFormat":"TXT","dataQuery":"","source":"hdfs://nn//w.txt", } ] }'
END_A = '{"applicationID":"app","applicationExecutionID":"e-1","ended":true }'
END_B = '{"applicationID":"app","applicationExecutionID":"e-2","ended":false}'


def test_repair_removes_only_trailing_commas(spark):
    lines = make_log(spark, ['{"a":"x, }", }', '{"a":[1,2,],}', '{"a":"b"}'])
    got = [(r.value, r.repaired) for r in log_repair(lines).orderBy("line_no").collect()]
    assert got == [('{"a":"x, }"}', True), ('{"a":[1,2]}', True), ('{"a":"b"}', False)]


def test_scan_labels_every_line(spark):
    lines = make_log(spark, [INPUT_A, OUTPUT_A, END_A, TEXT_B, "", "WARN queue full", '{"applicationID":"app","tim'])
    kinds = [r.kind for r in log_scan(lines).orderBy("line_no").collect()]
    assert kinds == ["input", "output", "end", "input", "blank", "corrupt", "corrupt"]
    out = log_scan(lines).where("line_no = 1").first()
    assert (out.duration, out.duration_unit, out.linkId) == (6, "ms", 7)
    assert out.event_time == dt.datetime(1970, 1, 1, 0, 1, 41)


def test_text_after_a_record_makes_its_line_corrupt_and_a_repeated_key_does_not(spark):
    lines = make_log(spark, [f"{END_A} x", END_A + END_B, f"{END_A}]", END_A.replace("{", '{"ended":false,')])
    assert [(r.kind, r.ended) for r in log_scan(lines).orderBy("line_no").collect()] == [("corrupt", None)] * 3 + [("end", True)]


def test_dedup_keeps_distinct_records_at_the_same_position(spark):
    rows = [("f", 0, T0, "x"), ("f", 0, T0 + dt.timedelta(hours=1), "x"), ("f", 0, T0, "y"), ("f", 1, T0, "x")]
    lines = spark.createDataFrame(rows, "log_file string, line_no bigint, arrived_at timestamp, value string")
    got = sorted((r.line_no, r.value, r.copies, r.arrived_at) for r in log_dedup(lines).collect())
    assert got == [(0, "x", 2, T0), (0, "y", 1, T0), (1, "x", 1, T0)]


def test_edges_stay_within_a_run_and_need_a_link(spark):
    records = log_scan(make_log(spark, [INPUT_A, OUTPUT_A, OUTPUT_B, TEXT_B]))
    access = dataset_access(records)
    assert access.count() == 5
    edges = sorted((r.applicationExecutionID, r.source, r.destination) for r in dataset_edges(access).collect())
    assert edges == [("e-1", "db.s", "db.o"), ("e-1", "db.t", "db.o")]
    cols = sorted((r.source, r.destination, r.column) for r in column_edges(column_usage(access)).collect())
    # Names match exactly: "ID" in db.t does not link to "id" in db.o.
    assert cols == [("db.s", "db.o", "id"), ("db.s", "db.o", "x"), ("db.t", "db.o", "x")]
    fmt = {r.dataset: r.format for r in access.collect()}
    assert fmt["db.s"] is None and fmt["hdfs://nn//w.txt"] == "TXT"
    query = {r.dataset: r.query for r in access.collect()}
    assert query["db.o"] == "create table db.o as select id, x"


def test_column_edges_are_matched_by_a_hash_of_their_keys(spark):
    edges = column_edges(column_usage(dataset_access(log_scan(make_log(spark, [INPUT_A, OUTPUT_A])))))
    assert plan_text(edges, "simple").count("hashpartitioning(_key#") == 2 and "_key" not in edges.columns


def test_run_summary_ends_only_on_true(spark):
    records = log_scan(make_log(spark, [INPUT_A, OUTPUT_A, END_A, OUTPUT_B, END_B]))
    got = {r.applicationExecutionID: (r.records, r.total_duration, r.ended, r.attempt) for r in run_summary(records).collect()}
    assert got == {"e-1": (3, 11, True, 1), "e-2": (2, 1, False, 2)}


def test_run_logs_round_trip(spark, scratch):
    records = log_scan(make_log(spark, [INPUT_A, OUTPUT_A, END_A, OUTPUT_B, "junk"]))
    path = os.path.join(scratch, f"logs_{run_suffix()}")
    write_run_logs(records, path)
    back = spark.read.option("lineSep", "\n").text(path)
    assert back.count() == 4
    again = log_scan(back.select(F.lit("x").alias("log_file"), F.lit(0).cast("bigint").alias("line_no"),
                                 F.current_timestamp().alias("arrived_at"), "value"))
    assert sorted(r.kind for r in again.collect()) == ["end", "input", "output", "output"]


def test_run_logs_keep_each_run_unbroken_with_its_end_last(spark, scratch):
    lines = [INPUT_A, END_A, OUTPUT_B, OUTPUT_A, END_B] * 40
    records = log_scan(make_log(spark, lines)).repartition(7)
    path = os.path.join(scratch, f"logs_{run_suffix()}")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_run_logs(records, path)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = sorted(glob.glob(f"{path}/*/part-*"))
    assert len(files) > 2
    written = []
    for file in files:
        with open(file) as f:
            written += [json.loads(line) for line in f]
    runs = [(r["applicationExecutionID"], "ended" in r) for r in written]
    assert len(runs) == 200 and runs == sorted(runs)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_run_summary_matches_reference_sql(spark, size):
    src = source_dir(size)
    assert_same_rows(provenance.run_summary_job(spark, src), src, provenance.RUN_SUMMARY_SQL)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name",
    [
        "log_scan", "log_repair", "log_dedup", "dataset_access", "column_usage", "dataset_edges",
        "column_edges", "late_arrivals", "run_retries", "dataset_last_writers", "shared_dataset_readers",
        "dataset_daily_activity",
    ],
)
def test_log_tables_match_reference_sql(spark, size, name):
    src = source_dir(size)
    job = getattr(provenance, f"{name}_job")
    sql = getattr(provenance, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, src), src, sql)


def test_late_records_retries_and_last_writers(spark):
    from provkit.operators.run_logs import dataset_last_writers, late_records, retry_report

    # Made-up records: run e-1 failed (no end marker) and was retried as e-2, which ended.
    first = '{"applicationID":"app","applicationExecutionID":"x_9-1","timestamp":"100","duration":1,"outputs":[{"destination":"db.o"}]}'
    retry = '{"applicationID":"app","applicationExecutionID":"x_9-2","timestamp":"200","duration":1,"outputs":[{"destination":"db.o"}]}'
    done = '{"applicationID":"app","applicationExecutionID":"x_9-2","ended":true}'
    rows = [
        ("f", 0, dt.datetime(1970, 1, 1, 0, 1, 41), first),
        ("f", 1, dt.datetime(1970, 1, 1, 3, 0, 0), retry),
        ("f", 2, dt.datetime(1970, 1, 1, 3, 0, 1), done),
    ]
    records = log_scan(spark.createDataFrame(rows, "log_file string, line_no bigint, arrived_at timestamp, value string"))
    late = [(r.line_no, r.delay_seconds) for r in late_records(records).collect()]
    assert late == [(1, 3 * 3600 - 200)]
    report = retry_report(run_summary(records)).first()
    assert (report.execution, report.attempts, report.first_attempt, report.last_attempt) == ("x_9", 2, 1, 2)
    assert (report.first_ended, report.last_ended, report.records) == (False, True, 3)
    writer = dataset_last_writers(dataset_access(records)).first()
    assert (writer.dataset, writer.writes, writer.last_applicationExecutionID) == ("db.o", 2, "x_9-2")


def test_reports_read_the_parsed_records(spark):
    src = source_dir("odd")
    table = provenance.provenance_records_job(spark, src)
    summary = provenance.run_summary_job(spark, src)
    assert table.count() == summary.agg(F.sum("records")).first()[0]
    assert "log_records_" in plan_text(summary) and "lineage_log" not in plan_text(summary)


def test_lines_that_land_later_reach_the_reports(spark, scratch):
    src = os.path.join(scratch, f"landed_{run_suffix()}")
    runs = []
    for lines in ([INPUT_A], [OUTPUT_B, END_B]):
        make_log(spark, lines).write.mode("append").parquet(f"{src}/lineage_log.parquet")
        runs.append(provenance.run_summary_job(spark, src).count())
    assert runs == [1, 2]


def test_shared_readers_attribute_runs_to_tenants(spark):
    from provkit.operators.run_logs import shared_dataset_readers

    # Made-up records: runs of two tenants read one shared dimension; a third run reads
    # it without touching any tenant dataset.
    def read(run, sources):
        items = ",".join('{"source":"%s"}' % s for s in sources)
        return '{"applicationID":"a","applicationExecutionID":"%s","timestamp":"1","inputs":[%s]}' % (run, items)

    lines = [
        read("r1", ["shared.dim", "t01_hr.x"]),
        read("r2", ["shared.dim", "hdfs://nn/data/t02/y.parquet"]),
        read("r2", ["shared.dim"]),
        read("r3", ["shared.dim"]),
    ]
    access = dataset_access(log_scan(make_log(spark, lines)))
    row = shared_dataset_readers(access).first()
    assert (row.dataset, row.reads, row.runs, row.tenants) == ("shared.dim", 4, 3, 2)


def test_run_logs_per_run_folders(spark, scratch):
    records = log_scan(make_log(spark, [INPUT_A, OUTPUT_A, END_A, OUTPUT_B, END_B]))
    path = os.path.join(scratch, f"runlogs_{run_suffix()}")
    write_run_logs(records, path, per_run_folders=True)
    app = os.path.join(path, "applicationID=app")
    assert sorted(os.listdir(app)) == ["applicationExecutionID=e-1", "applicationExecutionID=e-2"]
    back = spark.read.option("lineSep", "\n").text(path)
    counts = {r.applicationExecutionID: r["count"] for r in back.groupBy("applicationExecutionID").count().collect()}
    assert counts == {"e-1": 3, "e-2": 2}


def test_log_lines_are_dealt_out_before_they_are_parsed_and_never_sorted(spark):
    lines = make_log(spark, [INPUT_A, OUTPUT_A, END_A])
    plan = plan_text(provenance.clean_records(lines.union(lines), provenance.RECORD_COLUMNS), "simple")
    assert "Sort" not in plan and plan.count("Exchange") == 1
    assert plan.rindex("Generate") < plan.index("Exchange"), "parsing stands above the shuffle"
    records = provenance.clean_records(lines.union(lines), ("kind",))
    assert sorted(r.kind for r in records.collect()) == ["end", "input", "output"]


def test_longer_logs_are_cleaned_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(provenance, "LINES_PER_TASK", 20, raising=False)
    columns = ["concat('log', id % 7) as log_file", "id as line_no", "timestamp_seconds(id) as arrived_at", "'{\"version\":\"1.0\"}' as value"]
    records = provenance.clean_records(spark.range(2_000).selectExpr(*columns), ("kind",))
    tasks = records.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(tasks) > 90 and sum(r["count"] for r in tasks) == 2_000


def test_log_lines_pass_one_generator_that_repairs_and_parses_them(spark):
    plan = plan_text(log_scan(make_log(spark, [INPUT_A])), "simple")
    assert plan.count("Generate ") == 1


def test_only_whole_objects_are_records_whatever_their_last_key(spark):
    # Lines made up for the test.
    kinds = {
        '{"ended":true}': "end",
        ' {"ended":true} ': "end",
        '{"ended":true}\t\r': "end",
        '{"ended":true,}': "end",
        '{"version":"a, }","ended":true, }': "end",
        '{"ended":true,"_end_of_line":{"a":1}}': "end",
        "{}": "other",
        "{,}": "other",
        '{"user":"é 😀"}': "other",
        '{"ended":true} {"ended":true}': "corrupt",
        '{"ended":true},{"ended":true}': "corrupt",
        '{"ended":true}}': "corrupt",
        '{"ended":true,"_end_of_line":true} }': "corrupt",
        '{"ended":true,"_end_of_line":true},{"a":1}': "corrupt",
        '[{"ended":true}]': "corrupt",
        '{"ended":true,"inputs":5}': "corrupt",
        '{"ended":true': "corrupt",
        "}": "corrupt",
        "": "blank",
    }
    found = {r.value: r.kind for r in log_scan(make_log(spark, list(kinds))).select("value", "kind").collect()}
    assert found == kinds
