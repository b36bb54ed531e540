"""Hand-written rows for values that once went wrong."""

from __future__ import annotations

from pyspark.sql import functions as F

from provkit.functions.records import is_single_json_value, json_decode_strict
from provkit.functions.text import hive_int, java_split
from provkit.operators.run_logs import shared_dataset_readers
from provkit.operators.words import distinct_token_estimate


def test_a_run_counts_for_every_tenant_it_touches(spark):
    rows = [("app", "1", "input", name) for name in ("shared.codes", "t01_db.a", "t02_db.b")]
    access = spark.createDataFrame(
        rows, "applicationID string, applicationExecutionID string, direction string, dataset string"
    )
    row = shared_dataset_readers(access).first()
    assert (row.dataset, row.reads, row.runs, row.tenants) == ("shared.codes", 1, 1, 2)


def test_the_empty_token_is_a_distinct_token(spark):
    row = distinct_token_estimate(spark.createDataFrame([("",), ("a",)], "value string")).first()
    assert (row.tokens, round(row.distinct_est)) == (2, 2)


def test_json_of_a_megabyte_decodes_and_trailing_text_does_not(spark):
    long = '{"a":"' + "x" * 1_000_000 + '"}'
    texts = [long, '{"a":"b"} tail', '{"a":"b"}{"a":"c"}', '{"a":"]"}', '{"a":"b"}]', "", None]
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    ok, values = json_decode_strict("value", {"a": "string"})
    found = df.select(ok.alias("ok"), F.length(values["a"]).alias("n"), is_single_json_value("value").alias("one")).collect()
    assert [(r.n, r.one) for r in found] == [
        (1_000_000, True), (None, False), (None, False), (1, True), (None, False), (None, False), (None, False)
    ]


def test_a_dot_needs_digits_before_but_not_after_it(spark):
    df = spark.createDataFrame([("4",), ("4.7",), ("4.",), (".5",), ("4.x",)], "value string")
    assert [r[0] for r in df.select(hive_int("value")).collect()] == [4, 4, 4, None, None]


def test_split_drops_a_long_trailing_run_of_separators(spark):
    df = spark.createDataFrame([("a" + " " * 200_000 + "b" + " " * 200_000,), ("  ",)], "value string")
    assert [r[0] for r in df.select(F.size(java_split("value", " "))).collect()] == [200_001, 0]
