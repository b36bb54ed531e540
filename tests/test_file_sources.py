"""File readers on real files written by the tests: text with file names, JSON Lines
from several paths, and globs."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from provkit.config import run_suffix
from provkit.sources.files import json_scan, parquet_scan, text_scan


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_text_scan_keeps_carriage_returns_and_file_names(spark, scratch):
    base = os.path.join(scratch, f"text_{run_suffix()}")
    _write(f"{base}/a/one.txt", "x y\r\n\nlast")
    _write(f"{base}/b/two.txt", "z\n")
    rows = sorted((os.path.basename(r.file_name), r.value) for r in text_scan(spark, f"{base}/*/*.txt").collect())
    assert rows == [("one.txt", ""), ("one.txt", "last"), ("one.txt", "x y\r"), ("two.txt", "z")]


def test_glob_without_files_is_an_error(spark, scratch):
    with pytest.raises(AnalysisException):
        text_scan(spark, os.path.join(scratch, f"none_{run_suffix()}", "*.txt")).collect()


def test_json_scan_unions_keys_of_several_files(spark, scratch):
    base = os.path.join(scratch, f"json_{run_suffix()}")
    # Made-up people records, including a line that is not JSON.
    _write(f"{base}/people1.json", '{"name": "Ann", "age": 30, "zip": "01234"}\n')
    _write(f"{base}/people2.json", '{"name": "Bo", "age": 41, "phone": "555"}\nnot json\n')
    _write(f"{base}/people3.json", '{"name": "Cy", "email": "c@example.invalid"}\n')
    df = json_scan(spark, [f"{base}/people1.json", f"{base}/people2.json", f"{base}/people3.json"])
    assert df.columns == ["_corrupt_record", "age", "email", "name", "phone", "zip"]
    assert dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)["age"] == "bigint"
    rows = {r.name: (r.age, r.zip) for r in df.select("name", "age", "zip").collect()}
    assert rows == {"Ann": (30, "01234"), "Bo": (41, None), "Cy": (None, None), None: (None, None)}


def test_parquet_scan_reads_only_requested_columns(spark, scratch):
    path = os.path.join(scratch, f"pq_{run_suffix()}")
    spark.createDataFrame([(1, "a", "x")], "id bigint, name string, other string").write.parquet(path)
    df = parquet_scan(spark, path, ["id", "name"])
    assert df.columns == ["id", "name"]
    from tests.plans import plan_text

    assert "ReadSchema: struct<id:bigint,name:string>" in plan_text(df)


