"""Job behaviour beyond row equality: load-once tables, sink fan-out, previews,
schema inference, estimate accuracy and plan shape."""

from __future__ import annotations

import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from provkit.config import run_suffix
from provkit.operators.relational import skew_safe_join
from provkit.plans import corpus, customers, occupations
from tests.compare import duckdb_rows
from tests.conftest import source_dir
from tests.plans import plan_text


def test_occupations_load_only_when_absent(spark):
    table = f"occ_{run_suffix()}"
    first = spark.createDataFrame([("C1\td\t1\t2",)], "value string")
    second = spark.createDataFrame([("C9\tz\t9\t9",), ("C8\tz\t8\t8",)], "value string")
    assert [r.code for r in occupations.load_occupations(spark, first, table).collect()] == ["C1"]
    assert [r.code for r in occupations.load_occupations(spark, second, table).collect()] == ["C1"]


def test_customer_copies_are_equal(spark, scratch):
    df = spark.read.parquet(os.path.join(source_dir("odd"), "customer_records.parquet")).select("id", "name")
    a, b = os.path.join(scratch, f"c1_{run_suffix()}"), os.path.join(scratch, f"c2_{run_suffix()}")
    first = customers.copy_to_parquet_twice(df, a, b)
    assert sorted(first.collect()) == sorted(spark.read.parquet(b).collect()) == sorted(df.collect())


def test_word_count_text_exports(spark, scratch):
    src = source_dir("sf0.01")
    counts = corpus.word_counts(corpus.corpus_lines(spark, src))
    base = os.path.join(scratch, f"wc_{run_suffix()}")
    stored = corpus.export_word_counts(counts, f"{base}/pairs", f"{base}/total", f"{base}/stage")
    pairs = spark.read.option("lineSep", "\n").text(f"{base}/pairs").collect()
    total = spark.read.option("lineSep", "\n").text(f"{base}/total").collect()
    assert len(pairs) == stored.count()
    assert all(r.value.startswith("(") and r.value.endswith(")") for r in pairs)
    assert [r.value for r in total] == [str(sum(r["count"] for r in stored.collect()))]


def test_glob_without_match_is_an_error(spark):
    lines = spark.createDataFrame([("other/a.txt", 0, "x")], "file_name string, line_no bigint, value string")
    from provkit.sources.lines import NoMatchingFilesError, lines_matching_glob, require_some_rows

    with pytest.raises(NoMatchingFilesError):
        require_some_rows(lines_matching_glob(lines, corpus.CORPUS_GLOB), corpus.CORPUS_GLOB)


def _schema_model(values):
    """Spark's JSON Lines inference for flat objects, written out for the test."""
    kinds, corrupt = {}, False
    for v in values:
        if v.strip() == "":
            continue
        try:
            obj = json.loads(v)
        except ValueError:
            corrupt = True
            continue
        if not isinstance(obj, dict):
            corrupt = True
            continue
        for k, x in obj.items():
            t = ("boolean" if isinstance(x, bool) else "bigint" if isinstance(x, int)
                 else "double" if isinstance(x, float) else "string" if isinstance(x, str)
                 else None if x is None else "other")
            kinds.setdefault(k, set()).add(t)
    out = {}
    for k, ts in kinds.items():
        ts = ts - {None}
        if not ts:
            out[k] = "string"
        elif ts <= {"bigint", "double"}:
            out[k] = "double" if "double" in ts else "bigint"
        elif len(ts) == 1:
            out[k] = ts.pop()
        else:
            out[k] = "string"
    if corrupt:
        out["_corrupt_record"] = "string"
    return out


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_distinct_words_within_two_percent(spark, size):
    src = source_dir(size)
    row = corpus.approx_distinct_words_job(spark, src).first()
    _, exact = duckdb_rows(src, "WITH t AS (" + corpus._TOKENS_SQL + ") SELECT count(*), count(DISTINCT word) FROM t")
    tokens, distinct = exact[0]
    assert row.tokens == tokens
    assert abs(row.distinct_est - distinct) <= 0.02 * distinct


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_frequent_words_meet_the_bounds(spark, size):
    src = source_dir(size)
    got = {r.word: r.count_est for r in corpus.approx_word_frequencies_job(spark, src).collect()}
    _, exact = duckdb_rows(src, corpus.ALL_WORD_COUNTS_SQL)
    counts = dict(exact)
    total = sum(counts.values())
    for w, c in counts.items():
        if c >= 0.001 * total:
            assert w in got
        if c < 0.0005 * total:
            assert w not in got
    for w, est in got.items():
        assert abs(est - counts[w]) <= 0.0001 * total


def test_glob_prefix_reaches_the_parquet_scan(spark):
    plan = plan_text(corpus.input_manifest_job(spark, source_dir("sf0.01")))
    assert "PushedFilters" in plan and "StringStartsWith(file_name,corpus/)" in plan
    assert "ReadSchema: struct<file_name:string>" in plan


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_skew_split_on_real_hot_codes_equals_plain_join(spark, size):
    src = source_dir(size)
    occ = occupations.occupations_for(spark, src).select("code", "description", "salary")
    jobs = spark.read.parquet(os.path.join(src, "job_codes.parquet")).select("job_id", "code")
    plain = sorted(tuple(r) for r in occ.join(jobs, "code").collect())
    # Tiny splits force the grid path for every key with more rows.
    split = sorted(tuple(r) for r in skew_safe_join(occ, jobs, "code", rows_per_split=3).collect())
    assert split == plain
    logged = sorted(tuple(r) for r in occupations.logged_job_salary_join(spark, occ, jobs).collect())
    assert logged == sorted(tuple(r) for r in occupations.job_salary_join(spark, occ, jobs).collect())


def test_a_key_with_a_tiny_share_of_all_rows_is_split_too(spark):
    one = spark.range(60).selectExpr("'busy' as k", "id as v")
    many = spark.range(200_000).selectExpr("cast(id as string) as k", "id as v").unionByName(one)
    joined = skew_safe_join(many, one.withColumnRenamed("v", "w"), "k", rows_per_split=10)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = joined.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(r["count"] for r in tasks) == 3_600 and len(tasks) > 4
