"""Relational operators, records and sinks on small frames built by the tests."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from provkit.functions.records import json_decode_strict, json_encode
from provkit.operators.relational import (
    anti_join_counts,
    filter_threshold,
    group_mean,
    join_count_mean,
    skew_safe_join,
)
from provkit.operators.words import distinct_token_estimate, frequent_tokens, token_total, word_counts
from provkit.plans.occupations import quarantine_occupation_lines
from provkit.plans.students import audit_student_lines


def test_threshold_is_strict_and_drops_null(spark):
    df = spark.createDataFrame([(180000,), (180001,), (None,)], "sal int")
    assert [r.sal for r in filter_threshold(df, "sal", 180000).collect()] == [180001]


def test_join_multiplies_duplicates_and_ignores_null_and_case(spark):
    left = spark.createDataFrame([("k", 1), ("k", 2), (None, 3), ("Ann", 4)], "code string, a int")
    right = spark.createDataFrame([("k", 10), ("k", 20), (None, 30), ("ann", 40)], "code string, b int")
    rows = skew_safe_join(left, right, "code").collect()
    assert len(rows) == 4 and all(r.code == "k" for r in rows)
    assert skew_safe_join(left, right, "code").columns == ["code", "a", "b"]


def test_group_mean_ignores_nulls(spark):
    df = spark.createDataFrame([("x", 1), ("x", 2), ("x", None), ("y", None)], "k string, v int")
    got = {r.k: (r.n, r.avg_v) for r in group_mean(df, "k", count_name="n").collect()}
    assert got == {"x": (3, 1.5), "y": (1, None)}


def test_join_count_mean_equals_the_joined_rows(spark):
    # Made-up people and salaries with a hot key, NULL keys and NULL salaries.
    people = [("Maro", "HOT")] * 7 + [("Ann", "HOT"), ("Ann", "C1"), ("", "C1"), ("Bo", None), ("Cy", "NONE")]
    sal = [("HOT", 100), ("HOT", 300), ("HOT", None), ("C1", 50), (None, 999)]
    p = spark.createDataFrame(people, "first_name string, code string")
    s = spark.createDataFrame(sal, "code string, sal int")
    fast = {r.first_name: (r.joined_rows, r.avg_sal) for r in join_count_mean(p, s, "code", "first_name", "sal", "joined_rows", "avg_sal").collect()}
    brute = {
        r.first_name: (r.n, r.a)
        for r in p.join(s, "code").groupBy("first_name").agg(F.count("*").alias("n"), F.avg("sal").alias("a")).collect()
    }
    assert fast == brute
    assert fast["Maro"] == (21, 200.0)


def test_anti_join_counts(spark):
    facts = spark.createDataFrame([("a",), ("a",), ("b",), ("z",)], "code string")
    dims = spark.createDataFrame([("b",), (None,)], "code string")
    got = {r.code: r.lines for r in anti_join_counts(facts, dims, "code", "lines").collect()}
    assert got == {"a": 2, "z": 1}


def test_word_counts_follow_java_split(spark):
    lines = spark.createDataFrame([("a  a",), ("A",), ("",), (" ",)], "value string")
    counts = {r.word: r["count"] for r in word_counts(lines).collect()}
    assert counts == {"a": 2, "A": 1, "": 2}
    assert token_total(lines).first().tokens == 5


def test_frequent_tokens_threshold(spark):
    lines = spark.createDataFrame([("a a a b",), ("c",)], "value string")
    got = {r.word: r.count_est for r in frequent_tokens(word_counts(lines), 0.3).collect()}
    assert got == {"a": 3}


def test_distinct_estimate_is_close(spark):
    words = " ".join(f"w{i}" for i in range(20000))
    lines = spark.createDataFrame([(words,), ("w1 w2",)], "value string")
    row = distinct_token_estimate(lines).first()
    assert row.tokens == 20002
    assert abs(row.distinct_est - 20000) <= 0.02 * 20000


def test_json_encode_defaults_and_escaping(spark):
    df = spark.createDataFrame([(None, 5), ('Q"\\\n é', 6)], "name string, id bigint")
    enc = [r.j for r in df.select(json_encode([("name", "name", ""), ("id", "id", 0)]).alias("j")).collect()]
    assert enc[0] == '{"name":"","id":5}'
    assert json.loads(enc[1]) == {"name": 'Q"\\\n é', "id": 6}
    assert "é" in enc[1]


def test_strict_decode_is_all_or_nothing(spark):
    # Made-up records: valid, wrong types, overflow, not JSON, blank, trailing comma.
    lines = [
        '{"Name": "Ann", "subject": "Art", "fees": 151, "marks": 3, "extra": [1]}',
        '{"Name": "Ann", "fees": "151"}',
        '{"Name": 5, "fees": 1}',
        '{"Name": "Ann", "fees": 3000000000}',
        '{"Name": "Ann", "fees": 1.5}',
        "junk",
        "",
        '{"Name": "Ann", }',
        '{"Name": null, "fees": null}',
        "[1, 2]",
        '{"Name": "Ann"} trailing',
        '{"Name": "Ann"} {"Name": "Bo"}',
        '{"Name": "A}n{n", "subject": "x\\" }"}  ',
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, value string")
    ok, fields = json_decode_strict("value", {"Name": "string", "subject": "string", "fees": "int", "marks": "int"})
    rows = {r.i: r for r in df.select("i", ok.alias("ok"), *[c.alias(k) for k, c in fields.items()]).collect()}
    assert rows[0].ok and (rows[0].Name, rows[0].subject, rows[0].fees, rows[0].marks) == ("Ann", "Art", 151, 3)
    for i in (1, 2, 3, 4, 5, 6, 7, 9, 10, 11):
        assert rows[i].ok is False and rows[i].Name is None and rows[i].fees is None, i
    assert rows[8].ok is True and rows[8].Name is None
    assert rows[12].ok is True and rows[12].Name == "A}n{n" and rows[12].subject == 'x" }'


def test_single_json_value_check(spark):
    from provkit.functions.records import is_single_json_value

    cases = {'{"a":1}': True, ' {"a":[1,{"b":"}"}]} ': True, '{"a":1} x': False, '{"a":1}{"b":2}': False,
             '{"a":1}}': False, '{"a":1': False, "": False, '"s"': True, "[1]": True}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.ok for r in df.select("v", is_single_json_value("v").alias("ok")).collect()}
    assert got == cases


def rejected(spark, check, values):
    lines = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], "file_name string, line_no bigint, value string")
    return {r.value: r.reason for r in check(lines).collect()}


def test_quarantine_names_the_first_bad_field(spark):
    good = ["C\td\t1\t2", "C\td\t\\N\t4.7", "C\td\t4.\t2", "C\td\t1\t2\textra"]
    bad = {"C\td": "fields", "C\td\tn/a\tx": "total_emp", "C\td\t.5\t2": "total_emp", "C\td\t1\tx": "salary"}
    assert rejected(spark, quarantine_occupation_lines, [*good, *bad]) == bad


def test_audit_names_the_first_bad_field(spark):
    good = ["A,b,+3,4", "A,b,3,4,extra"]
    bad = {"A,b,3": "fields", "A,b,3,": "fields", "A,b, 3,x": "age", "A,b,3,4.5": "marks"}
    assert rejected(spark, audit_student_lines, [*good, *bad]) == bad


def test_skew_safe_join_equals_plain_join(spark):
    # Made-up skewed sides: "HOT" holds most rows on both sides; NULL keys never match.
    left = [("HOT", i % 7) for i in range(300)] + [("a", 1), ("b", 2), (None, 3), ("HOT", 1)]
    right = [("HOT", f"r{i % 5}") for i in range(40)] + [("a", "x"), ("a", "y"), ("c", "z"), (None, "n")]
    l = spark.createDataFrame(left, "code string, v int")
    r = spark.createDataFrame(right, "code string, w string")
    plain = sorted(tuple(x) for x in l.join(r, "code").collect())
    assert len(plain) == 301 * 40 + 2
    for rows_per_split in (50, 10, 1000):
        fast = sorted(tuple(x) for x in skew_safe_join(l, r, "code", hot_share=0.1, rows_per_split=rows_per_split).collect())
        assert fast == plain, rows_per_split
    # Left 301 hot rows in 31 splits, right 40 in 4: every pair still meets once.
    grid = skew_safe_join(l, r, "code", hot_share=0.1, rows_per_split=10)
    assert grid.count() == len(plain)


@pytest.fixture
def own_partitions(spark):
    """Shuffles keep their partitions, however small, and no side is broadcast."""
    conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def rows_per_task(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id().alias("task")).count().collect()]


def test_many_pairs_of_one_key_meet_in_many_tasks(spark, own_partitions):
    left = spark.range(2_000).selectExpr("'k' code", "id a")
    right = spark.range(50).selectExpr("'k' code", "id b")
    joined = skew_safe_join(left, right, "code", pairs_per_split=2_000)
    assert joined.distinct().count() == joined.count() == 100_000
    assert max(rows_per_task(joined)) < 50_000


def test_equal_rows_of_one_key_are_split_by_their_ids(spark, own_partitions):
    left = spark.range(20_000).selectExpr("'k' code", "1 a", "id line_no")
    right = spark.createDataFrame([("k", 2)], "code string, b int")
    joined = skew_safe_join(left, right, "code", rows_per_split=500, row_ids=["line_no"])
    assert joined.columns == ["code", "a", "b"] and joined.count() == 20_000
    assert max(rows_per_task(joined)) < 10_000


def test_frequent_token_sketch_guarantees_when_it_overflows(spark):
    import random

    from provkit.operators.words import frequent_tokens_sketch

    rng = random.Random(3)
    # Made-up Zipf-like lines, far more distinct tokens than the sketch tracks.
    tokens = [f"w{int(rng.paretovariate(1.0))}" for _ in range(120000)] + [f"u{i}" for i in range(60000)]
    rng.shuffle(tokens)
    lines = [(" ".join(tokens[i : i + 30]),) for i in range(0, len(tokens), 30)]
    df = spark.createDataFrame(lines, "value string").repartition(12)
    exact = {r.word: r["count"] for r in word_counts(df).collect()}
    total = sum(exact.values())
    max_items, share = 1024, 0.01
    err = 3.5 / max_items
    got = {r.word: r.count_est for r in frequent_tokens_sketch(df, share, max_items=max_items, fan_in=4).collect()}
    for w, c in exact.items():
        if c >= share * total:
            assert w in got, w
        if c < (share - 2 * err) * total:
            assert w not in got, w
    for w, est in got.items():
        assert exact[w] <= est <= exact[w] + err * total


def test_splits_of_a_hot_key_run_in_tasks_of_their_own(spark):
    # Made-up rows of one key: 90,000 pairs in 45 splits, of few bytes each.
    left = spark.range(300).selectExpr("'hot' as code", "id as a")
    right = spark.range(300).selectExpr("'hot' as code", "id as b")
    joined = skew_safe_join(left, right, "code", pairs_per_split=2_000, task_per_split=True)
    tasks = rows_per_task(joined)
    assert sum(tasks) == joined.distinct().count() == 90_000
    assert len(tasks) > 20 and max(tasks) < 90_000 / 8
