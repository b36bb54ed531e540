"""Java-compatible text functions: splitting, lengths, integers and Hive text fields."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from provkit.functions.text import (
    glob_to_regex,
    hive_int,
    hive_string,
    java_split,
    strict_int,
    utf16_length,
)
from provkit.sources.lines import delimited_rows, delimited_typed, parse_hive_text
from tests.plans import assert_no_python


def java_split_model(s: str, sep: str) -> list[str]:
    """Java's String.split(sep) for a literal one-character separator."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_java_split_edge_cases(spark):
    cases = ["a,b,,", ",a", "a,,b", ",,", "", '"x,y",z', "a"]
    df = spark.createDataFrame([(c,) for c in cases], "value string")
    got = {r.value: r.f for r in df.select("value", java_split("value", ",").alias("f")).collect()}
    assert got["a,b,,"] == ["a", "b"]
    assert got[",a"] == ["", "a"]
    assert got["a,,b"] == ["a", "", "b"]
    assert got[",,"] == []
    assert got[""] == [""]
    assert got['"x,y",z'] == ['"x', 'y"', "z"]
    assert got["a"] == ["a"]


@pytest.mark.parametrize("sep", [",", " ", "."])
def test_java_split_matches_model_on_all_short_strings(spark, sep):
    alphabet = ["a", sep, "\t"]
    strings = ["".join(p) for n in range(6) for p in itertools.product(alphabet, repeat=n)]
    rng = random.Random(7)
    strings += ["".join(rng.choice(alphabet + ["é", "\U0001F600"]) for _ in range(rng.randint(0, 30))) for _ in range(300)]
    df = spark.createDataFrame([(s,) for s in strings], "value string")
    rows = df.select("value", java_split("value", sep).alias("f")).collect()
    for r in rows:
        assert r.f == java_split_model(r.value, sep), repr(r.value)


def test_utf16_length_counts_supplementary_characters_twice(spark):
    values = ["abcdefgh", "abcdefghi", "abcdefg\U0001F600", "", "é"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = {r.value: r.n for r in df.select("value", utf16_length("value").alias("n")).collect()}
    assert got == {"abcdefgh": 8, "abcdefghi": 9, "abcdefg\U0001F600": 9, "": 0, "é": 1}


def test_strict_int_follows_java_parse_int(spark):
    values = ["+7", "7", " 7", "7.0", "2147483648", "-2147483648", "", "٣", "07"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = {r.value: r.n for r in df.select("value", strict_int("value").alias("n")).collect()}
    assert got == {
        "+7": 7, "7": 7, " 7": None, "7.0": None, "2147483648": None,
        "-2147483648": -2147483648, "": None, "٣": None, "07": 7,
    }


def test_hive_text_fields(spark):
    values = ["\\N", "", "bad", "4.7", " 5", "4.", "-3", "99999999999", "12\r"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = {r.value: (r.s, r.i) for r in df.select("value", hive_string("value").alias("s"), hive_int("value").alias("i")).collect()}
    assert got["\\N"] == (None, None)
    assert got[""] == ("", None)
    assert got["bad"] == ("bad", None)
    assert got["4.7"][1] == 4
    assert got[" 5"][1] is None
    assert got["4."][1] == 4
    assert got["-3"][1] == -3
    assert got["99999999999"][1] is None
    assert got["12\r"] == ("12\r", None)


def test_parse_hive_text_missing_and_extra_fields(spark):
    lines = spark.createDataFrame([("c1\tdesc",), ("c2\td\t5\t6\textra",), ("",)], "value string")
    rows = parse_hive_text(lines, [("code", "string"), ("description", "string"), ("n", "int"), ("m", "int")]).collect()
    assert [tuple(r) for r in rows] == [("c1", "desc", None, None), ("c2", "d", 5, 6), ("", None, None, None)]


def _fails(df) -> bool:
    try:
        df.collect()
    except (Py4JJavaError, PySparkException):
        return True
    return False


def test_short_row_fails_the_job_long_row_is_cut(spark):
    short = spark.createDataFrame([("a,b",)], "value string")
    trailing = spark.createDataFrame([("a,b,",)], "value string")
    long = spark.createDataFrame([("a,b,c,d",)], "value string")
    assert _fails(delimited_rows(short, ["x", "y", "z"]))
    assert _fails(delimited_rows(trailing, ["x", "y", "z"]))
    assert [tuple(r) for r in delimited_rows(long, ["x", "y", "z"]).collect()] == [("a", "b", "c")]


def test_typed_rows_fail_on_bad_integer_even_if_column_is_dropped(spark):
    cols = [("name", "string"), ("subject", "string"), ("age", "int"), ("marks", "int")]
    ok = spark.createDataFrame([("Ann,Art,+21,7",)], "value string")
    assert [tuple(r) for r in delimited_typed(ok, cols).collect()] == [("Ann", "Art", 21, 7)]
    for bad in ["Ann,Art, 21,7", "Ann,Art,21,7.0", "Ann,Art,21,2147483648"]:
        df = spark.createDataFrame([(bad,)], "value string")
        assert _fails(delimited_typed(df, cols).select("name", "age")), bad


def test_glob_translation():
    rx = glob_to_regex("corpus/*/*/words-*.txt")
    import re

    assert re.match(rx.replace("\\z", "$"), "corpus/00/batch-000/words-00001.txt")
    assert not re.match(rx.replace("\\z", "$"), "corpus/00/words-00001.txt")
    assert not re.match(rx.replace("\\z", "$"), "corpus/00/a/b/words-1.txt")


def test_no_python_udf_in_text_expressions(spark):
    df = spark.createDataFrame([("a,b",)], "value string")
    assert_no_python(df.select(java_split("value", ","), utf16_length("value"), strict_int("value")))
