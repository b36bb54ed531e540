"""Jobs over student text lines and arts JSON: the typed join, strict decoding and the
line audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provkit.functions.records import json_decode_strict
from provkit.operators.relational import filter_expression, skew_safe_join
from provkit.operators.validation import strict_row_rejects
from provkit.plans.catalog import table_path
from provkit.sources.lines import delimited_typed, json_lines, read_lines

# Typed layout of a student line.
STUDENT_COLUMNS = (("name", "string"), ("subject", "string"), ("age", "int"), ("marks", "int"))
# Typed layout of an arts JSON record.
ARTS_RECORD = {"Name": "string", "subject": "string", "fees": "int", "marks": "int"}
# Predicate applied after the join.
FEES_PREDICATE = "fees > 150"


def typed_students(lines: DataFrame) -> DataFrame:
    """Student lines as (name, subject, age, marks); an untypable line fails the job."""
    keep = [c for c in ("file_name", "line_no") if c in lines.columns]
    return delimited_typed(lines, STUDENT_COLUMNS, sep=",", keep=keep)


def student_fees(students: DataFrame, arts: DataFrame) -> DataFrame:
    """Students joined to arts records on ``name = Name``, keeping ``fees > 150``: age, fees.

    The fee predicate is applied to the arts side before the join, so only qualifying
    records are shuffled, and a name with very many lines on either side is split over
    several tasks (:func:`provkit.operators.relational.skew_safe_join`) - by file name and
    line number where the inputs have them, so that equal lines are split too.
    """
    line = ("file_name", "line_no")
    fees = filter_expression(arts.withColumnRenamed("Name", "name"), FEES_PREDICATE)
    fees = fees.select("name", "fees", *[c for c in line if c in arts.columns])
    students = students.select("name", "age", *[c for c in line if c in students.columns])
    return skew_safe_join(students, fees, "name", row_ids=line).select("age", "fees")


def decode_arts(lines: DataFrame) -> DataFrame:
    """Each arts line decoded into a typed record, NULL fields when it fails to decode."""
    ok, fields = json_decode_strict("value", ARTS_RECORD)
    return lines.select(
        "file_name", "line_no", ok.alias("ok"), *[c.alias(k) for k, c in fields.items()]
    )


def audit_student_lines(lines: DataFrame) -> DataFrame:
    """Student lines a strict typed read would fail on, with reason fields/age/marks."""
    return strict_row_rejects(lines, 4, [(2, "age"), (3, "marks")], sep=",")


def student_fees_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age and fees of students joined to arts records with fees over 150."""
    students = typed_students(read_lines(spark, table_path(source_dir, "student_lines")))
    arts = json_lines(
        read_lines(spark, table_path(source_dir, "arts_json")), "Name string, fees bigint", keep=("file_name", "line_no")
    )
    return student_fees(students, arts).select(F.col("age"), F.col("fees"))


def arts_json_decode_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, all-or-nothing decode of every arts JSON line."""
    return decode_arts(read_lines(spark, table_path(source_dir, "arts_json")))


def student_line_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Student lines that would fail the typed read, with the first reason."""
    return audit_student_lines(read_lines(spark, table_path(source_dir, "student_lines")))


# Reference SQL (DuckDB dialect) stating what the jobs above return.
_STUDENT_FIELDS_SQL = r"""
SELECT file_name, line_no, value,
       CASE WHEN value = '' THEN ['']
            WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS a
FROM student_lines
"""

STUDENT_FEES_SQL = f"""
WITH s AS ({_STUDENT_FIELDS_SQL}),
students AS (SELECT a[1] AS name, TRY_CAST(a[3] AS INTEGER) AS age FROM s),
arts AS (
  SELECT json_extract_string(value, '$.Name') AS "Name", json_extract(value, '$.fees')::BIGINT AS fees
  FROM arts_json WHERE json_valid(value)
)
SELECT st.age, a.fees FROM students st JOIN arts a ON st.name = a."Name" WHERE a.fees > 150
"""

STUDENT_LINE_FAILURES_SQL = f"""
WITH s AS ({_STUDENT_FIELDS_SQL}),
c AS (
  SELECT *, regexp_full_match(coalesce(a[3], ''), '[+-]?[0-9]+') AND TRY_CAST(a[3] AS INTEGER) IS NOT NULL AS ok_age,
            regexp_full_match(coalesce(a[4], ''), '[+-]?[0-9]+') AND TRY_CAST(a[4] AS INTEGER) IS NOT NULL AS ok_marks
  FROM s
)
SELECT file_name, line_no, value,
       CASE WHEN len(a) < 4 THEN 'fields' WHEN NOT ok_age THEN 'age' ELSE 'marks' END AS reason
FROM c WHERE len(a) < 4 OR NOT ok_age OR NOT ok_marks
"""

ARTS_RECORDS_SQL = r"""
WITH v AS (
  SELECT file_name, line_no, value,
         json_valid(value) AND json_type(value) = 'OBJECT' AND NOT regexp_matches(value, ',\s*[}\]]') AS is_obj
  FROM arts_json
),
t AS (
  SELECT *,
    is_obj
    AND coalesce(json_type(value, '$.Name') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(value, '$.subject') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(value, '$.fees') = 'NULL'
                 OR (json_type(value, '$.fees') IN ('BIGINT', 'UBIGINT')
                     AND TRY_CAST(json_extract(value, '$.fees') AS INTEGER) IS NOT NULL), true)
    AND coalesce(json_type(value, '$.marks') = 'NULL'
                 OR (json_type(value, '$.marks') IN ('BIGINT', 'UBIGINT')
                     AND TRY_CAST(json_extract(value, '$.marks') AS INTEGER) IS NOT NULL), true) AS ok
  FROM v
)
SELECT file_name, line_no, coalesce(ok, false) AS ok,
  CASE WHEN ok THEN json_extract_string(value, '$.Name') END AS "Name",
  CASE WHEN ok THEN json_extract_string(value, '$.subject') END AS subject,
  CASE WHEN ok THEN json_extract(value, '$.fees')::INTEGER END AS fees,
  CASE WHEN ok THEN json_extract(value, '$.marks')::INTEGER END AS marks
FROM t
"""
