"""Jobs over the occupations table: loading it from Hive-style text, exporting high
salaries, copying columns, joining to job codes and people, and auditing its lines.

Each job has a core that takes DataFrames or table names, and a ``job(spark,
source_dir)`` entry point that reads the source tables from ``source_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provkit.config import output_root, run_suffix
from provkit.operators.relational import (
    anti_join_counts,
    filter_threshold,
    group_mean,
    join_count_mean,
    skew_safe_join,
)
from provkit.operators.validation import hive_text_rejects
from provkit.plans.catalog import load_table_once, source_database, table_path
from provkit.sinks.writers import create_table_as, fan_out, save_table, write_json, write_parquet
from provkit.sources.lines import delimited_rows, parse_hive_text, read_lines

# Layout of the occupations table (Hive text: code, description, total_emp, salary).
OCCUPATION_COLUMNS = (
    ("code", "string"),
    ("description", "string"),
    ("total_emp", "int"),
    ("salary", "int"),
)
# The query users run over the table before the salary threshold is applied.
HIGH_SALARY_QUERY = "SELECT code, description, salary AS sal FROM {occupations}"
# Salaries strictly above this are exported.
HIGH_SALARY_THRESHOLD = 180000
# The logged join of occupations (alias s) to job codes (alias j).
JOB_SALARY_QUERY = (
    "SELECT j.job_id, s.description, s.salary FROM {occupations} s "
    "JOIN {job_codes} j ON (s.code = j.code)"
)
# Columns of the table created from the job-salary join, in order.
JOB_SALARY_TABLE_COLUMNS = "job_id, salary, description"
# Fields of a people line.
PEOPLE_FIELDS = ("first_name", "last_name", "code")


def parse_occupation_lines(lines: DataFrame) -> DataFrame:
    """Type occupation lines by Hive's default text rules (one row per line)."""
    return parse_hive_text(lines, OCCUPATION_COLUMNS, sep="\t")


def load_occupations(spark: SparkSession, lines: DataFrame, table: str) -> DataFrame:
    """Create and fill ``table`` from occupation lines unless it exists; return its rows.

    The table is not bucketed by ``code``: one code may hold a large share of all lines,
    and a bucket per code range would put that share in one task. The source lines are
    only read, never moved.
    """
    return load_table_once(spark, table, parse_occupation_lines(lines))


def occupations_for(spark: SparkSession, source_dir: str) -> DataFrame:
    """The occupations table of ``source_dir``, loaded on first use."""
    table = f"{source_database(spark, source_dir)}.occupations"
    lines = read_lines(spark, table_path(source_dir, "occupation_lines"), ["value"])
    return load_occupations(spark, lines, table)


def sql_source(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Start a pipeline from SQL; ``{name}`` placeholders refer to the given DataFrames."""
    return spark.sql(query, **frames)


def export_high_salaries(
    spark: SparkSession,
    occupations: DataFrame,
    table: str,
    parquet_path: str,
    json_path: str,
    query: str = HIGH_SALARY_QUERY,
    threshold: int = HIGH_SALARY_THRESHOLD,
) -> DataFrame:
    """Run ``query`` over occupations, keep ``sal > threshold`` and write the rows three
    times: a new managed table, a Parquet folder and a JSON Lines folder.

    The table is written first; the Parquet and JSON copies are read from it, so the
    query runs once and later writes do not depend on the original lineage. Any
    existing destination is an error (:class:`provkit.sinks.FanOutError`, naming what
    was already stored). Returns the table.
    """
    rows = filter_threshold(sql_source(spark, query, occupations=occupations), "sal", threshold)
    return fan_out(
        (table, lambda: save_table(rows, table)),
        [(parquet_path, lambda t: write_parquet(t, parquet_path)), (json_path, lambda t: write_json(t, json_path))],
    )


def copy_columns_to_table(df: DataFrame, columns, table: str) -> DataFrame:
    """Save the given columns of ``df`` as a new managed table and return it."""
    return save_table(df.select(*columns), table)


def job_salary_join(spark: SparkSession, occupations: DataFrame, job_codes: DataFrame) -> DataFrame:
    """Every (occupation, job) pair with equal code: job_id, description, salary - the
    result of the logged query :data:`JOB_SALARY_QUERY`.

    Codes match exactly (case and spaces count) and NULL never matches. A code holding
    a large share of either side is split over several tasks
    (:func:`provkit.operators.relational.skew_safe_join`), so its pairs are not all
    produced by one task.
    """
    s = occupations.select("code", "description", "salary")
    j = job_codes.select("job_id", "code")
    return skew_safe_join(s, j, "code").select("job_id", "description", "salary")


def logged_job_salary_join(spark: SparkSession, occupations: DataFrame, job_codes: DataFrame) -> DataFrame:
    """The logged query itself, run as SQL text over the two frames."""
    return sql_source(spark, JOB_SALARY_QUERY, occupations=occupations, job_codes=job_codes)


def create_job_salary_table(spark: SparkSession, joined: DataFrame, table: str) -> DataFrame:
    """``CREATE TABLE table AS SELECT job_id, salary, description`` over the join."""
    return create_table_as(
        spark, table, f"SELECT {JOB_SALARY_TABLE_COLUMNS} FROM {{joined}}", joined=joined
    )


def means_by_description(occupations: DataFrame) -> DataFrame:
    """Per description (NULL and empty each a group): rows, avg_total_emp, avg_salary."""
    return group_mean(
        occupations.select("description", "total_emp", "salary"), "description", count_name="rows"
    )


def quarantine_occupation_lines(lines: DataFrame) -> DataFrame:
    """Occupation lines whose fields cannot be typed, with reason fields/total_emp/salary."""
    return hive_text_rejects(lines, 4, [(2, "total_emp"), (3, "salary")], sep="\t")


def people_rows(lines: DataFrame, strict: bool = True) -> DataFrame:
    """People lines split by Java's comma rule into first_name, last_name, code."""
    return delimited_rows(lines, PEOPLE_FIELDS, sep=",", strict=strict)


def salary_by_first_name(occupations: DataFrame, people: DataFrame) -> DataFrame:
    """Join salaries to people on code; per first name, joined_rows and avg_sal.

    Computed from per-code aggregates, never from the joined rows themselves (see
    :func:`provkit.operators.relational.join_count_mean`).
    """
    sal = occupations.select("code", F.col("salary").alias("sal"))
    return join_count_mean(
        people.select("first_name", "code"),
        sal,
        key="code",
        by="first_name",
        value="sal",
        count_name="joined_rows",
        mean_name="avg_sal",
    )


def joined_row_count(by_first_name: DataFrame) -> DataFrame:
    """The number of joined rows behind :func:`salary_by_first_name` (one row, ``count``)."""
    return by_first_name.agg(F.coalesce(F.sum("joined_rows"), F.lit(0)).cast("bigint").alias("count"))


def unmatched_people_codes(people_lines: DataFrame, occupations: DataFrame) -> DataFrame:
    """People codes that equal no non-NULL occupation code, with their line counts.

    Lines with fewer than three fields are skipped.
    """
    people = people_rows(people_lines, strict=False).where(F.col("code").isNotNull())
    return anti_join_counts(people.select("code"), occupations, "code", count_name="lines")


def load_overwrite(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Replace every row of an existing ``table`` with ``rows`` (the effect of
    ``LOAD DATA ... OVERWRITE INTO TABLE``); the source is only read, never moved."""
    rows.write.insertInto(table, overwrite=True)
    return spark.table(table)


def people_with_salaries(occupations: DataFrame, people: DataFrame) -> DataFrame:
    """Every (occupation, people line) pair with equal code: code, description, sal,
    first_name, last_name. Duplicates on either side multiply; NULL never matches."""
    sal = occupations.select("code", "description", F.col("salary").alias("sal"))
    return skew_safe_join(sal, people.select("first_name", "last_name", "code"), "code", task_per_split=True)


# ---------------------------------------------------------------------------
# Entry points: job(spark, source_dir)
# ---------------------------------------------------------------------------


def occupation_table_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the occupations table from its text lines once; return its rows."""
    return occupations_for(spark, source_dir)


def high_salary_export_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export occupations with sal > 180000 to a table, Parquet and JSON (one run suffix)."""
    occupations = occupations_for(spark, source_dir)
    suffix = run_suffix()
    db = source_database(spark, source_dir)
    root = output_root(spark)
    return export_high_salaries(
        spark,
        occupations,
        table=f"{db}.occupations_high_salary_{suffix}",
        parquet_path=f"{root}/occupations_high_salary_pq_{suffix}",
        json_path=f"{root}/occupations_high_salary_json_{suffix}",
    )


def occupation_subset_copy_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy code and description of occupations into a new managed table."""
    occupations = occupations_for(spark, source_dir)
    db = source_database(spark, source_dir)
    return copy_columns_to_table(
        occupations, ["code", "description"], f"{db}.occupations_subset_{run_suffix()}"
    )


def job_salary_join_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The logged occupations-to-job-codes join."""
    occupations = occupations_for(spark, source_dir)
    jobs = spark.read.parquet(table_path(source_dir, "job_codes")).select("job_id", "code")
    return job_salary_join(spark, occupations, jobs)


def create_job_salary_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create a new table from the job-salary join (job_id, salary, description)."""
    joined = job_salary_join_job(spark, source_dir)
    db = source_database(spark, source_dir)
    return create_job_salary_table(spark, joined, f"{db}.job_salary_{run_suffix()}")


def occupation_means_by_description_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts and means of the numeric columns per description."""
    return means_by_description(occupations_for(spark, source_dir))


def occupation_quarantine_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write occupation lines that cannot be typed to a new quarantine table; return it."""
    lines = read_lines(spark, table_path(source_dir, "occupation_lines"))
    db = source_database(spark, source_dir)
    return save_table(
        quarantine_occupation_lines(lines), f"{db}.occupations_quarantine_{run_suffix()}"
    )


def salary_by_first_name_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Joined-row counts and mean salary per first name (people joined on code)."""
    occupations = occupations_for(spark, source_dir)
    people = people_rows(read_lines(spark, table_path(source_dir, "people_lines"), ["value"]))
    return salary_by_first_name(occupations, people)


def people_unmatched_codes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """People codes with no occupation, with the number of lines carrying each."""
    occupations = occupations_for(spark, source_dir)
    lines = read_lines(spark, table_path(source_dir, "people_lines"), ["value"])
    return unmatched_people_codes(lines, occupations)


def table_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The occupations table read with FROM-first SQL: code, description, salary."""
    occupations = occupations_for(spark, source_dir)
    return sql_source(spark, "FROM {occupations} SELECT code, description, salary", occupations=occupations)


def load_overwrite_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create an empty typed table, then load the occupation lines into it twice with
    overwrite; the table ends up holding the lines once."""
    lines = read_lines(spark, table_path(source_dir, "occupation_lines"), ["value"])
    table = f"{source_database(spark, source_dir)}.occupations_reload_{run_suffix()}"
    ddl = ", ".join(f"{name} {kind}" for name, kind in OCCUPATION_COLUMNS)
    spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet")
    parsed = parse_occupation_lines(lines)
    load_overwrite(spark, table, parsed)
    return load_overwrite(spark, table, parsed)


def join_table_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occupation salaries joined row by row to people lines on code."""
    occupations = occupations_for(spark, source_dir)
    people = people_rows(read_lines(spark, table_path(source_dir, "people_lines"), ["value"]))
    return people_with_salaries(occupations, people)


def joined_row_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The number of rows of the people-to-salary join, from per-key counts."""
    return joined_row_count(salary_by_first_name_job(spark, source_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over the source tables registered as views) stating
# what the jobs above return. Tests compare each job with its statement.
# ---------------------------------------------------------------------------

# Occupation lines typed by Hive's text rules.
OCCUPATIONS_SQL = r"""
WITH f AS (SELECT string_split(value, chr(9)) AS a FROM occupation_lines)
SELECT
  CASE WHEN a[1] <> '\N' THEN a[1] END AS code,
  CASE WHEN a[2] <> '\N' THEN a[2] END AS description,
  CASE WHEN a[3] <> '\N' THEN TRY_CAST(regexp_extract(a[3], '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) END AS total_emp,
  CASE WHEN a[4] <> '\N' THEN TRY_CAST(regexp_extract(a[4], '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) END AS salary
FROM f
"""

# People lines split by Java's comma rule.
PEOPLE_ROWS_SQL = r"""
WITH s AS (
  SELECT CASE WHEN value = '' THEN [''] 
              WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS a
  FROM people_lines
)
SELECT a[1] AS first_name, a[2] AS last_name, a[3] AS code, len(a) AS n_fields FROM s
"""

HIGH_SALARY_ROWS_SQL = f"""
WITH occupations AS ({OCCUPATIONS_SQL})
SELECT code, description, salary AS sal FROM occupations WHERE salary > 180000
"""

OCCUPATION_CODES_AND_DESCRIPTIONS_SQL = f"""
WITH occupations AS ({OCCUPATIONS_SQL})
SELECT code, description FROM occupations
"""

JOB_SALARY_PAIRS_SQL = f"""
WITH occupations AS ({OCCUPATIONS_SQL})
SELECT j.job_id, s.description, s.salary FROM occupations s JOIN job_codes j ON (s.code = j.code)
"""

JOB_SALARY_TABLE_SQL = f"""
WITH joined AS ({JOB_SALARY_PAIRS_SQL})
SELECT job_id, salary, description FROM joined
"""

MEANS_BY_DESCRIPTION_SQL = f"""
WITH occupations AS ({OCCUPATIONS_SQL})
SELECT description, count(*)::BIGINT AS rows, avg(total_emp)::DOUBLE AS avg_total_emp,
       avg(salary)::DOUBLE AS avg_salary
FROM occupations GROUP BY description
"""

QUARANTINED_OCCUPATION_LINES_SQL = r"""
WITH f AS (SELECT file_name, line_no, value, string_split(value, chr(9)) AS a FROM occupation_lines),
c AS (
  SELECT *,
    a[3] = '\N' OR TRY_CAST(regexp_extract(a[3], '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) IS NOT NULL AS ok_emp,
    a[4] = '\N' OR TRY_CAST(regexp_extract(a[4], '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) IS NOT NULL AS ok_sal
  FROM f
)
SELECT file_name, line_no, value,
  CASE WHEN len(a) < 4 THEN 'fields' WHEN NOT coalesce(ok_emp, false) THEN 'total_emp'
       WHEN NOT coalesce(ok_sal, false) THEN 'salary' END AS reason
FROM c
WHERE len(a) < 4 OR NOT coalesce(ok_emp, false) OR NOT coalesce(ok_sal, false)
"""

SALARY_BY_FIRST_NAME_SQL = f"""
WITH occupations AS ({OCCUPATIONS_SQL}), people AS ({PEOPLE_ROWS_SQL})
SELECT p.first_name, count(*)::BIGINT AS joined_rows, avg(o.salary)::DOUBLE AS avg_sal
FROM occupations o JOIN people p ON o.code = p.code
GROUP BY p.first_name
"""

UNMATCHED_PEOPLE_CODES_SQL = f"""
WITH occupations AS ({OCCUPATIONS_SQL}), people AS ({PEOPLE_ROWS_SQL})
SELECT code, count(*)::BIGINT AS lines FROM people
WHERE n_fields >= 3 AND code NOT IN (SELECT code FROM occupations WHERE code IS NOT NULL)
GROUP BY code
"""

OCCUPATIONS_FROM_FIRST_SQL = f"""
WITH occupations AS ({OCCUPATIONS_SQL})
SELECT code, description, salary FROM occupations
"""

PEOPLE_WITH_SALARIES_SQL = f"""
WITH occupations AS ({OCCUPATIONS_SQL}), people AS ({PEOPLE_ROWS_SQL})
SELECT o.code, o.description, o.salary AS sal, p.first_name, p.last_name
FROM occupations o JOIN people p ON o.code = p.code
"""

JOINED_ROW_COUNT_SQL = f"""
WITH j AS ({PEOPLE_WITH_SALARIES_SQL})
SELECT count(*)::BIGINT AS count FROM j
"""
