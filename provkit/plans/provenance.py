"""Provenance jobs over landed provenance logs: typed records, dataset and column access,
provenance edges, run summaries and reports, and rewritten per-application log files.

All jobs start from the same cleaned records: lines delivered twice are collapsed,
trailing commas repaired, and every line typed and labelled by kind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provkit.config import output_root, run_suffix
from provkit.operators.dataset_history import dataset_reach, read_versions, timed_edges
from provkit.operators.run_activity import duration_quantiles, duration_sketches, overlapping_writers, run_sessions
from provkit.operators.run_logs import (
    RUN_KEY,
    column_edges,
    column_usage,
    dataset_access,
    dataset_daily_activity,
    dataset_edges,
    dataset_last_writers,
    late_records,
    line_fingerprint,
    log_dedup,
    log_repair,
    log_scan,
    retry_report,
    run_summary,
    shared_dataset_readers,
    write_run_logs,
)
from provkit.plans.catalog import files_version, load_table_once, source_database, table_path
from provkit.sources.lines import read_lines

LOG_COLUMNS = ("log_file", "line_no", "arrived_at", "value")
VALID_KINDS = ("input", "output", "end", "other")
RECORD_COLUMNS = (
    "arrived_at", "kind", "version", *RUN_KEY, "user", "event_time", "duration", "duration_unit",
    "linkId", "dataQuery", "ended", "inputs", "outputs",
)
#: One task cleans about this many log lines.
LINES_PER_TASK = 50_000


def log_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw provenance log lines of ``source_dir``."""
    return read_lines(spark, table_path(source_dir, "lineage_log"), LOG_COLUMNS)


def clean_records(lines: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Valid records (input, output, end and other kinds), typed, keeping ``columns``,
    with whole lines delivered more than once collapsed to their earliest delivery.

    Deliveries are collapsed while lines are still text, which a hash aggregate does without
    sorting, and each remaining line is then parsed once. Lines are dealt out before that, to
    more tasks the more lines there are, so that a task's time and memory stay the same however
    long the log is. ``_line`` among the columns is the fingerprint of the line's text.
    """
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, -(-lines.count() // LINES_PER_TASK))
    once = log_dedup(lines.repartition(tasks, "log_file", "line_no"))
    records = log_scan(once, repair=True).where(F.col("kind").isin(*VALID_KINDS))
    keep = dict.fromkeys(("log_file", "line_no", *columns))
    return records.withColumn("_line", line_fingerprint(F.col("value"))).select(*keep)


def log_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned records of all log lines, as a table that every report reads.

    The log is parsed on first use. The table is named after the log's size, file count and
    modification time, so lines that land later lead to a new table.
    """
    log = table_path(source_dir, "lineage_log")
    table = f"{source_database(spark, source_dir)}.log_records_{files_version(spark, log)}"
    if spark.catalog.tableExists(table):
        return spark.table(table)
    return load_table_once(spark, table, clean_records(log_lines(spark, source_dir), RECORD_COLUMNS))


def log_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every log line typed and labelled (input, output, end, corrupt, blank, other)."""
    return log_scan(log_lines(spark, source_dir)).drop("inputs", "outputs")


def log_repair_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every log line with trailing commas removed, flagged when it changed."""
    return log_repair(log_lines(spark, source_dir)).select("log_file", "line_no", "value", "repaired")


def log_dedup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log lines with repeated deliveries collapsed, counting the copies."""
    return log_dedup(log_lines(spark, source_dir))


def dataset_access_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every dataset each run read or wrote."""
    return dataset_access(log_records(spark, source_dir))


def column_usage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every column each run read or wrote, with its dataset and position."""
    return column_usage(dataset_access(log_records(spark, source_dir)))


def dataset_edges_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links from each dataset read to each dataset written by the same step."""
    return dataset_edges(dataset_access(log_records(spark, source_dir)))


def column_edges_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links between input and output columns of the same name in the same step."""
    usage = column_usage(dataset_access(log_records(spark, source_dir)))
    return column_edges(usage)


def run_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per run: record count, time span, total duration, whether it ended, attempt."""
    return run_summary(log_records(spark, source_dir))


def late_arrivals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records that landed an hour or more after their event time."""
    return late_records(log_records(spark, source_dir))


def run_retries_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per application execution: its attempts and whether the first and last ended."""
    return retry_report(run_summary_job(spark, source_dir))


def dataset_last_writers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dataset written: write count, first and last write, and the latest writer."""
    return dataset_last_writers(dataset_access(log_records(spark, source_dir)))


def provenance_records_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned, typed log records, each delivered line once."""
    return log_records(spark, source_dir)


def shared_dataset_readers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per shared dataset: reads, reading runs and reading tenants."""
    access = dataset_access(log_records(spark, source_dir))
    return shared_dataset_readers(access)


def dataset_daily_activity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dataset and day: reads, writes and runs touching it."""
    return dataset_daily_activity(dataset_access(log_records(spark, source_dir)))


def read_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every dataset read, the last write before it."""
    return read_versions(dataset_access(log_records(spark, source_dir).drop("dataQuery")))


def dataset_reach_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every dataset downstream of another, by steps that follow in time."""
    return dataset_reach(timed_edges(dataset_access(log_records(spark, source_dir).drop("dataQuery"))))


def overlapping_writers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs that wrote a dataset while other runs were writing it too."""
    return overlapping_writers(dataset_access(log_records(spark, source_dir).drop("dataQuery")))


def run_sessions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bursts of activity per application, closed by half an hour of silence."""
    return run_sessions(log_records(spark, source_dir))


def duration_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and tail durations per application and day."""
    return duration_quantiles(duration_sketches(log_records(spark, source_dir)))


def log_sink_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite the cleaned records as JSON logs, one folder per application with each
    run's records together; return them read back with the run key."""
    path = f"{output_root(spark)}/run_logs_{run_suffix()}"
    write_run_logs(log_records(spark, source_dir), path)
    logs = spark.read.schema("value string, applicationID string").option("lineSep", "\n").text(path)
    execution = F.get_json_object("value", "$.applicationExecutionID")
    return logs.select("applicationID", execution.alias("applicationExecutionID"), "value")


# Reference SQL (DuckDB dialect) stating what run_summary_job returns. DuckDB's JSON
# parser accepts a comma before a closing brace, so no repair step is needed here.
RUN_SUMMARY_SQL = r"""
WITH l AS (
  SELECT log_file, line_no, min(arrived_at) AS arrived_at, value
  FROM lineage_log GROUP BY log_file, line_no, value
),
j AS (
  SELECT arrived_at,
         json_extract_string(value, '$.applicationID') AS app,
         json_extract_string(value, '$.applicationExecutionID') AS exec,
         to_timestamp(TRY_CAST(regexp_extract(json_extract_string(value, '$.timestamp'), '^\s*([+-]?[0-9]+)', 1) AS BIGINT)) AS event_time,
         TRY_CAST(regexp_extract(json_extract_string(value, '$.duration'), '^\s*([+-]?[0-9]+)', 1) AS BIGINT) AS duration,
         lower(json_extract_string(value, '$.ended')) = 'true' AS ended
  FROM l WHERE json_valid(value) AND json_type(value) = 'OBJECT'
)
SELECT app AS "applicationID", exec AS "applicationExecutionID", count(*)::BIGINT AS records,
       min(event_time) AS first_time, max(event_time) AS last_time,
       sum(duration)::BIGINT AS total_duration, coalesce(bool_or(ended), false) AS ended,
       max(arrived_at) AS arrived_last,
       TRY_CAST(regexp_extract(exec, '-([0-9]+)$', 1) AS INTEGER) AS attempt
FROM j GROUP BY app, exec
"""

# Reference SQL (DuckDB dialect) stating what dataset_access_job returns.
DATASET_ACCESS_SQL = r"""
WITH l AS (
  SELECT DISTINCT log_file, line_no, value FROM lineage_log
),
r AS (
  SELECT value FROM l WHERE json_valid(value) AND json_type(value) = 'OBJECT'
),
e AS (
  SELECT value, 'input' AS direction, unnest(json_extract(value, '$.inputs[*]')) AS el, 'source' AS name_key
  FROM r WHERE json_type(value, '$.inputs') = 'ARRAY'
  UNION ALL
  SELECT value, 'output' AS direction, unnest(json_extract(value, '$.outputs[*]')) AS el, 'destination' AS name_key
  FROM r WHERE json_type(value, '$.outputs') = 'ARRAY'
)
SELECT json_extract_string(value, '$.applicationID') AS "applicationID",
       json_extract_string(value, '$.applicationExecutionID') AS "applicationExecutionID",
       TRY_CAST(json_extract_string(value, '$.linkId') AS BIGINT) AS "linkId",
       to_timestamp(TRY_CAST(regexp_extract(json_extract_string(value, '$.timestamp'), '^\s*([+-]?[0-9]+)', 1) AS BIGINT)) AS event_time,
       json_extract_string(value, '$.user') AS "user",
       direction,
       json_extract_string(el, '$.dataSourceType') AS type,
       nullif(json_extract_string(el, '$.dataSourceFormat'), '') AS format,
       json_extract_string(el, '$.hiveMetastoreLocation') AS metastore,
       CASE WHEN name_key = 'source' THEN json_extract_string(el, '$.source')
            ELSE json_extract_string(el, '$.destination') END AS dataset,
       coalesce(nullif(json_extract_string(el, '$.dataQuery'), ''),
                nullif(json_extract_string(value, '$.dataQuery'), '')) AS query,
       CAST(json_extract(el, '$.fields') AS VARCHAR[]) AS fields
FROM e
"""

# Reference SQL (DuckDB dialect) stating what dataset_edges_job returns.
DATASET_EDGES_SQL = f"""
WITH a AS ({DATASET_ACCESS_SQL}),
i AS (
  SELECT "applicationID", "applicationExecutionID", "linkId", dataset AS source, count(*) AS n
  FROM a WHERE direction = 'input' AND "linkId" IS NOT NULL GROUP BY ALL
),
o AS (
  SELECT "applicationID", "applicationExecutionID", "linkId", dataset AS destination, count(*) AS n
  FROM a WHERE direction = 'output' AND "linkId" IS NOT NULL GROUP BY ALL
)
SELECT i."applicationID", i."applicationExecutionID", i."linkId", source, destination,
       (i.n * o.n)::BIGINT AS pairs
FROM i JOIN o ON i."applicationID" = o."applicationID"
             AND i."applicationExecutionID" = o."applicationExecutionID" AND i."linkId" = o."linkId"
"""

# Reference SQL (DuckDB dialect) stating what column_edges_job returns.
COLUMN_EDGES_SQL = f"""
WITH a AS ({DATASET_ACCESS_SQL}),
u AS (
  SELECT "applicationID", "applicationExecutionID", "linkId", direction, dataset,
         unnest(fields) AS "column"
  FROM a WHERE "linkId" IS NOT NULL
),
i AS (SELECT DISTINCT "applicationID", "applicationExecutionID", "linkId", "column", dataset AS source
      FROM u WHERE direction = 'input'),
o AS (SELECT DISTINCT "applicationID", "applicationExecutionID", "linkId", "column", dataset AS destination
      FROM u WHERE direction = 'output')
SELECT i."applicationID", i."applicationExecutionID", i."linkId", source, destination, i."column"
FROM i JOIN o ON i."applicationID" = o."applicationID" AND i."applicationExecutionID" = o."applicationExecutionID"
             AND i."linkId" = o."linkId" AND i."column" = o."column"
"""

# Reference SQL (DuckDB dialect) stating what column_usage_job returns.
COLUMN_USAGE_SQL = f"""
WITH a AS ({DATASET_ACCESS_SQL})
SELECT "applicationID", "applicationExecutionID", "linkId", direction, dataset,
       (generate_subscripts(fields, 1) - 1)::INTEGER AS position,
       unnest(fields) AS "column"
FROM a
"""

# Reference SQL (DuckDB dialect) stating what log_dedup_job returns.
LOG_DEDUP_SQL = """
SELECT log_file, line_no, min(arrived_at) AS arrived_at, value, count(*)::BIGINT AS copies
FROM lineage_log GROUP BY log_file, line_no, value
"""

# Reference SQL (DuckDB dialect) stating what log_repair_job returns: a comma before
# a closing brace or bracket is removed unless it sits inside a string literal.
LOG_REPAIR_SQL = r"""
WITH f AS (
  SELECT log_file, line_no, value,
         regexp_replace(value, '("(?:[^"\\]|\\.)*")|,\s*([}\]])', '\1\2', 'g') AS fixed
  FROM lineage_log
)
SELECT log_file, line_no, fixed AS value, fixed <> value AS repaired FROM f
"""

# Reference SQL (DuckDB dialect) stating what log_scan_job returns.
LOG_SCAN_SQL = r"""
WITH f AS (
  SELECT log_file, line_no, arrived_at, value,
         regexp_replace(value, '("(?:[^"\\]|\\.)*")|,\s*([}\]])', '\1\2', 'g') AS v
  FROM lineage_log
),
j AS (
  SELECT *, CASE WHEN json_valid(v) THEN v END AS js FROM f
),
k AS (
  SELECT *,
    CASE WHEN trim(value) = '' THEN 'blank'
         WHEN js IS NULL OR json_type(js) <> 'OBJECT' THEN 'corrupt'
         WHEN coalesce(json_type(js, '$.ended'), 'NULL') <> 'NULL' THEN 'end'
         WHEN coalesce(json_type(js, '$.inputs'), 'NULL') <> 'NULL' THEN 'input'
         WHEN coalesce(json_type(js, '$.outputs'), 'NULL') <> 'NULL' THEN 'output'
         ELSE 'other' END AS kind
  FROM j
),
t AS (
  SELECT *, kind NOT IN ('blank', 'corrupt') AS ok,
         json_extract_string(js, '$.duration') AS d
  FROM k
)
SELECT log_file, line_no, arrived_at, kind,
  CASE WHEN ok THEN json_extract_string(js, '$.version') END AS version,
  CASE WHEN ok THEN json_extract_string(js, '$.applicationID') END AS "applicationID",
  CASE WHEN ok THEN json_extract_string(js, '$.applicationExecutionID') END AS "applicationExecutionID",
  CASE WHEN ok THEN json_extract_string(js, '$.user') END AS "user",
  CASE WHEN ok THEN to_timestamp(TRY_CAST(regexp_extract(json_extract_string(js, '$.timestamp'), '^\s*([+-]?[0-9]+)', 1) AS BIGINT)) END AS event_time,
  CASE WHEN ok THEN TRY_CAST(regexp_extract(d, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) END AS duration,
  CASE WHEN ok THEN nullif(regexp_extract(d, '^\s*[+-]?[0-9]+\s*([A-Za-z]+)\s*$', 1), '') END AS duration_unit,
  CASE WHEN ok THEN TRY_CAST(json_extract_string(js, '$.linkId') AS BIGINT) END AS "linkId",
  CASE WHEN ok THEN nullif(json_extract_string(js, '$.dataQuery'), '') END AS "dataQuery",
  CASE WHEN ok THEN lower(json_extract_string(js, '$.ended')) = 'true' END AS ended,
  value
FROM t
"""

# Reference SQL (DuckDB dialect) stating what late_arrivals_job returns.
LATE_ARRIVALS_SQL = f"""
WITH s AS ({LOG_SCAN_SQL}),
d AS (
  SELECT log_file, line_no, min(arrived_at) AS arrived_at, value FROM lineage_log GROUP BY log_file, line_no, value
),
r AS (
  SELECT s.log_file, s.line_no, s."applicationID", s."applicationExecutionID", s.kind, s.event_time,
         d.arrived_at
  FROM (SELECT DISTINCT log_file, line_no, value, "applicationID", "applicationExecutionID", kind, event_time FROM s
        WHERE kind IN ('input', 'output', 'end', 'other')) s
  JOIN d ON s.log_file = d.log_file AND s.line_no = d.line_no AND s.value = d.value
)
SELECT log_file, line_no, "applicationID", "applicationExecutionID", kind, event_time, arrived_at,
       (floor(epoch(arrived_at))::BIGINT - floor(epoch(event_time))::BIGINT) AS delay_seconds
FROM r WHERE event_time IS NOT NULL AND floor(epoch(arrived_at))::BIGINT - floor(epoch(event_time))::BIGINT >= 3600
"""

# Reference SQL (DuckDB dialect) stating what run_retries_job returns.
RUN_RETRIES_SQL = f"""
WITH s AS ({RUN_SUMMARY_SQL})
SELECT "applicationID", regexp_replace("applicationExecutionID", '-[0-9]+$', '') AS execution,
       count(*)::BIGINT AS attempts, min(attempt) AS first_attempt, max(attempt) AS last_attempt,
       arg_min(ended, attempt) AS first_ended, arg_max(ended, attempt) AS last_ended,
       sum(records)::BIGINT AS records
FROM s GROUP BY ALL
"""

# Reference SQL (DuckDB dialect) stating what dataset_last_writers_job returns.
DATASET_LAST_WRITERS_SQL = f"""
WITH a AS ({DATASET_ACCESS_SQL})
SELECT dataset, count(*)::BIGINT AS writes, min(event_time) AS first_write, max(event_time) AS last_write,
       arg_max("applicationID", ("event_time", "applicationID", "applicationExecutionID")) AS "last_applicationID",
       arg_max("applicationExecutionID", ("event_time", "applicationID", "applicationExecutionID")) AS "last_applicationExecutionID"
FROM a WHERE direction = 'output' AND dataset IS NOT NULL GROUP BY dataset
"""

# Reference SQL (DuckDB dialect) stating what shared_dataset_readers_job returns.
SHARED_DATASET_READERS_SQL = f"""
WITH a AS ({DATASET_ACCESS_SQL}),
t AS (
  SELECT DISTINCT "applicationID", "applicationExecutionID",
         nullif(regexp_extract(dataset, '(?:^|/)(t[0-9]+)(?:_|/)', 1), '') AS tenant
  FROM a
)
SELECT a.dataset, count(DISTINCT a.i)::BIGINT AS reads,
       count(DISTINCT (a."applicationID", a."applicationExecutionID"))::BIGINT AS runs,
       count(DISTINCT t.tenant)::BIGINT AS tenants
FROM (SELECT *, row_number() OVER () AS i FROM a) a LEFT JOIN t ON a."applicationID" IS NOT DISTINCT FROM t."applicationID"
                  AND a."applicationExecutionID" IS NOT DISTINCT FROM t."applicationExecutionID"
WHERE a.direction = 'input' AND starts_with(a.dataset, 'shared.')
GROUP BY a.dataset
"""

# Reference SQL (DuckDB dialect) stating what dataset_daily_activity_job returns.
DATASET_DAILY_ACTIVITY_SQL = f"""
WITH a AS ({DATASET_ACCESS_SQL})
SELECT dataset, CAST(timezone('UTC', event_time) AS DATE) AS day,
       count(*) FILTER (WHERE direction = 'input')::BIGINT AS reads,
       count(*) FILTER (WHERE direction = 'output')::BIGINT AS writes,
       count(DISTINCT ("applicationID", "applicationExecutionID"))::BIGINT AS runs
FROM a WHERE dataset IS NOT NULL GROUP BY ALL
"""

# Reference SQL (DuckDB dialect) stating what read_versions_job returns.
READ_VERSIONS_SQL = f"""
WITH a AS ({DATASET_ACCESS_SQL}),
w AS (
  SELECT dataset, event_time,
         arg_max("applicationID", ("applicationID", "applicationExecutionID")) AS app,
         arg_max("applicationExecutionID", ("applicationID", "applicationExecutionID")) AS exec
  FROM a WHERE direction = 'output' AND dataset IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
),
r AS (SELECT * FROM a WHERE direction = 'input' AND dataset IS NOT NULL)
SELECT r.dataset, r."applicationID", r."applicationExecutionID", r.event_time AS read_time, w.event_time AS write_time,
       w.app AS "writer_applicationID", w.exec AS "writer_applicationExecutionID"
FROM r ASOF LEFT JOIN w ON r.dataset = w.dataset AND r.event_time > w.event_time
"""

# Reference SQL (DuckDB dialect) stating what overlapping_writers_job returns.
OVERLAPPING_WRITERS_SQL = f"""
WITH a AS ({DATASET_ACCESS_SQL}),
w AS (
  SELECT dataset, "applicationID", "applicationExecutionID", min(event_time) AS first_write, max(event_time) AS last_write,
         count(*)::BIGINT AS writes
  FROM a WHERE direction = 'output' AND dataset IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
),
n AS (SELECT *, row_number() OVER () AS i FROM w)
SELECT l.dataset, l."applicationID", l."applicationExecutionID", l.first_write, l.last_write, l.writes, count(*)::BIGINT AS others
FROM n l JOIN n r ON l.dataset = r.dataset AND l.i <> r.i AND l.first_write <= r.last_write AND r.first_write <= l.last_write
GROUP BY ALL
"""

# Reference SQL (DuckDB dialect) stating what run_sessions_job returns.
RUN_SESSIONS_SQL = f"""
WITH r AS (
  SELECT DISTINCT log_file, line_no, value, "applicationID", "applicationExecutionID", event_time, duration
  FROM ({LOG_SCAN_SQL}) WHERE kind IN ('input', 'output', 'end', 'other') AND event_time IS NOT NULL
),
g AS (
  SELECT *, min(event_time) OVER (PARTITION BY "applicationID", "applicationExecutionID") AS run_start,
         event_time - lag(event_time) OVER (PARTITION BY "applicationID" ORDER BY event_time) > INTERVAL 30 MINUTE AS quiet
  FROM r
),
b AS (SELECT *, count(*) FILTER (WHERE quiet) OVER (PARTITION BY "applicationID" ORDER BY event_time) AS burst FROM g)
SELECT "applicationID", min(event_time) AS first_time, max(event_time) AS last_time, count(*)::BIGINT AS records,
       sum(duration)::BIGINT AS total_duration,
       count(DISTINCT coalesce("applicationExecutionID", '')) FILTER (WHERE event_time = run_start)::BIGINT AS runs_started
FROM b GROUP BY "applicationID", burst
"""
