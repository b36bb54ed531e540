"""Provenance-log analysis: turn provenance records written by batch applications into
tables of runs, dataset accesses, column uses and input-to-output edges.

A log holds one JSON object per line, of three kinds: an *input* record (``inputs``
array: what a step read), an *output* record (``outputs``: what it wrote) and an *end
marker* (``ended``). ``applicationID`` plus ``applicationExecutionID`` identify a run;
``linkId`` pairs a step's input record with its output record within that run. Each
array element names a dataset (``source`` or ``destination``: ``db.table`` or a file
URI), its type (``HIVE``/``HDFS``), format, metastore and, for tables, the columns used.

Logs as landed are dirty: blank and plain-text lines, truncated records, a comma
before ``}`` (rejected by strict JSON parsers), whole lines delivered twice, durations
given as strings, runs that never end and late arrivals. The operators here repair
what can be repaired, label what cannot, and never drop a record silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from provkit.functions.records import json_encode, json_object

RUN_KEY = ("applicationID", "applicationExecutionID")
LOG_KEYS = ("log_file", "line_no", "arrived_at")

# Element of an ``inputs`` or ``outputs`` array.
DATASET_ELEMENT = StructType(
    [
        StructField("dataSourceType", StringType()),
        StructField("dataSourceFormat", StringType()),
        StructField("hiveMetastoreLocation", StringType()),
        StructField("dataQuery", StringType()),
        StructField("source", StringType()),
        StructField("destination", StringType()),
        StructField("fields", ArrayType(StringType())),
    ]
)
# One log record. Scalars are read as strings and typed afterwards, so a number sent
# as a string (``"duration":"566ms"``) is kept instead of failing the whole record.
LOG_RECORD = StructType(
    [
        StructField("version", StringType()),
        StructField("applicationID", StringType()),
        StructField("applicationExecutionID", StringType()),
        StructField("timestamp", StringType()),
        StructField("duration", StringType()),
        StructField("user", StringType()),
        StructField("linkId", StringType()),
        StructField("dataQuery", StringType()),
        StructField("ended", StringType()),
        StructField("inputs", ArrayType(DATASET_ELEMENT)),
        StructField("outputs", ArrayType(DATASET_ELEMENT)),
        StructField("_corrupt_record", StringType()),
    ]
)

# A JSON string literal, or a comma followed by a closing brace or bracket.
_TRAILING_COMMA = r'("(?:[^"\\]++|\\.)*+")|,\s*(?=[}\]])'
# Found in every text that has a trailing comma, and in few others.
_MAYBE_TRAILING_COMMA = r',\s*[}\]]'


def repair_trailing_commas(value: Column) -> Column:
    """Remove commas that directly precede ``}`` or ``]``, leaving string contents alone.

    Telling strings apart is slow, so only texts with such a comma anywhere are rewritten."""
    return F.when(value.rlike(_MAYBE_TRAILING_COMMA), F.regexp_replace(value, _TRAILING_COMMA, "$1")).otherwise(value)


def log_repair(lines: DataFrame) -> DataFrame:
    """Repair trailing commas in ``value``; ``repaired`` tells whether the line changed."""
    fixed = repair_trailing_commas(F.col("value"))
    return lines.withColumn("repaired", fixed != F.col("value")).withColumn("value", fixed)


def log_dedup(lines: DataFrame) -> DataFrame:
    """Collapse whole lines delivered more than once (same ``log_file``, ``line_no``
    and ``value``), keeping the first arrival and counting deliveries in ``copies``.

    Different records that share a file and line number are all kept, and so are
    identical records at different line numbers (a glob read twice is two reads).
    """
    return lines.groupBy("log_file", "line_no", "value").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("copies"),
    ).select("log_file", "line_no", "arrived_at", "value", "copies")


def line_fingerprint(value: Column) -> Column:
    """A 96-bit fingerprint of a line (xxHash64 and Murmur3), so that deduplication
    can shuffle a fixed-size key instead of the line's text."""
    return F.struct(F.xxhash64(value).alias("x"), F.hash(value).alias("m"))


def _leading_int(text: Column) -> Column:
    return F.regexp_extract(text, r"^\s*([+-]?[0-9]+)", 1).try_cast("bigint")


def log_scan(lines: DataFrame, repair: bool = True) -> DataFrame:
    """Type each log line and label it ``input``, ``output``, ``end``, ``corrupt``,
    ``blank`` or ``other``.

    Keeps ``log_file``, ``line_no``, ``arrived_at`` and the raw ``value``; adds the
    record's fields, ``event_time`` (from the epoch-seconds ``timestamp``),
    ``duration`` (the leading integer; a unit written after it goes to
    ``duration_unit``), ``linkId`` as bigint and ``ended`` as boolean. With
    ``repair``, trailing commas are removed before parsing. A line with anything after its
    record is corrupt; of a repeated key the last value counts.
    """
    # Text that parses as it is has no trailing comma, so only the rest is repaired.
    parsed = json_object(F.col("value"), LOG_RECORD, repair_trailing_commas if repair else None)
    # The parsed record comes out of a one-element explode: a later filter on any field
    # derived from it cannot be pushed below the generator, so each line is parsed once
    # however callers filter the result.
    df = lines.select(*LOG_KEYS, "value", F.explode(F.array(parsed)).alias("r"))
    r = F.col("r")
    blank = F.trim(F.col("value")) == ""
    corrupt = r.isNull() | r["_corrupt_record"].isNotNull()
    kind = (
        F.when(blank, "blank")
        .when(corrupt, "corrupt")
        .when(r["ended"].isNotNull(), "end")
        .when(r["inputs"].isNotNull(), "input")
        .when(r["outputs"].isNotNull(), "output")
        .otherwise("other")
    )
    ok = ~(blank | corrupt)
    duration = r["duration"]
    unit = F.regexp_extract(duration, r"^\s*[+-]?[0-9]+\s*([A-Za-z]+)\s*$", 1)
    return df.select(
        *LOG_KEYS,
        kind.alias("kind"),
        *[F.when(ok, r[c]).alias(c) for c in ("version", "applicationID", "applicationExecutionID", "user")],
        F.when(ok, F.timestamp_seconds(_leading_int(r["timestamp"]))).alias("event_time"),
        F.when(ok, _leading_int(duration)).alias("duration"),
        F.when(ok & (unit != ""), unit).alias("duration_unit"),
        F.when(ok, r["linkId"].try_cast("bigint")).alias("linkId"),
        F.when(ok, F.nullif(r["dataQuery"], F.lit(""))).alias("dataQuery"),
        F.when(ok, F.lower(r["ended"]) == "true").alias("ended"),
        F.when(ok, r["inputs"]).alias("inputs"),
        F.when(ok, r["outputs"]).alias("outputs"),
        "value",
    )


def dataset_access(records: DataFrame) -> DataFrame:
    """One row per dataset read or written: run key, linkId, event_time, user,
    ``direction`` (``input``/``output``), type, format (empty is NULL), metastore,
    ``dataset`` (as written), ``query`` (the element's own non-empty query, else the
    record's; the record's is skipped when ``records`` has no ``dataQuery`` column, which
    keeps multi-KB SQL text out of shuffles that do not need it) and ``fields``."""

    has_query = "dataQuery" in records.columns
    record_query = F.col("dataQuery") if has_query else F.lit(None).cast("string")

    def side(array: str, direction: str, name_field: str) -> DataFrame:
        base = records.where(F.col(array).isNotNull()).select(
            *RUN_KEY,
            "linkId",
            "event_time",
            "user",
            record_query.alias("record_query"),
            F.explode(array).alias("e"),
        )
        e = F.col("e")
        return base.select(
            *RUN_KEY,
            "linkId",
            "event_time",
            "user",
            F.lit(direction).alias("direction"),
            e["dataSourceType"].alias("type"),
            F.nullif(e["dataSourceFormat"], F.lit("")).alias("format"),
            e["hiveMetastoreLocation"].alias("metastore"),
            e[name_field].alias("dataset"),
            F.coalesce(F.nullif(e["dataQuery"], F.lit("")), F.col("record_query")).alias("query"),
            e["fields"].alias("fields"),
        )

    return side("inputs", "input", "source").unionByName(side("outputs", "output", "destination"))


def column_usage(access: DataFrame) -> DataFrame:
    """One row per column named in an access: run key, linkId, direction, dataset,
    ``position`` (0-based place in ``fields``) and ``column`` (case kept)."""
    return access.select(
        *RUN_KEY, "linkId", "direction", "dataset", F.posexplode("fields").alias("position", "column")
    )


def dataset_edges(access: DataFrame) -> DataFrame:
    """Input-to-output dataset links: each dataset read and each written under the same
    run and ``linkId``, with the number of record pairs behind the link (``pairs``).

    Both sides are first reduced to distinct (run, linkId, dataset) with counts, so a
    repeated record adds to ``pairs`` instead of multiplying rows. Accesses without a
    ``linkId`` give no edge, and a linkId reused by another run never links across runs.
    """
    keys = [*RUN_KEY, "linkId"]

    def side(direction: str, name: str) -> DataFrame:
        # Partitioned once on the join keys: the count per dataset and the join both
        # reuse that partitioning, so each side is shuffled a single time.
        return (
            access.where((F.col("direction") == direction) & F.col("linkId").isNotNull())
            .repartition(*keys)
            .groupBy(*keys, F.col("dataset").alias(name))
            .agg(F.count(F.lit(1)).alias(f"_n_{name}"))
        )

    joined = side("input", "source").join(side("output", "destination"), on=keys, how="inner")
    return joined.select(
        *keys, "source", "destination", (F.col("_n_source") * F.col("_n_destination")).alias("pairs")
    )


def column_edges(usage: DataFrame) -> DataFrame:
    """Column-level links: an input column and an output column of the same name
    (case-sensitive) under the same run and ``linkId``, with source and destination
    datasets. A name found in two inputs links from each.

    Rows are matched by a hash of the keys first: run names begin alike, so that sorting by
    them would compare long texts again and again."""
    names = [*RUN_KEY, "linkId", "column"]
    keys = ["_key", *names]

    def side(direction: str, name: str) -> DataFrame:
        # Partitioned once on the join keys, which serves both the distinct and the join.
        return (
            usage.where((F.col("direction") == direction) & F.col("linkId").isNotNull())
            .select(F.xxhash64(*names).alias("_key"), *names, F.col("dataset").alias(name))
            .repartition(*keys)
            .distinct()
        )

    return side("input", "source").join(side("output", "destination"), on=keys, how="inner").select(
        *RUN_KEY, "linkId", "source", "destination", "column"
    )


def run_summary(records: DataFrame) -> DataFrame:
    """Per run: records, first_time, last_time, total_duration, ended (false unless an
    end marker said ``true``), attempt (the ``-N`` suffix of the execution id) and
    arrived_last (the latest arrival of any of its lines)."""
    valid = records.where(F.col("kind").isin("input", "output", "end", "other"))
    summary = valid.groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.sum("duration").alias("total_duration"),
        F.coalesce(F.bool_or("ended"), F.lit(False)).alias("ended"),
        F.max("arrived_at").alias("arrived_last"),
    )
    attempt = F.regexp_extract("applicationExecutionID", r"-([0-9]+)$", 1).try_cast("int")
    return summary.withColumn("attempt", attempt)


def encode_records(records: DataFrame, extra=()) -> DataFrame:
    """Each typed record re-encoded as one compact JSON line (column ``value``), with the
    run key (and any ``extra`` columns) kept as columns for partitioning and ordering."""
    fields = [
        ("version", "version", None),
        ("applicationID", "applicationID", None),
        ("applicationExecutionID", "applicationExecutionID", None),
        ("timestamp", F.unix_timestamp("event_time").cast("string"), None),
        ("duration", "duration", None),
        ("user", "user", None),
        ("linkId", "linkId", None),
        ("dataQuery", "dataQuery", None),
        ("inputs", "inputs", None),
        ("outputs", "outputs", None),
        ("ended", "ended", None),
    ]
    return records.select(*RUN_KEY, *extra, json_encode(fields).alias("value"))


def write_run_logs(records: DataFrame, path: str, per_run_folders: bool = False) -> None:
    """Write valid records as JSON Lines logs, one folder per application.

    Rows are sorted in ranges of run and event time, a run's end marker last. Each run's log
    is one unbroken stretch, in one file or, if it is long, in consecutive ones. The number
    of folders is bounded by the number of applications; ``per_run_folders`` adds a
    folder level per execution instead, which suits few, large runs (many small runs
    would become as many small files). An existing ``path`` is an error.
    """
    valid = records.where(F.col("kind").isin("input", "output", "end", "other"))
    folders = list(RUN_KEY) if per_run_folders else [RUN_KEY[0]]
    order = [*RUN_KEY, F.col("kind") == "end", "event_time", "log_file", "line_no"]
    ordered = (
        encode_records(valid, extra=("kind", "event_time", "log_file", "line_no"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(*folders, "value")
    )
    ordered.write.mode("errorifexists").partitionBy(*folders).option("lineSep", "\n").text(path)


def late_records(records: DataFrame, min_delay_seconds: int = 3600) -> DataFrame:
    """Records that landed at least ``min_delay_seconds`` after their event time: log
    position, run key, kind, event_time, arrived_at and ``delay_seconds``.

    Late lines are why summaries must be keyed on event time, not on arrival order.
    """
    delay = F.unix_timestamp("arrived_at") - F.unix_timestamp("event_time")
    return records.where(F.col("event_time").isNotNull()).select(
        "log_file", "line_no", *RUN_KEY, "kind", "event_time", "arrived_at", delay.alias("delay_seconds")
    ).where(F.col("delay_seconds") >= min_delay_seconds)


def retry_report(summary: DataFrame) -> DataFrame:
    """Per application and execution (the run key without its ``-N`` attempt suffix):
    the number of attempts, first and last attempt numbers, whether the first and the
    last attempt ended, and the records each wrote in total.

    Built from :func:`run_summary` rows, one per attempt, with plain aggregates, so a
    single execution never gathers its attempts into one list.
    """
    execution = F.regexp_replace("applicationExecutionID", r"-[0-9]+$", "")
    keyed = summary.withColumn("execution", execution)
    return keyed.groupBy("applicationID", "execution").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("attempt").alias("first_attempt"),
        F.max("attempt").alias("last_attempt"),
        F.min_by("ended", "attempt").alias("first_ended"),
        F.max_by("ended", "attempt").alias("last_ended"),
        F.sum("records").alias("records"),
    )


def dataset_last_writers(access: DataFrame) -> DataFrame:
    """Per dataset written: how many writes were logged, the first and last write time,
    and the run key of the latest write (ties broken by the larger run key)."""
    writes = access.where((F.col("direction") == "output") & F.col("dataset").isNotNull())
    latest = F.struct("event_time", *RUN_KEY)
    return writes.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("writes"),
        F.min("event_time").alias("first_write"),
        F.max("event_time").alias("last_write"),
        F.max(latest).alias("_latest"),
    ).select(
        "dataset",
        "writes",
        "first_write",
        "last_write",
        F.col("_latest.applicationID").alias("last_applicationID"),
        F.col("_latest.applicationExecutionID").alias("last_applicationExecutionID"),
    )


# Tenant of a dataset: a leading "tNN_" database prefix or a "/tNN/" path segment.
TENANT_PATTERN = r"(?:^|/)(t[0-9]+)(?:_|/)"


def shared_dataset_readers(access: DataFrame, shared_prefix: str = "shared.") -> DataFrame:
    """Per shared dataset (name starting with ``shared_prefix``): reads, distinct
    reading runs and distinct reading tenants.

    A run belongs to every tenant whose prefixed datasets it touches, so a shared dataset,
    which names no tenant, is attributed to all tenants whose runs read it. Shared datasets are read by every
    tenant, so their groups are the hot ones; counts are aggregated per task first.
    """
    tenant = F.nullif(F.regexp_extract("dataset", TENANT_PATTERN, 1), F.lit(""))
    run_tenant = (
        access.select(*RUN_KEY, tenant.alias("tenant"))
        .where(F.col("tenant").isNotNull())
        .distinct()
    )
    reads = access.where((F.col("direction") == "input") & F.col("dataset").startswith(shared_prefix))
    reads = reads.select(*RUN_KEY, "dataset")
    counts = reads.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("reads"), F.count_distinct(*[F.col(c) for c in RUN_KEY]).alias("runs")
    )
    tenants = reads.distinct().join(run_tenant, list(RUN_KEY)).groupBy("dataset").agg(F.count_distinct("tenant").alias("tenants"))
    return counts.join(tenants, "dataset", "left").select(
        "dataset", "reads", "runs", F.coalesce("tenants", F.lit(0)).cast("bigint").alias("tenants")
    )


def dataset_daily_activity(access: DataFrame) -> DataFrame:
    """Per dataset and event day (UTC date of the record's time): reads, writes and the
    number of runs touching it. Records without a time count under a NULL day."""
    day = F.to_date("event_time").alias("day")
    return access.where(F.col("dataset").isNotNull()).groupBy("dataset", day).agg(
        F.count(F.when(F.col("direction") == "input", 1)).alias("reads"),
        F.count(F.when(F.col("direction") == "output", 1)).alias("writes"),
        F.count_distinct(*[F.col(c) for c in RUN_KEY]).alias("runs"),
    )
