"""When runs were at work: writers that got in each other's way, bursts of activity, and durations.

All reports take records or accesses of :mod:`provkit.operators.run_logs`. A busy dataset or
application is summed up per task, or cut into spans of time, before anything is ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provkit.operators.dataset_history import SPAN_MICROS
from provkit.operators.run_logs import RUN_KEY

#: An application that logs nothing for longer than this has ended a burst of activity.
SILENCE = "30 minutes"
#: Size of a quantile sketch; quantiles are then off by less than 1% of all ranks.
SKETCH_SIZE = 800
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def overlapping_writers(access: DataFrame, span: int = SPAN_MICROS) -> DataFrame:
    """Runs that wrote a dataset while other runs were writing it too.

    Takes the rows of :func:`provkit.operators.run_logs.dataset_access`. A run writes a dataset from its
    first to its last write, both included. Returns ``dataset``, the run, ``first_write``,
    ``last_write``, ``writes`` and ``others``, the number of runs whose time overlaps. Writes without
    a dataset or a time are left out.

    No pairs of runs are made: the others are those that began by the run's end, less those that
    had ended before it began. Both are running totals, taken within cells of ``span`` microseconds
    and carried from cell to cell.
    """
    writes = access.where("direction = 'output' and dataset is not null and event_time is not null")
    runs = writes.groupBy("dataset", *RUN_KEY).agg(
        F.min("event_time").alias("first_write"), F.max("event_time").alias("last_write"), F.count("*").alias("writes")
    )
    # At one moment, beginnings come before ends, so runs that only touch do overlap.
    begin = F.struct(F.unix_micros("first_write").alias("at"), F.lit(1).alias("begun"), F.lit(0).alias("ended"))
    end = F.struct(F.unix_micros("last_write").alias("at"), F.lit(0).alias("begun"), F.lit(1).alias("ended"))
    moments = runs.select("dataset", F.struct(*runs.columns).alias("run"), F.inline(F.array(begin, end)))
    moments = moments.withColumn("cell", F.floor(F.col("at") / span))
    earlier = Window.partitionBy("dataset").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = moments.groupBy("dataset", "cell").agg(F.sum("begun").alias("begun"), F.sum("ended").alias("ended"))
    carried = cells.select("dataset", "cell", *(F.sum(c).over(earlier).alias(c) for c in ("begun", "ended")))
    so_far = Window.partitionBy("dataset", "cell").orderBy(F.asc_nulls_first("at"), "ended")
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = moments.unionByName(carried, allowMissingColumns=True).select(
        "run",
        F.when(F.col("ended") == 1, F.sum("begun").over(so_far)).alias("begun_by_end"),
        F.when(F.col("begun") == 1, F.coalesce(F.sum("ended").over(so_far), F.lit(0))).alias("ended_before"),
    )
    met = totals.where("run is not null").groupBy("run").agg(
        (F.max("begun_by_end") - F.max("ended_before") - 1).alias("others")
    )
    return met.where("others > 0").select("run.*", "others")


def run_sessions(records: DataFrame, silence: str = SILENCE) -> DataFrame:
    """Bursts of activity per application, each closed by more than ``silence`` without a record.

    Returns ``applicationID``, ``first_time``, ``last_time``, ``records``, ``total_duration`` (NULL if no
    record has one) and ``runs_started``, the runs whose first record lies in the burst. Records without a
    time are left out.

    Records are first summed up per application and second, so the task that orders a busy
    application sees at most one row for each second of the log.
    """
    timed = records.where(F.col("event_time").isNotNull())
    seconds = timed.groupBy("applicationID", "event_time").agg(
        F.count("*").alias("records"), F.sum("duration").alias("duration")
    )
    starts = timed.groupBy(*RUN_KEY).agg(F.min("event_time").alias("event_time"))
    starts = starts.groupBy("applicationID", "event_time").agg(F.count("*").alias("started"))
    activity = seconds.unionByName(starts, allowMissingColumns=True)
    bursts = activity.groupBy("applicationID", F.session_window("event_time", silence).alias("burst")).agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.sum("records").alias("records"),
        F.sum("duration").alias("total_duration"),
        F.sum("started").alias("runs_started"),
    )
    return bursts.drop("burst").fillna(0, ["runs_started"])


def duration_sketches(records: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """A quantile sketch of the durations of each application and day, in UTC.

    Sketches are a few KB each whatever they hold, and can be kept and merged later by
    :func:`duration_quantiles`. Records without a duration are left out; those without a time have no day.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86_400).cast("int")).alias("day")
    timed = records.where(F.col("duration").isNotNull()).select("applicationID", day, "duration")
    return timed.groupBy("applicationID", "day").agg(
        F.kll_sketch_agg_bigint("duration", size).alias("sketch"), F.max("duration").alias("longest")
    )


def duration_quantiles(sketches: DataFrame, keys: Sequence[str] = ("applicationID", "day")) -> DataFrame:
    """Median and tail durations per ``keys``, from the sketches of :func:`duration_sketches`.

    Returns the keys, ``records``, ``p50``, ``p90``, ``p99`` and ``longest``; only the quantiles are approximate.
    Fewer keys merge the sketches of, for instance, all days.
    """
    merged = sketches.groupBy(*keys).agg(F.kll_merge_agg_bigint("sketch").alias("sketch"), F.max("longest").alias("longest"))
    return merged.select(
        *keys,
        F.kll_sketch_get_n_bigint("sketch").alias("records"),
        *(F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).alias(name) for name, rank in QUANTILES.items()),
        "longest",
    )
