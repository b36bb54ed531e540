"""What became of datasets over time: the version that each read saw, and how far data spread.

Both questions compare the times of reads and writes of one dataset. Datasets that many runs touch
are cut into spans of time, so that no task has to order a busy dataset's whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provkit.operators.run_logs import RUN_KEY
from provkit.sinks.scratch import discard, stored

#: One task orders this much of a dataset's history at a time.
SPAN_MICROS = 3_600_000_000


def as_of(
    events: DataFrame, states: DataFrame, keys: Sequence[str], at: str, span: int, inclusive: bool = False
) -> DataFrame:
    """Add to each event the latest state of the same ``keys`` before it, as the struct ``state``.

    ``at`` is a number in both tables. The state holds ``at`` and the other columns of ``states``;
    of several at one time, the largest counts. With ``inclusive``, a state of the event's own
    time counts too. ``state`` is NULL if there is none, or if the event has no ``at``.

    Events and states are ordered together within cells of ``span``. The last state of a cell is
    carried into the later cells of its keys, which takes one row per cell. Every event is kept once.
    """
    rest = [c for c in states.columns if c not in (*keys, at)]
    known = states.where(F.col(at).isNotNull()).groupBy(*keys, at).agg(F.max(F.struct(at, *rest)).alias("_state"))
    known = known.select(*keys, F.col(at).alias("_at"), F.lit(1).alias("_turn"), "_state")
    asked = events.select(
        *keys, F.col(at).alias("_at"), F.lit(2 if inclusive else 0).alias("_turn"), F.struct(*events.columns).alias("_event")
    )
    both = asked.unionByName(known, allowMissingColumns=True).withColumn("_cell", F.floor(F.col("_at") / span))
    before = Window.partitionBy(*keys).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = both.groupBy(*keys, "_cell").agg(F.max("_state").alias("_last"))
    carried = cells.select(*keys, "_cell", F.last("_last", ignorenulls=True).over(before).alias("_state"))
    carried = carried.where(F.col("_state").isNotNull()).withColumn("_turn", F.lit(-1))
    within = Window.partitionBy(*keys, "_cell").orderBy("_at", "_turn").rowsBetween(Window.unboundedPreceding, 0)
    ordered = both.unionByName(carried, allowMissingColumns=True).withColumn(
        "state", F.last("_state", ignorenulls=True).over(within)
    )
    return ordered.where(F.col("_event").isNotNull()).select("_event.*", "state")


def read_versions(access: DataFrame, span: int = SPAN_MICROS) -> DataFrame:
    """For every read of a dataset, the last write before it: whose version the run saw.

    Takes the rows of :func:`provkit.operators.run_logs.dataset_access`. Returns ``dataset``, the
    reading run and ``read_time``, and the writing run and ``write_time``, which are NULL if no
    write is known from before. A write of the same second counts as later; of several writes in
    one second, the one with the largest run key counts. Repeated reads are all kept.
    """
    named = access.where(F.col("dataset").isNotNull()).withColumn("at", F.unix_micros("event_time"))
    reads = named.where("direction = 'input'").select("dataset", *RUN_KEY, "event_time", "at")
    writes = named.where("direction = 'output'").select("dataset", "at", "event_time", *RUN_KEY)
    return as_of(reads, writes, ["dataset"], "at", span).select(
        "dataset",
        *RUN_KEY,
        F.col("event_time").alias("read_time"),
        F.col("state.event_time").alias("write_time"),
        *[F.col(f"state.{c}").alias(f"writer_{c}") for c in RUN_KEY],
    )


def timed_edges(access: DataFrame) -> DataFrame:
    """``source, destination, event_time`` of every step that read one dataset and wrote another.

    A step is a run's ``linkId``; its time is that of the write. Repeated steps of one time count once.
    """
    step = [*RUN_KEY, "linkId"]
    linked = access.where(F.col("linkId").isNotNull() & F.col("dataset").isNotNull())
    read = linked.where("direction = 'input'").select(*step, F.col("dataset").alias("source")).distinct()
    written = linked.where("direction = 'output' and event_time is not null")
    written = written.select(*step, F.col("dataset").alias("destination"), "event_time").distinct()
    pairs = read.join(written, step).where("source <> destination")
    return pairs.select("source", "destination", "event_time").distinct()


def dataset_reach(edges: DataFrame, span: int = SPAN_MICROS) -> DataFrame:
    """Every dataset that data of another one can have reached, and since when.

    Takes :func:`timed_edges`. Data moves on only by steps that follow in time: what reached a
    dataset at noon is not in what was made from it in the morning. Returns ``source``,
    ``destination`` and ``first_time``, the earliest time that the data can have arrived.

    Each round extends only the pairs that the round before found or made earlier, by the next
    step to each neighbour. It ends when nothing changes, after as many rounds as the longest
    chain has steps.
    """
    # Times run backwards here: the next step is then the latest one before.
    steps = stored(edges.select("source", "destination", (-F.unix_micros("event_time")).alias("at")), "steps")
    neighbours = steps.select(F.col("source").alias("via"), "destination").distinct()
    onward = steps.withColumnRenamed("source", "via")
    earliest = F.max("at").alias("at")
    reach = stored(steps.groupBy("source", "destination").agg(earliest), "reach")
    fresh = reach
    while not fresh.isEmpty():
        ahead = fresh.withColumnRenamed("destination", "via").join(neighbours, "via").where("source <> destination")
        found = as_of(ahead, onward, ["via", "destination"], "at", span, inclusive=True).where("state is not null")
        found = found.groupBy("source", "destination").agg(F.max("state.at").alias("new"))
        joined = reach.join(found, ["source", "destination"], "full")
        grown = stored(
            joined.select(
                "source",
                "destination",
                F.greatest("at", "new").alias("at"),
                F.coalesce(F.col("new") > F.col("at"), F.col("at").isNull()).alias("fresh"),
            ),
            "reach",
        )
        discard(reach)
        reach, fresh = grown, grown.where("fresh").drop("fresh")
    return reach.select("source", "destination", F.timestamp_micros(-F.col("at")).alias("first_time"))
