"""Relational operators: projection, filters, joins, grouping and previews.

Thin where Spark already has the operator; the value added is the semantics jobs rely
on (strict thresholds, one key column after a join, ``avg_<column>`` names) and the
join-then-aggregate rewrite that keeps a hot key from multiplying rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def filter_threshold(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` is strictly greater than ``value``; NULL is dropped."""
    return df.filter(F.col(column) > F.lit(value))


def filter_expression(df: DataFrame, predicate: str) -> DataFrame:
    """Rows satisfying a SQL predicate such as ``"fees > 150"``."""
    return df.filter(predicate)


def preview(df: DataFrame, n: int, order_by: Sequence[str | Column] = ()) -> DataFrame:
    """Any ``n`` rows (or the first ``n`` in ``order_by`` order); the scan stops early."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def group_mean(df: DataFrame, key: str, count_name: str | None = None) -> DataFrame:
    """Mean of every numeric non-key column per key, named ``avg_<column>``.

    NULLs are ignored; a group with no value gets NULL. With ``count_name``, the
    group's row count is added under that name.
    """
    numeric = [
        f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name != key
    ]
    aggs = []
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    aggs.extend(F.avg(c).alias(f"avg_{c}") for c in numeric)
    return df.groupBy(key).agg(*aggs)


def join_count_mean(
    facts: DataFrame,
    dims: DataFrame,
    key: str,
    by: str,
    value: str,
    count_name: str = "joined_rows",
    mean_name: str | None = None,
) -> DataFrame:
    """Per ``by``: the number of rows of ``facts JOIN dims USING (key)`` and the mean of
    ``dims.value`` over them - computed without forming the join.

    Both sides are aggregated first (``facts`` to ``(by, key, n)``, ``dims`` to
    ``(key, rows, sum, non-null count)``), so the join meets at most one row per key on
    the ``dims`` side and one per ``(by, key)`` on the other. A key that holds a third
    of all rows costs one row, not the product of its two sides. Sums are exact
    decimals; the mean ignores NULL values and is NULL when there are none.
    """
    mean_name = mean_name or f"avg_{value}"
    wide = "decimal(38,0)"
    left = facts.groupBy(by, key).agg(F.count(F.lit(1)).alias("_n_facts"))
    right = dims.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n_dims"),
        F.sum(F.col(value).cast(wide)).alias("_sum"),
        F.count(value).alias("_n_values"),
    )
    joined = left.join(right, on=key, how="inner")
    n = F.col("_n_facts").cast(wide)
    grouped = joined.groupBy(by).agg(
        F.sum(n * F.col("_n_dims")).cast("bigint").alias(count_name),
        F.sum(n * F.coalesce(F.col("_sum"), F.lit(0).cast(wide))).alias("_total"),
        F.sum(n * F.col("_n_values")).alias("_values"),
    )
    return grouped.select(
        by,
        count_name,
        F.when(F.col("_values") > 0, F.col("_total").cast("double") / F.col("_values").cast("double")).alias(
            mean_name
        ),
    )


def anti_join_counts(
    facts: DataFrame,
    dims: DataFrame,
    key: str,
    count_name: str = "count",
) -> DataFrame:
    """Distinct ``facts.key`` values with no equal non-NULL ``dims.key``, with their row counts.

    ``facts`` is counted per key before the anti-join and ``dims`` reduced to its
    distinct keys, so the join shuffles one row per key on each side.
    """
    counted = facts.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    keys = dims.select(key).where(F.col(key).isNotNull()).distinct()
    return counted.join(keys, on=key, how="left_anti")


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot_share: float = 1e-6,
    rows_per_split: int = 100_000,
    pairs_per_split: int = 10_000_000,
    row_ids: Sequence[str] = (),
    task_per_split: bool = False,
) -> DataFrame:
    """Inner equi-join on ``key`` (one key column kept) that splits hot keys.

    A key is hot when it holds at least ``hot_share`` of a side's rows and is too much for
    one task: over ``rows_per_split`` rows on a side, or over ``pairs_per_split`` pairs.
    At most ``2 / hot_share`` keys qualify, so the table of hot keys is broadcast: by default
    two million keys and counts at the very most. A key that is not hot holds at most a
    millionth of either side.

    A hot key's pairs are spread over a grid of ``s_l x s_r`` tasks, sized so that a cell
    keeps to both figures. A row goes to one split of its own side and is copied across
    the other side's splits, so every pair meets in exactly one cell. The split comes from
    a hash of the row, the same on every retry. Name in ``row_ids`` the columns that tell
    equal rows apart, such as a file name and line number: where a side has them, they
    alone are hashed, and they are left out of the result. Without them, rows of identical
    content share a split. The result equals ``left.join(right, key)`` row for row.

    Splits hold few bytes but many pairs, so Spark may merge them into few tasks. With
    ``task_per_split`` they are counted first, which runs a job over the keys at once, and dealt
    to as many tasks; use it where hot keys make up most of the pairs.
    """

    def keys_of(side: DataFrame, is_left: bool) -> DataFrame:
        one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
        return side.where(F.col(key).isNotNull()).select(
            key, (one if is_left else zero).alias("_l"), (zero if is_left else one).alias("_r")
        )

    counts = keys_of(left, True).unionByName(keys_of(right, False)).groupBy(key).agg(
        F.sum("_l").alias("_l"), F.sum("_r").alias("_r")
    )
    totals = counts.agg(F.struct(F.sum("_l").alias("l"), F.sum("_r").alias("r"))).scalar()
    total_l, total_r = totals.getField("l"), totals.getField("r")

    def too_many(n: str, total: Column) -> Column:
        heavy = (F.col(n) > rows_per_split) | (F.col("_l") * F.col("_r").cast("double") > pairs_per_split)
        return heavy & (F.col(n) >= F.lit(hot_share) * total)

    # As many cells as the pairs need, in the shape that copies the fewest rows.
    cells = F.col("_l").cast("double") * F.col("_r") / F.lit(pairs_per_split)
    cuts_l = F.greatest(F.col("_l") / F.lit(rows_per_split), F.sqrt(cells * F.col("_l") / F.col("_r")), F.lit(1.0))
    cuts_r = F.greatest(F.col("_r") / F.lit(rows_per_split), cells / F.col("_sl"), F.lit(1.0))
    hot = F.broadcast(
        counts.where((F.col("_l") > 0) & (F.col("_r") > 0) & (too_many("_l", total_l) | too_many("_r", total_r)))
        .withColumn("_sl", F.ceil(F.least(cuts_l, "_l")).cast("int"))
        .select(key, "_sl", F.ceil(F.least(cuts_r, "_r")).cast("int").alias("_sr"))
    )

    def prepare(side: DataFrame, own: str, other: str, own_salt: str, other_salt: str) -> DataFrame:
        tagged = side.join(hot, key, "left")
        ids = [c for c in side.columns if c in row_ids]
        content = F.xxhash64(*(ids or side.columns))
        mine = F.coalesce(F.pmod(content, F.col(own)), F.lit(0)).cast("int")
        theirs = F.coalesce(F.sequence(F.lit(0), F.col(other) - 1), F.array(F.lit(0)))
        return tagged.select(*[c for c in side.columns if c not in row_ids], mine.alias(own_salt), F.explode(theirs).alias(other_salt))

    sides = [prepare(left, "_sl", "_sr", "_a", "_b"), prepare(right, "_sr", "_sl", "_b", "_a")]
    on = [key, "_a", "_b"]
    if task_per_split:
        splits = hot.agg(F.sum(F.col("_sl").cast("bigint") * F.col("_sr"))).first()[0]
        if splits:
            tasks = splits + int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            sides = [side.repartition(tasks, *on) for side in sides]
    return sides[0].join(sides[1], on, "inner").drop("_a", "_b")
