"""Telling rows apart and numbering them, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provkit.llm.storage import stored

#: Together these tell the rows of a table of documents apart, up to exact repeats.
ROW_KEY = ["row_key", "row_check"]


def with_row_key(docs: DataFrame) -> DataFrame:
    """Append ``ROW_KEY``, 96 hashed bits of ``doc_id`` and ``text``; neither is ever null."""
    return docs.withColumns({"row_key": F.xxhash64("doc_id", "text"), "row_check": F.hash("text", "doc_id")})


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as the struct ``row`` next to its ``ROW_KEY``, so that no names clash."""
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")
    return with_row_key(docs.select("doc_id", "text", row)).select("row", *ROW_KEY)


def numbered(df: DataFrame, order: list[str | Column], column: str) -> DataFrame:
    """Append ``column``, gapless numbers from 0 in the given order.

    The table is sorted in ranges and stored; a range's first number is the row count of
    the ranges before it, so only one count per range meets in a task.
    """
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(placed.withColumn("_place", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_place", 33)
    counts = placed.groupBy(part.alias("_part")).count()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    # One row per range of the sort: as small as the list of its tasks.
    joined = placed.withColumn("_part", part).join(F.broadcast(firsts), "_part")
    number = F.col("_first") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return joined.withColumn(column, number).drop("_part", "_place", "_first")
