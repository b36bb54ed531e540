"""Pre-load validation: list the lines a typed read would reject, with the first reason.

These run the same field rules as the typed parsers, but instead of failing a job or
silently nulling a field they keep the offending line, its file and line number, so it
can be quarantined and fixed at the source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provkit.functions.text import (
    field_at,
    is_hive_int_or_null,
    is_strict_int,
    java_split,
    plain_split,
)
from provkit.sources.lines import computed_once

LINE_KEYS = ("file_name", "line_no", "value")


def _first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """The reason of the first failing check, NULL when all pass."""
    expr = None
    for reason, ok in checks:
        failed = ~F.coalesce(ok, F.lit(False))
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def rejected_lines(lines: DataFrame, fields: Column, checks: Sequence[tuple[str, object]]) -> DataFrame:
    """Lines failing any check, as ``(file_name, line_no, value, reason)``.

    ``checks`` holds ``(reason, check)`` where ``check`` maps the split field array to
    a boolean Column; the first failing check names the reason.
    """
    arr = F.col("_fields")
    reason = _first_failure([(r, check(arr)) for r, check in checks])
    return (
        lines.select(*LINE_KEYS, computed_once(fields).alias("_fields"))
        .select(*LINE_KEYS, reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def hive_text_rejects(
    lines: DataFrame,
    n_fields: int,
    int_fields: Sequence[tuple[int, str]],
    sep: str = "\t",
) -> DataFrame:
    """Lines of a Hive text table that cannot be typed.

    A line is rejected with reason ``fields`` when it has fewer than ``n_fields``
    fields, else with the name of the first int field (``(index, name)``) that is
    neither ``\\N`` nor a valid integer. Extra fields are allowed.
    """
    checks = [("fields", lambda a: F.size(a) >= n_fields)]
    checks += [(name, lambda a, i=i: is_hive_int_or_null(field_at(a, i))) for i, name in int_fields]
    return rejected_lines(lines, plain_split(F.col("value"), sep), checks)


def strict_row_rejects(
    lines: DataFrame,
    n_fields: int,
    int_fields: Sequence[tuple[int, str]],
    sep: str = ",",
) -> DataFrame:
    """Lines that a strict typed read (Java split, ``toInt`` per int field) would fail on.

    Reasons, in order: ``fields`` (fewer than ``n_fields`` fields), then the name of the
    first int field that is not an optional sign and ASCII digits within 32 bits.
    """
    checks = [("fields", lambda a: F.size(a) >= n_fields)]
    checks += [(name, lambda a, i=i: is_strict_int(field_at(a, i))) for i, name in int_fields]
    return rejected_lines(lines, java_split(F.col("value"), sep), checks)
