"""Tables of landed text lines and the parsers that type them.

Raw files arrive as line tables: ``file_name`` (source file), ``line_no`` (0-based line
in that file) and ``value`` (the line without its newline). The functions here select
lines by glob and turn them into typed rows - Hive text tables, comma-split rows read by
Java's rules, and JSON Lines - without leaving the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FractionalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from provkit.functions.records import JSON_OPTIONS, is_json_object
from provkit.functions.text import (
    field_at,
    glob_prefix,
    glob_to_regex,
    hive_int,
    hive_string,
    is_strict_int,
    java_split,
    plain_split,
    strict_int,
)

LINE_COLUMNS = ("file_name", "line_no", "value")
# Holds the text of lines that are no JSON object, as in Spark's own reader.
CORRUPT_RECORD = "_corrupt_record"


class NoMatchingFilesError(FileNotFoundError):
    """A glob selected no file."""


def read_lines(spark: SparkSession, path: str, columns: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """Read a line table stored as Parquet, keeping only ``columns``."""
    return spark.read.parquet(path).select(*columns)


def lines_matching_glob(lines: DataFrame, pattern: str, column: str = "file_name") -> DataFrame:
    """Lines whose file name matches a path glob such as ``corpus/*/*/words-*.txt``.

    The glob's literal prefix becomes a ``startswith`` filter that Parquet can push
    down to skip row groups; the full pattern is then checked as a regex.
    """
    regex = glob_to_regex(pattern)
    cond = F.col(column).rlike(regex)
    prefix = glob_prefix(pattern)
    if prefix:
        cond = F.col(column).startswith(prefix) & cond
    return lines.filter(cond)


def require_some_rows(df: DataFrame, what: str) -> DataFrame:
    """Raise :class:`NoMatchingFilesError` if ``df`` is empty (a cheap limit-1 probe)."""
    if df.isEmpty():
        raise NoMatchingFilesError(f"no input matches {what}")
    return df


def computed_once(expr: Column) -> Column:
    """``expr`` as a generated column (a one-element ``explode``), so that it is
    evaluated once per row: the optimizer cannot push a later filter that uses it below
    the generator and copy the expression into that filter."""
    return F.explode(F.array(expr))


def fail_unless(df: DataFrame, ok: Column, message: str) -> DataFrame:
    """Fail the whole job at run time if any row breaks ``ok``.

    The check is a filter on ``assert_true``, so it runs in the same scan as the rest
    of the job and cannot be pruned away with an unused column.
    """
    return df.filter(F.assert_true(F.coalesce(ok, F.lit(False)), F.lit(message)).isNull())


def parse_hive_text(
    lines: DataFrame,
    columns: Sequence[tuple[str, str]],
    sep: str = "\t",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Type lines the way Hive's default text format (``ROW FORMAT DELIMITED``) does.

    ``columns`` holds ``(name, type)`` with type ``string`` or ``int``. Fields are split
    on ``sep`` with no quoting; quotes are data, ``\\N`` is NULL, a missing field is NULL,
    extra fields are ignored, an empty string field stays empty and an int field takes
    the integer part of a number (``4.7`` and ``4.`` are 4; padding or letters give NULL).
    """
    fields = plain_split(F.col("value"), sep)
    out = [F.col(k) for k in keep]
    for i, (name, kind) in enumerate(columns):
        raw = field_at(fields, i)
        if kind == "string":
            out.append(hive_string(raw).alias(name))
        elif kind == "int":
            out.append(hive_int(raw).alias(name))
        else:
            raise ValueError(f"unsupported Hive text type {kind!r}")
    return lines.select(*out)


def delimited_rows(
    lines: DataFrame,
    names: Sequence[str],
    sep: str = ",",
    strict: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Split lines by Java's ``String.split`` rule into string columns named ``names``.

    Extra fields are ignored. With ``strict``, a line with fewer fields than names
    fails the job (the behaviour of indexing past the end of a Java array); otherwise
    missing fields are NULL.
    """
    fields = java_split(F.col("value"), sep)
    df = lines.select(*keep, computed_once(fields).alias("_fields"))
    if strict:
        df = fail_unless(
            df,
            F.size("_fields") >= len(names),
            f"a line has fewer than {len(names)} {sep!r}-separated fields",
        )
    return df.select(*keep, *[field_at(F.col("_fields"), i).alias(n) for i, n in enumerate(names)])


def delimited_typed(
    lines: DataFrame,
    columns: Sequence[tuple[str, str]],
    sep: str = ",",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Split lines into typed columns, failing the job on any line that cannot be typed.

    ``columns`` holds ``(name, type)`` with type ``string`` or ``int``; an int field
    must be an optional sign and ASCII digits within 32 bits (Java's ``toInt``).
    The check covers every int column, even one the caller later drops.
    """
    names = [n for n, _ in columns]
    rows = delimited_rows(lines, names, sep=sep, strict=True, keep=keep)
    int_cols = [n for n, kind in columns if kind == "int"]
    if int_cols:
        ok = is_strict_int(int_cols[0])
        for n in int_cols[1:]:
            ok = ok & is_strict_int(n)
        rows = fail_unless(rows, ok, f"a field of {int_cols} is not a 32-bit integer")
    return rows.select(
        *keep,
        *[strict_int(n).alias(n) if kind == "int" else F.col(n) for n, kind in columns],
    )


def non_blank(lines: DataFrame) -> DataFrame:
    """Lines that hold more than spaces, tabs and carriage returns."""
    return lines.filter(F.trim(F.col("value"), F.lit(" \t\r")) != "")


def json_lines(lines: DataFrame, schema: StructType | str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """The ``value`` of a line table parsed as JSON Lines, next to the columns ``keep``.

    Blank lines are skipped. A line that is not one whole JSON object gives NULL fields, and
    its text in ``_corrupt_record`` if the schema has that column; of a repeated key the last
    value counts. Without a ``schema``, one pass over the lines infers it first
    (:func:`json_lines_schema`). Lines are parsed where they are read, so no copy of the data
    is written.
    """
    schema = json_lines_schema(lines) if schema is None else schema
    names = schema.names if isinstance(schema, StructType) else []
    valid = is_json_object("value")
    record = F.when(valid, F.from_json(F.col("value"), schema, JSON_OPTIONS))
    parsed = non_blank(lines).select(*keep, record.alias("_r"), F.when(~valid, F.col("value")).alias("_bad"))
    if CORRUPT_RECORD not in names:
        return parsed.select(*keep, "_r.*")
    fields = [F.col("_bad" if name == CORRUPT_RECORD else f"_r.`{name}`").alias(name) for name in names]
    return parsed.select(*keep, *fields)


def json_lines_schema(lines: DataFrame) -> StructType:
    """Every key of any JSON object among the lines with its type, sorted by name.

    Found by one aggregate over the lines, of which only a row per key reaches the caller.
    Keys that differ in case stay apart. Integers are ``bigint``, numbers with a fraction
    ``double``; keys of mixed types, or only ever null, are ``string``. A line that is neither
    blank nor one whole JSON object adds the column ``_corrupt_record``.
    """
    typed = F.from_json("value", "map<string,variant>", JSON_OPTIONS)
    # An object that repeats a key inside a value has no variant; its keys count as text.
    plain = F.transform_values(F.from_json("value", "map<string,string>", JSON_OPTIONS), lambda _, v: v.cast("variant"))
    corrupt = F.create_map(F.lit(CORRUPT_RECORD), F.col("value").cast("variant"))
    entries = F.when(is_json_object("value"), F.coalesce(typed, plain)).otherwise(corrupt)
    found = non_blank(lines).select(F.explode(entries).alias("name", "v")).groupBy("name").agg(F.schema_of_variant_agg("v"))
    types = {name: _json_type(DataType.fromDDL(re.sub(r"\bOBJECT<", "STRUCT<", kind))) for name, kind in found.collect()}
    return StructType([StructField(name, types[name]) for name in sorted(types)])


def _json_type(found: DataType) -> DataType:
    """The type a JSON column has in a table, for its type as a VARIANT."""
    if isinstance(found, StructType) and found.fields:
        return StructType([StructField(f.name, _json_type(f.dataType)) for f in found.fields])
    if isinstance(found, ArrayType):
        return ArrayType(_json_type(found.elementType))
    if isinstance(found, (FractionalType, DecimalType)):
        return DoubleType()
    return found if isinstance(found, (LongType, BooleanType)) else StringType()
