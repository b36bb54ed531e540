"""JSON encoding and strict JSON decoding of records, as column expressions.

Encoding fills a record's defaults for missing values; decoding yields a NULL record
whenever a line fails to decode, instead of the partial structs ``from_json`` returns.
Decoding checks types through Spark's VARIANT type, so a number where a string is
expected is a failure rather than a silent conversion.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from provkit.functions.text import ColumnOrName, _col

# Variant type names (as printed by schema_of_variant) accepted for each target type.
_INTEGRAL_VARIANTS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_ACCEPTED_VARIANTS = {
    "string": ("STRING",),
    "int": _INTEGRAL_VARIANTS,
    "bigint": _INTEGRAL_VARIANTS,
    "boolean": ("BOOLEAN",),
    "double": (*_INTEGRAL_VARIANTS, "FLOAT", "DOUBLE", "DECIMAL"),
}


def json_encode(fields: Sequence[tuple[str, ColumnOrName, object]]) -> Column:
    """A compact JSON object with the given keys, in order.

    ``fields`` holds ``(key, value, default)``; a NULL value is replaced by its default
    (pass ``None`` to keep NULL, which omits the key). Strings get standard JSON escaping
    of quotes, backslashes and control characters; other characters are written as is.
    """
    parts = []
    for key, value, default in fields:
        col = _col(value)
        if default is not None:
            col = F.coalesce(col, F.lit(default))
        parts.append(col.alias(key))
    return F.to_json(F.struct(*parts))


def _json_path(key: str) -> str:
    return "$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"


def _variant_fits(value: Column, spark_type: str) -> Column:
    """True when a variant field is absent, JSON null, or of the expected JSON type."""
    kind = F.schema_of_variant(value)
    accepted = _ACCEPTED_VARIANTS[spark_type]
    base = F.regexp_extract(kind, r"^([A-Z]+)", 1)
    fits = base.isin(*accepted)
    if spark_type in ("int", "bigint"):
        fits = fits & F.try_variant_get(value, "$", spark_type).isNotNull()
    return value.isNull() | (kind == "VOID") | fits


#: Standard JSON only: double quotes, and no NaN or infinity.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "_end_of_line"


def is_json_object(text: ColumnOrName) -> Column:
    """True when ``text`` is exactly one JSON object, false otherwise and for NULL.

    Spark's JSON functions stop after the first value and ignore what follows. Here the text is
    parsed as the first element of an array that a marker ends: text after the object, or a
    stray bracket, leaves the array broken or the marker out of place. A repeated key is valid.
    """
    col = _col(text)
    listed = F.concat(F.lit("["), col, F.lit(f',{{"{_END}":true}}]'))
    parsed = F.from_json(listed, f"array<struct<{_END}:boolean>>", JSON_OPTIONS)
    starts = F.ltrim(col, F.lit(" \t\r\n")).startswith("{")
    # Up to two elements after the first are compared at once, so that the text is parsed once.
    marker = F.array(F.struct(F.lit(True).alias(_END)))
    return F.coalesce(starts & (F.slice(parsed, 2, 2) == marker), F.lit(False))


def _parsed_with_marker(text: Column, schema: StructType) -> Column:
    # A last key, holding the hash of the text, is put before the closing brace. It is found in the
    # parsed object only if nothing followed that object, and no text can hold its own hash.
    trimmed, marker = F.rtrim(text), F.xxhash64(text).cast("string")
    # Cut as bytes: finding the last character of a string walks through all of it.
    body = F.substring(trimmed.cast("binary"), F.lit(1), F.octet_length(trimmed) - 1)
    marked = F.concat(body, F.concat(F.lit(f',"{_END}":'), marker, F.lit("}")).cast("binary")).cast("string")
    framed = F.ltrim(text).startswith("{") & trimmed.endswith("}")
    parsed = F.array(F.when(framed, F.from_json(marked, schema, JSON_OPTIONS)))
    return F.get(F.filter(parsed, lambda r: (r[_END] == marker) & r["_corrupt_record"].isNull()), F.lit(0))


def json_object(text: Column, schema: StructType, repair: Callable[[Column], Column] | None = None) -> Column:
    """``text`` parsed by ``schema`` if it is exactly one JSON object, else NULL.

    ``schema`` must have ``_corrupt_record``, which is filled if a field does not fit. Nearly
    every text is parsed just once. Only texts for which that fails go through ``repair`` and
    are parsed again, and checked by :func:`is_json_object` if they fail once more. The result
    has one field more than ``schema``.
    """
    fields = StructType([*schema.fields, StructField(_END, StringType())])

    def checked(t: Column) -> Column:
        return F.coalesce(_parsed_with_marker(t, fields), F.when(is_json_object(t), F.from_json(t, fields, JSON_OPTIONS)))

    if repair is None:
        return checked(text)
    # As an element of an array, the repaired text is computed once for all its uses.
    return F.coalesce(_parsed_with_marker(text, fields), F.get(F.transform(F.array(repair(text)), checked), F.lit(0)))


def is_single_json_value(text: ColumnOrName) -> Column:
    """True when ``text`` holds exactly one JSON value and nothing after it.

    Spark's JSON functions stop after the first value and ignore what follows. One value
    alone stays valid both as an element of an array and as a member of an object; text
    after it, or stray brackets, break at least one of the two.
    """
    col = _col(text)
    listed = F.try_parse_json(F.concat(F.lit("["), col, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), col, F.lit("}")))
    return listed.isNotNull() & member.isNotNull()


def json_decode_strict(text: ColumnOrName, schema: Mapping[str, str]) -> tuple[Column, dict]:
    """Decode one JSON object per value into typed fields, all-or-nothing.

    ``schema`` maps key to Spark type (``string``, ``int``, ``bigint``, ``boolean`` or
    ``double``). Keys are case-sensitive and unknown keys are ignored. A missing key or
    JSON null gives a NULL field. The value decodes only if it is a JSON object whose
    present keys all have the right JSON type and fit the target type, with nothing
    after the object; otherwise every field is NULL. Returns ``(ok, {key: Column})``.
    """
    parsed = F.try_parse_json(_col(text))
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    ok = is_object & is_single_json_value(text)
    values = {}
    for key, spark_type in schema.items():
        field = F.variant_get(parsed, _json_path(key), "variant")
        ok = ok & F.coalesce(_variant_fits(field, spark_type), F.lit(False))
        values[key] = F.try_variant_get(parsed, _json_path(key), spark_type)
    decoded = {key: F.when(ok, value) for key, value in values.items()}
    return ok, decoded
