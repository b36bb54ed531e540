"""Column expressions: Java-compatible text handling and JSON records."""

from provkit.functions.records import json_decode_strict, json_encode
from provkit.functions.text import (
    concat_fields,
    field_at,
    format_pair,
    glob_prefix,
    glob_to_regex,
    hive_int,
    hive_string,
    is_hive_int_or_null,
    is_strict_int,
    java_split,
    plain_split,
    strict_int,
    utf16_length,
)

__all__ = [
    "concat_fields",
    "field_at",
    "format_pair",
    "glob_prefix",
    "glob_to_regex",
    "hive_int",
    "hive_string",
    "is_hive_int_or_null",
    "is_strict_int",
    "java_split",
    "json_decode_strict",
    "json_encode",
    "plain_split",
    "strict_int",
    "utf16_length",
]
