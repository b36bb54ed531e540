"""Sources: file readers and parsers for tables of landed text lines."""

from provkit.sources.files import json_scan, parquet_scan, text_scan
from provkit.sources.lines import (
    NoMatchingFilesError,
    delimited_rows,
    delimited_typed,
    fail_unless,
    json_lines,
    lines_matching_glob,
    parse_hive_text,
    read_lines,
    require_some_rows,
)

__all__ = [
    "NoMatchingFilesError",
    "delimited_rows",
    "delimited_typed",
    "fail_unless",
    "json_lines",
    "lines_matching_glob",
    "parquet_scan",
    "parse_hive_text",
    "read_lines",
    "require_some_rows",
    "text_scan",
]
