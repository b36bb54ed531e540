"""Operators: relational building blocks, token statistics, line validation and
provenance-log analysis. Each takes and returns DataFrames."""
