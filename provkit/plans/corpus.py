"""Jobs over the text corpus: word counts with text exports, heavy hitters, distinct
estimates and the manifest of files behind a scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provkit.config import output_root, run_suffix, scratch_path
from provkit.functions.text import format_pair
from provkit.operators.words import (
    distinct_token_estimate,
    frequent_tokens,
    frequent_tokens_sketch,
    token_total,
    word_counts,
)
from provkit.plans.catalog import table_path
from provkit.sinks.writers import write_parquet, write_text
from provkit.sources.lines import lines_matching_glob, read_lines, require_some_rows

# The corpus files read by the word-count job and listed by the manifest.
CORPUS_GLOB = "corpus/*/*/words-*.txt"
# A token is frequent when it makes up at least this share of all tokens.
FREQUENT_SHARE = 0.001


def export_word_counts(counts: DataFrame, counts_path: str, total_path: str, stage_path: str) -> DataFrame:
    """Write ``(word,count)`` lines to ``counts_path`` and the total token count as one
    line to ``total_path``.

    The counts are first stored as Parquet at ``stage_path`` (cutting the provenance, so
    neither text export recomputes the tokenization), and both exports read from there.
    Returns the stored ``(word, count)`` rows.
    """
    stored = write_parquet(counts, stage_path)
    write_text(stored.select(format_pair("word", "count").alias("value")), counts_path)
    total = stored.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("string").alias("value"))
    write_text(total.coalesce(1), total_path)
    return stored


def manifest(lines: DataFrame) -> DataFrame:
    """Files that supply at least one line, with their line counts (``file_name, rows``)."""
    return lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))


def corpus_lines(spark: SparkSession, source_dir: str, columns=("file_name", "value")) -> DataFrame:
    """Lines of the corpus files matching :data:`CORPUS_GLOB`; no match is an error."""
    lines = read_lines(spark, table_path(source_dir, "word_lines"), columns)
    return require_some_rows(lines_matching_glob(lines, CORPUS_GLOB), CORPUS_GLOB)


def word_count_export_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of the corpus glob, exported as ``(word,count)`` lines and a total."""
    counts = word_counts(corpus_lines(spark, source_dir))
    suffix = run_suffix()
    root = output_root(spark)
    return export_word_counts(
        counts,
        counts_path=f"{root}/word_counts_{suffix}",
        total_path=f"{root}/word_total_{suffix}",
        stage_path=scratch_path(spark, "word-counts"),
    )


def approx_word_frequencies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens making up at least a thousandth of all tokens, with estimated counts."""
    lines = read_lines(spark, table_path(source_dir, "word_lines"), ["value"])
    return frequent_tokens_sketch(lines, FREQUENT_SHARE)


def exact_word_frequencies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens making up at least a thousandth of all tokens, with exact counts."""
    lines = read_lines(spark, table_path(source_dir, "word_lines"), ["value"])
    return frequent_tokens(word_counts(lines), FREQUENT_SHARE)


def approx_distinct_words_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact token total and an estimate of the number of distinct tokens."""
    lines = read_lines(spark, table_path(source_dir, "word_lines"), ["value"])
    return distinct_token_estimate(lines)


def token_total_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: the number of tokens in the corpus glob."""
    return token_total(corpus_lines(spark, source_dir, ("file_name", "value")))


def input_manifest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files behind a scan of the corpus glob, with the lines each supplies."""
    lines = read_lines(spark, table_path(source_dir, "word_lines"), ["file_name"])
    return manifest(lines_matching_glob(lines, CORPUS_GLOB))


# Reference SQL (DuckDB dialect) stating what the jobs above return.
_TOKENS_SQL = r"""
SELECT unnest(CASE WHEN value = '' THEN ['']
                   WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
                   ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END) AS word
FROM word_lines
"""

CORPUS_WORD_COUNTS_SQL = r"""
WITH t AS (
  SELECT unnest(CASE WHEN value = '' THEN ['']
                     WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END) AS word
  FROM word_lines
  WHERE regexp_full_match(file_name, 'corpus/[^/]*/[^/]*/words-[^/]*\.txt')
)
SELECT word, count(*)::BIGINT AS count FROM t GROUP BY word
"""

ALL_WORD_COUNTS_SQL = f"""
WITH t AS ({_TOKENS_SQL})
SELECT word, count(*)::BIGINT AS count FROM t GROUP BY word
"""

FREQUENT_WORDS_SQL = f"""
WITH c AS ({ALL_WORD_COUNTS_SQL})
SELECT word, count AS count_est FROM c WHERE count >= 0.001 * (SELECT sum(count) FROM c)
"""

CORPUS_FILE_MANIFEST_SQL = r"""
SELECT file_name, count(*)::BIGINT AS rows FROM word_lines
WHERE regexp_full_match(file_name, 'corpus/[^/]*/[^/]*/words-[^/]*\.txt')
GROUP BY file_name
"""

CORPUS_TOKEN_TOTAL_SQL = r"""
WITH t AS (
  SELECT unnest(CASE WHEN value = '' THEN ['']
                     WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END) AS word
  FROM word_lines
  WHERE regexp_full_match(file_name, 'corpus/[^/]*/[^/]*/words-[^/]*\.txt')
)
SELECT count(*)::BIGINT AS tokens FROM t
"""
