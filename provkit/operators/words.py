"""Token operators over text lines: tokenizing, word counts, totals, heavy hitters and
distinct-count estimates.

Tokens follow Java's ``line.split(" ")``: single spaces separate tokens, an empty line
is one empty token, trailing spaces add nothing, two inner spaces make an empty token,
and tabs, punctuation, accents and case belong to the token. Counting is byte-exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provkit.functions.text import java_split

SEPARATOR = " "
#: Per-task sketches are merged by this many tasks before one merges the rest.
MERGE_TASKS = 64


def token_arrays(lines: DataFrame, column: str = "value") -> DataFrame:
    """One array of tokens per line (column ``tokens``)."""
    return lines.select(java_split(F.col(column), SEPARATOR).alias("tokens"))


def tokenize(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row per token (column ``word``)."""
    return lines.select(F.explode(java_split(F.col(column), SEPARATOR)).alias("word"))


def word_counts(lines: DataFrame, column: str = "value") -> DataFrame:
    """``(word, count)`` for every distinct token, the empty token included.

    Spark aggregates partially inside each task before the shuffle (the map-side
    combine of a classic word count), so each task ships one row per distinct word.
    """
    return tokenize(lines, column).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def token_total(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row, ``tokens``: the number of tokens over all lines, without exploding them."""
    sizes = F.coalesce(F.size(java_split(F.col(column), SEPARATOR)), F.lit(0))
    return lines.agg(F.coalesce(F.sum(sizes), F.lit(0)).cast("bigint").alias("tokens"))


def frequent_tokens(counts: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Tokens whose count is at least ``min_share`` of all tokens, as ``(word, count_est)``.

    ``counts`` is a ``(word, count)`` frame such as :func:`word_counts`. The total is a
    scalar subquery over the same counts, so Spark reuses their shuffle instead of
    scanning the text again. Counts are exact, which meets any error allowance.
    """
    total = counts.agg(F.sum("count").alias("t")).scalar()
    return counts.filter(F.col("count") >= F.lit(min_share) * total).select(
        "word", F.col("count").cast("bigint").alias("count_est")
    )


def frequent_tokens_sketch(
    lines: DataFrame,
    min_share: float = 0.001,
    column: str = "value",
    max_items: int = 131072,
    fan_in: int = MERGE_TASKS,
) -> DataFrame:
    """Tokens making up at least ``min_share`` of all tokens, with estimated counts
    (``word, count_est``), from a mergeable frequent-items sketch.

    Each task folds its tokens into one sketch of at most ``max_items`` tracked items,
    so a task ships one bounded sketch instead of every distinct word. Sketches are
    merged in two levels (``fan_in`` combiners, then one) so no task merges them all.
    An estimate is never below the true count and exceeds it by at most
    ``3.5 / max_items`` of all tokens (2.7e-5 at the default); every token at or above
    the share is returned, and none below ``min_share - 2 * 3.5 / max_items``. The token
    total is exact and comes from the same pass.
    """
    tokens = tokenize(lines, column)
    level1 = tokens.groupBy(F.pmod(F.spark_partition_id(), F.lit(fan_in)).alias("_b")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k_accumulate(word, {max_items})").alias("_s"),
    )
    merged = level1.agg(
        F.sum("_n").alias("_t"),
        F.expr(f"approx_top_k_combine(_s, {max_items})").alias("_s"),
    )
    items = merged.select("_t", F.explode(F.expr(f"approx_top_k_estimate(_s, {max_items})")).alias("_e"))
    return items.where(F.col("_e.count") >= F.lit(min_share) * F.col("_t")).select(
        F.col("_e.item").alias("word"), F.col("_e.count").cast("bigint").alias("count_est")
    )


def distinct_token_estimate(
    lines: DataFrame, column: str = "value", lg_k: int = 16, fan_in: int = MERGE_TASKS
) -> DataFrame:
    """One row: ``tokens`` (exact total) and ``distinct_est`` (HyperLogLog estimate).

    No shuffle of words: each task folds its tokens into one DataSketches HLL sketch of
    2^``lg_k`` four-bit registers (32 KB at the default), and only sketches move. They
    are unioned in two levels (``fan_in`` union tasks, then one), so no single task receives a sketch from every task.
    The relative standard error is about 1.04 / 2^(lg_k/2), 0.4% at the default.
    """
    tokens = tokenize(lines, column)
    level1 = tokens.groupBy(F.pmod(F.spark_partition_id(), F.lit(fan_in)).alias("_b")).agg(
        F.count(F.lit(1)).alias("_n"),
        # The sketch skips empty strings, so every token gets a first character.
        F.hll_sketch_agg(F.concat(F.lit("="), "word"), lg_k).alias("_s"),
    )
    return level1.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("_s")), F.lit(0))
        .cast("double")
        .alias("distinct_est"),
    )
