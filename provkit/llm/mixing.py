"""Mix sources to target weights by balanced sampling with the cube method.

Each source gets a target number of words, and each of its documents the same expected
number of copies, target over size. Whole copies are taken outright. The fractions that
remain are inclusion probabilities, which the cube method moves to 0 or 1 step by step:
every step goes along a direction that changes neither the expected number of documents nor
that of words, until fewer undecided documents are left than there are totals to keep.
Those of all blocks meet in further steps, and the last two of a source are rounded to land
closest to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from provkit.llm.rows import ROW_KEY, numbered, whole_rows, with_row_key
from provkit.llm.storage import stored
from provkit.llm.textblocks import blocks, words_of

WEIGHTS = (5, 2, 1)
#: Words that the mix takes, as a share of all words.
TOTAL = 1.5
#: No source, and so no document, is taken more often than this.
MOST_REPEATS = 2
#: Documents of a source that one task decides together.
BLOCK_ROWS = 5_000

_MOVED = "doc_id long, row_key long, row_check int, source string, size long, whole long, share double, blocks long"


def _sizes(batches):
    for block in blocks(batches):
        n = np.diff(words_of(block["text"]).first)
        names = [name for name in block.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays([*(block[name] for name in names), pa.array(n, pa.int64())], [*names, "size"])


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, total: float = TOTAL) -> DataFrame:
    """Targets for ``sizes(source, source_size)``, one row per source.

    Sources in code point order, null last, take the weights in turn and share ``total``
    times all sizes by weight. A source stops at ``MOST_REPEATS`` times its size; what it
    leaves goes to the others by weight, until none is above its limit.
    """
    ranked = numbered(sizes, [F.col("source").isNull(), "source"], "rank")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    ranked = stored(ranked.select("source", "source_size", weight.alias("weight")), "sources")
    limit = MOST_REPEATS * F.col("source_size")
    whole = total * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    level, before = 0.0, -1
    while True:
        full = limit < level * F.col("weight")
        n, taken, open_weight = ranked.agg(
            F.count_if(full), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if n == before or not open_weight:
            break
        level, before = (whole - (taken or 0)) / open_weight, n if level else -1
    return ranked.select("source", "source_size", F.least(limit, level * F.col("weight")).alias("target"))


def fly(sizes: np.ndarray, shares: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1, keeping their sum and that of the sizes.

    At most two stay undecided.
    """
    shares = shares.copy()
    waiting = iter(np.flatnonzero((shares > 0) & (shares < 1)).tolist())
    active: list[int] = []
    for draw in draws:
        while len(active) < 3 and (unit := next(waiting, None)) is not None:
            active.append(unit)
        if len(active) < 3:
            break
        a, b, c = active
        way = (float(sizes[c] - sizes[b]), float(sizes[a] - sizes[c]), float(sizes[b] - sizes[a]))
        way = way if any(way) else (1.0, -1.0, 0.0)
        up = min((1 - shares[i]) / w if w > 0 else -shares[i] / w for i, w in zip(active, way) if w)
        down = min(shares[i] / w if w > 0 else (shares[i] - 1) / w for i, w in zip(active, way) if w)
        step = up if draw * (up + down) < down else -down
        for i, w in zip(active, way):
            at = shares[i] + step * w
            shares[i] = 0.0 if at < 1e-9 else 1.0 if at > 1 - 1e-9 else at
        active = [i for i in active if 0 < shares[i] < 1]
    return shares


def land(sizes: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Decide the last undecided units so that the sum of sizes changes least."""
    left = np.flatnonzero((shares > 0) & (shares < 1))
    choices = np.array(np.meshgrid(*[[0.0, 1.0]] * len(left))).reshape(len(left), -1).T
    off = np.abs(((choices - shares[left]) * sizes[left]).sum(1))
    shares = shares.copy()
    shares[left] = choices[off.argmin()]
    return shares


def _decide(block: pa.Table) -> pa.Table:
    # Long documents first, so that the ones left over at the end are short.
    order = [("size", "descending"), ("row_key", "ascending"), ("row_check", "ascending"), ("share", "ascending")]
    block = block.select(_MOVED.replace(",", "").split()[::2]).sort_by(order)
    sizes, shares = block["size"].to_numpy(), block["share"].to_numpy()
    shares = fly(sizes, shares, np.random.default_rng(len(sizes)).random(len(sizes)))
    if block["blocks"][0].as_py() == 1:
        shares = land(sizes, shares)
    return block.set_column(block.schema.get_field_index("share"), "share", pa.array(shares))


def mixed_copies(docs: DataFrame, weights: Sequence[int] = WEIGHTS, total: float = TOTAL) -> DataFrame:
    """How often the mix takes each row of ``docs(doc_id, text, source, ...)``.

    Returns ``doc_id, size, source_size, target, copies`` and the row's key; sizes are in
    words. Rows without source form one, and null or blank texts have size 0 and are not
    taken. Repeated rows are decided one by one. The result depends on the rows alone, not on
    their order or partitioning. Other columns are ignored.
    """
    keyed = with_row_key(docs.select("doc_id", "text", "source")).select("doc_id", "source", *ROW_KEY, "text")
    sized = stored(keyed.mapInArrow(_sizes, "doc_id long, source string, row_key long, row_check int, size long"), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(totals, weights, total), "targets")
    copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    known = targets.select("source", copies.alias("expected"))
    rows = sized.join(known.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    whole = F.floor("expected")
    rows = rows.select("doc_id", *ROW_KEY, "source", "size", whole.alias("whole"), (F.col("expected") - whole).alias("share"))
    decided = rows.filter("size = 0 or share = 0")
    undecided = rows.filter("size > 0 and share > 0")
    while True:
        moved = stored(_in_blocks(undecided).applyInArrow(_decide, _MOVED), "moved").drop("blocks")
        decided = decided.unionByName(moved.filter("share = 0 or share = 1"))
        undecided = moved.filter("share > 0 and share < 1")
        if undecided.isEmpty():
            break
    taken = F.when(F.col("size") > 0, F.col("whole") + F.col("share").cast("long")).otherwise(0)
    return decided.join(
        targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))
    ).select("doc_id", *ROW_KEY, "size", "source_size", "target", taken.cast("long").alias("copies"))


def _in_blocks(rows: DataFrame):
    """Group each source's rows by hash into blocks of about ``BLOCK_ROWS``."""
    counts = rows.groupBy(F.col("source").alias("s")).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    placed = rows.join(counts, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    block: Column = F.pmod(F.xxhash64(*ROW_KEY), F.col("blocks"))
    return placed.withColumn("block", block).groupBy("source", "block")


def mixed(docs: DataFrame, weights: Sequence[int] = WEIGHTS, total: float = TOTAL) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken.

    All columns keep their values, whatever their names.
    """
    copies = mixed_copies(docs, weights, total).groupBy(*ROW_KEY).agg(F.sum("copies").alias("copies"))
    once = whole_rows(docs).dropDuplicates(ROW_KEY)
    taken = once.join(copies.filter("copies > 0"), ROW_KEY)
    repeats = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")
    return taken.select("row", repeats).select("row.*")


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The words that a mix of all ``documents`` takes from each."""
    found = mixed_copies(spark.read.parquet(f"{source_dir}/documents.parquet"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return found.select("doc_id", "size", "source_size", "target", taken)
