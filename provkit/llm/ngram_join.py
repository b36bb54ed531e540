"""Documents that share nearly all their word n-grams, by a blocked sparse matrix product.

Documents are the rows of an incidence matrix and n-grams its columns; the product of the
matrix with itself holds the overlap of every two documents. Almost all of it is never
computed, and no link is lost:

* Equal rows are one row.
* A first block of columns tells how many n-grams a row has to itself. Two documents of a given
  similarity miss few of each other's n-grams, so most rows end here.
* Columns are then taken from the rarest on. The first n-gram that two similar rows share stands early
  in both, or too few would be left to reach the overlap that their sizes ask for. Only these early
  blocks are multiplied. A pair's overlap is accumulated over them, and pairs that cannot reach
  their bound any more are dropped; the others are counted in full.

Only connections matter, so a column is first multiplied with a single one of its rows, the one
that shares most. What this connects is not compared again: the full product follows between
rows that are still apart, and the largest component of a column never meets itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provkit.llm.components import connected_components
from provkit.llm.rows import ROW_KEY, with_row_key
from provkit.llm.storage import stored
from provkit.llm.textblocks import blocks, mixed, shingle_sets, words_of
from provkit.operators.relational import skew_safe_join

NGRAM_WORDS = 3
#: Two documents are linked if they share this percentage of all their n-grams.
SIMILAR_PERCENT = 90
#: The first block holds one column in so many.
FIRST_BLOCK = 6

_SIGNED = "doc_id long, row_key long, row_check int, n_shingles long, node long"
_ROWS = "node long, grams array<long>"


def _key(row: np.ndarray) -> int | None:
    """A key that equal rows share, or None for an empty one."""
    return int(mixed(row).sum().astype(np.int64)) if len(row) else None


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The length and key of each document's row of the matrix."""
    for block in blocks(batches):
        rows = list(shingle_sets(words_of(block["text"], lower=True), NGRAM_WORDS))
        columns = {name: block[name] for name in ("doc_id", *ROW_KEY)}
        columns["n_shingles"] = pa.array([len(row) for row in rows], pa.int64())
        yield pa.record_batch(columns | {"node": pa.array(map(_key, rows), pa.int64())})


def _rows(one_in: int) -> Callable:
    """Key and n-grams of each document's row, of one column in so many."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            rows = list(shingle_sets(words_of(block["text"], lower=True), NGRAM_WORDS))
            grams = [row[row % np.uint64(one_in) == 0].view(np.int64) for row in rows]
            keys = pa.array(map(_key, rows), pa.int64())
            yield pa.record_batch({"node": keys, "grams": pa.array(grams, pa.list_(pa.int64()))})

    return run


def ngram_groups(docs: DataFrame) -> DataFrame:
    """Group the documents of ``docs(doc_id, text, ...)`` that links of 90% similarity connect.

    Returns per row ``doc_id, n_shingles, component_id``: the number of its distinct three-word
    n-grams (A-Z lower-cased), and the smallest doc_id it can reach. A text of fewer words is one
    n-gram; a null or blank one has none, links with nothing and is its own group. Rows without
    doc_id take part, but never name a group that has another row. Repeated rows get equal
    results, and an empty table gives none. Other columns are ignored.
    """
    keyed = with_row_key(docs.select("doc_id", "text"))
    signed = stored(keyed.mapInArrow(_signed, _SIGNED), "signed")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *ROW_KEY)).alias("first")
    classes = signed.filter("node is not null").groupBy("node").agg(first, F.first("n_shingles").alias("n"))
    classes = stored(classes.select("node", "n", "first.*"), "classes")
    groups = _connected(_linkable(keyed, classes))
    named = classes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    names = named.join(names, "component").select("node", "component_id")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return signed.join(names, "node", "left").select("doc_id", "n_shingles", component.alias("component_id"))


def _linkable(keyed: DataFrame, classes: DataFrame) -> DataFrame:
    """``node, n, grams`` of the distinct rows that may have a similar one, by the first block."""
    held = keyed.select("text").mapInArrow(_rows(FIRST_BLOCK), _ROWS).select("node", F.explode("grams").alias("gram"))
    alone = held.groupBy("gram").agg(F.min("node").alias("node"), F.max("node").alias("last")).filter("node = last")
    unshared = alone.groupBy("node").agg(F.count("*").alias("unshared"))
    possible = classes.join(unshared, "node", "left")
    possible = possible.filter(f"100 * (n - coalesce(unshared, 0)) >= {SIMILAR_PERCENT} * n")
    texts = keyed.join(possible.select(*ROW_KEY), ROW_KEY).select("text")
    rows = texts.mapInArrow(_rows(1), _ROWS).dropDuplicates(["node"])
    return stored(rows.withColumn("n", F.size("grams").cast("long")), "rows")


def _connected(rows: DataFrame) -> DataFrame:
    """``node, component`` of all rows that have a link."""
    p = SIMILAR_PERCENT
    held = rows.select("node", "n", F.explode("grams").alias("gram"))
    holders = held.groupBy("gram").agg(F.count("*").alias("holders")).filter("holders > 1")
    rarest_first = F.sort_array(F.collect_list(F.struct("holders", "gram"))).alias("shared")
    shared = held.join(holders, "gram").groupBy("node", "n").agg(rarest_first)
    # ``left`` counts the row's shared columns from this one on. A partner asks for at least p %
    # of the row's size, and for more if it is no smaller than the row itself.
    columns = (
        shared.select("node", "n", F.size("shared").alias("total"), F.posexplode("shared").alias("place", "column"))
        .select("node", "n", "total", "column.gram", F.expr("total - place").alias("left"))
        .filter(f"100 * left >= {p} * n")
        .withColumn("early", F.expr(f"{100 + p} * left >= {2 * p} * n"))
    )
    columns = stored(columns, "columns")
    centre = F.max(F.struct((F.col("total") / F.col("n")).alias("share"), "n", "node")).alias("centre")
    pairs = columns.join(columns.groupBy("gram").agg(centre), "gram").filter("node <> centre.node")
    pairs = pairs.filter(f"100 * least(n, centre.n) >= {p} * greatest(n, centre.n)")
    a, b = F.greatest("node", "centre.node").alias("a"), F.least("node", "centre.node").alias("b")
    pairs = pairs.select(a, b).distinct()
    links = stored(_similar(pairs, rows), "links")
    groups = stored(connected_components(links), "components")
    more = stored(_similar(_product(columns, groups), rows), "links")
    if more.isEmpty():
        return groups
    known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return connected_components(more.unionByName(known))


def _product(columns: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of different components whose overlap over the early columns leaves them possible."""
    p = SIMILAR_PERCENT
    named = columns.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = named.groupBy("gram", "component").agg(F.count("*").alias("size"), F.max("early").alias("early"))
    largest = sizes.groupBy("gram").agg(
        F.max_by("component", F.struct("size", "component")).alias("largest"),
        F.count("*").alias("components"),
        F.max("early").alias("early"),
    )
    largest = largest.filter("components > 1 and early").select("gram", "largest")
    placed = stored(named.join(largest, "gram").withColumn("inside", F.expr("component = largest")), "columns")

    def side(name: str, rows: DataFrame, part: F.Column) -> DataFrame:
        own = [F.col(c).alias(f"{name}_{c}") for c in ("node", "n", "component", "left")]
        return rows.select(F.xxhash64("gram", part).alias("key"), *own)

    # Rows inside a column's largest component meet those outside, which meet all.
    meets = placed.withColumn("meets", F.explode(F.expr("if(inside, array(false), array(false, true))")))
    met = skew_safe_join(side("a", placed.filter("early"), F.col("inside")), side("b", meets, F.col("meets")), "key")
    met = met.filter("a_component <> b_component and (a_n < b_n or a_n = b_n and a_node < b_node)")
    met = met.filter(f"{100 + p} * least(a_left, b_left) >= {p} * (a_n + b_n)")
    # All columns that the pair shares up to the last one met are counted; few follow it.
    overlap = met.groupBy("a_node", "a_n", "b_node", "b_n").agg(
        F.count("*").alias("counted"), F.min(F.least("a_left", "b_left")).alias("left")
    )
    possible = overlap.filter(f"{100 + p} * (counted - 1 + left) >= {p} * (a_n + b_n)")
    return possible.select(F.greatest("a_node", "b_node").alias("a"), F.least("a_node", "b_node").alias("b"))


def _similar(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full overlap reaches the bound."""
    a = rows.select(F.col("node").alias("a"), F.col("grams").alias("a_grams"))
    b = rows.select(F.col("node").alias("b"), F.col("grams").alias("b_grams"))
    overlap = F.size(F.array_intersect("a_grams", "b_grams"))
    sizes = F.size("a_grams") + F.size("b_grams")
    similar = (100 + SIMILAR_PERCENT) * overlap >= SIMILAR_PERCENT * sizes
    return pairs.join(a, "a").join(b, "b").filter(similar).select("a", "b")


def documents_by_ngrams(spark: SparkSession, source_dir: str) -> DataFrame:
    """The groups of all ``documents``, a row per document."""
    return ngram_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
