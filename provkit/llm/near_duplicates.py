"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its distinct five-word shingles (A-Z lower-cased, whole text). One
hash per shingle fills all bins of a signature: a bin keeps the smallest hash that falls
into it, and an empty bin borrows from the first filled bin in its own fixed random order.
Four bins make a band, and documents that agree on a band share a bucket. Each bucket
proposes a star - every member against one centre - so its proposals grow with its
members, not with their square. Proposals count only once the full shingle sets confirm
them. Stars with other centres follow, between members that are not yet connected, until a
round connects nothing more.

Stars find most links cheaply, but not surely all. An exact search therefore follows for links
between documents that are still apart: with each document's shingles in one common order,
the rarest first, two similar documents share one early in both. Shingles that only one
component has cannot link it to another and are not looked up at all.

Equal shingle sets are merged before all this, so thousands of copies cost one signature.
Documents with too few shingles that any other document has are left alone from the start.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provkit.llm.components import connected_components
from provkit.llm.rows import ROW_KEY, whole_rows, with_row_key
from provkit.llm.storage import stored
from provkit.llm.textblocks import blocks, mixed, shingle_sets, words_of
from provkit.operators.relational import skew_safe_join

SHINGLE_WORDS = 5
#: Two documents are linked if they share this percentage of all their shingles.
SIMILAR_PERCENT = 75
BANDS = 32
BAND_BINS = 4
#: Centres a bucket tries at once after its first star.
CENTRES = 8
#: Shingles are counted in slices of about this many, each of which fits a task.
SLICE_SHINGLES = 2_000_000
#: Small inputs are cut into this many slices, to keep several tasks busy.
LEAST_SLICES = 16

SIGNATURES = "doc_id long, row_key long, row_check int, n_shingles long, set_key long, bands array<long>"

_BINS = BANDS * BAND_BINS
_BIN_STARTS = np.arange(_BINS, dtype=np.uint64) << np.uint64(64 - _BINS.bit_length() + 1)
_BORROW_ORDER = np.array([np.random.default_rng(i).permutation(_BINS) for i in range(_BINS)])
_BAND_NUMBERS = np.arange(BANDS, dtype=np.uint64)


def bands_of(shingles: np.ndarray) -> np.ndarray:
    """One key per band for a sorted, non-empty array of distinct shingle hashes."""
    at = np.searchsorted(shingles, _BIN_STARTS)
    filled = np.diff(at, append=len(shingles)) > 0
    lender = np.where(filled, np.arange(_BINS), _BORROW_ORDER[np.arange(_BINS), filled[_BORROW_ORDER].argmax(1)])
    lowest = shingles[at[lender]].reshape(BANDS, BAND_BINS)
    keys = _BAND_NUMBERS
    for i in range(BAND_BINS):
        keys = mixed(keys + lowest[:, i])
    return keys


def _set_key(shingles: np.ndarray) -> int:
    return int(mixed(shingles).sum().astype(np.int64))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        counts, keys, bands = [], [], []
        for found in shingle_sets(words_of(block["text"], lower=True), SHINGLE_WORDS):
            counts.append(len(found))
            keys.append(_set_key(found) if len(found) else None)
            bands.append(bands_of(found).view(np.int64) if len(found) else None)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                **{name: block[name] for name in ROW_KEY},
                "n_shingles": pa.array(counts, pa.int64()),
                "set_key": pa.array(keys, pa.int64()),
                "bands": pa.array(bands, pa.list_(pa.int64())),
            }
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        sets = [s.view(np.int64) for s in shingle_sets(words_of(block["text"], lower=True), SHINGLE_WORDS)]
        yield pa.record_batch({"node": block["node"], "shingles": pa.array(sets, pa.list_(pa.int64()))})


def _sliced(slices: int) -> Callable:
    """Deal the shingles of each block of documents to slices, by their upper bits.

    The lower 32 bits are kept: shingles that they confuse only count as more common.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            sets = shingle_sets(words_of(block["text"], lower=True), SHINGLE_WORDS)
            found = {_set_key(s): s for s in sets if len(s)}
            if not found:
                continue
            nodes = np.repeat(np.fromiter(found, np.int64), [len(s) for s in found.values()])
            shingles = np.concatenate(list(found.values()))
            part = ((shingles >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            part, nodes, shingles = part[order], nodes[order], shingles[order].astype(np.uint32)
            # A run is what one document has in one slice.
            runs = np.flatnonzero(np.concatenate(([True], (nodes[1:] != nodes[:-1]) | (part[1:] != part[:-1]))))
            sizes = np.diff(runs, append=len(nodes)).astype(np.uint32)
            firsts = np.flatnonzero(np.diff(part[runs], prepend=-1))
            lasts = np.append(firsts[1:], len(runs))
            ends = np.append(runs, len(nodes))
            spans = list(zip(firsts, lasts))
            columns = {
                "nodes": [nodes[runs[i:j]].tobytes() for i, j in spans],
                "sizes": [sizes[i:j].tobytes() for i, j in spans],
                "shingles": [shingles[ends[i] : ends[j]].tobytes() for i, j in spans],
            }
            columns = {name: pa.array(values, pa.binary()) for name, values in columns.items()}
            yield pa.record_batch({"slice": pa.array(part[runs[firsts]], pa.int32()), **columns})

    return run


def _common(part: pa.Table) -> pa.Table:
    """How many shingles of a slice each node has in common with any other node."""
    joined = lambda name, kind: np.frombuffer(b"".join(part[name].to_pylist()), kind)
    nodes, sizes, shingles = joined("nodes", np.int64), joined("sizes", np.uint32), joined("shingles", np.uint32)
    distinct, first, owner = np.unique(nodes, return_index=True, return_inverse=True)
    # Copies of a document have the same node and count once.
    once = np.zeros(len(nodes), bool)
    once[first] = True
    kept = np.repeat(once, sizes)
    owner, shingles = np.repeat(owner, sizes)[kept], shingles[kept]
    _, which, holders = np.unique(shingles, return_inverse=True, return_counts=True)
    common = np.bincount(owner[holders[which] > 1], minlength=len(distinct))
    return pa.table({"node": distinct[common > 0], "common": common[common > 0].astype(np.int64)})


def _linkable(keyed: DataFrame, classes: DataFrame, n_shingles: int) -> DataFrame:
    """The ``classes`` that have enough shingles in common with others to be similar to one."""
    slices = max(LEAST_SLICES, math.ceil(n_shingles / SLICE_SHINGLES))
    dealt = keyed.select("text").mapInArrow(_sliced(slices), "slice int, nodes binary, sizes binary, shingles binary")
    common = dealt.groupBy("slice").applyInArrow(_common, "node long, common long")
    common = common.groupBy("node").agg(F.sum("common").alias("common"))
    return classes.join(common, "node").filter(f"100 * common >= {SIMILAR_PERCENT} * n").drop("common")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("a_set"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("b_set"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - shared
    return pairs.join(left, "a").join(right, "b").filter(100 * shared >= SIMILAR_PERCENT * union).select("a", "b")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group the documents of ``docs(doc_id, text, ...)`` and keep one of each group.

    Returns per row ``doc_id, n_shingles, component_id, kept`` and the row's key:
    ``component_id`` is the smallest doc_id that links of at least 75% similarity reach,
    ``kept`` marks the row that has it. A null or blank text has no
    shingles, links with nothing and is kept; a text of fewer than five words is one
    shingle. Rows without doc_id take part, but give a group its id only if no other
    row does, and then stay. Repeated rows get equal results. Other columns are ignored.
    """
    keyed = with_row_key(docs.select("doc_id", "text"))
    signed = stored(
        keyed.mapInArrow(_sign, SIGNATURES),
        "signatures",
    )
    classes = stored(
        signed.filter("set_key is not null")
        .groupBy("set_key")
        .agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *ROW_KEY)).alias("first"),
            F.first("n_shingles").alias("n"),
            F.first("bands").alias("bands"),
        )
        .select(F.col("set_key").alias("node"), "first.*", "n", "bands"),
        "classes",
    )
    n_shingles = signed.agg(F.sum("n_shingles")).first()[0] or 0
    candidates = stored(_linkable(keyed, classes, n_shingles), "candidates")
    filed = candidates.select("node", "n", F.explode("bands").alias("bucket"))
    shared = filed.groupBy("bucket").count().filter("count > 1").select("bucket")
    members = stored(filed.join(shared, "bucket"), "buckets")
    sets = stored(
        keyed.join(candidates.select("node", *ROW_KEY), ROW_KEY)
        .select("node", "text")
        .mapInArrow(_sets, "node long, shingles array<long>")
        .dropDuplicates(["node"]),
        "shingles",
    )
    groups = _linked(members, candidates.select("node", "n", "bands"), sets)
    named = classes.join(groups, "node", "left").select(
        "node", "doc_id", F.coalesce("component", "node").alias("component")
    )
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    names = stored(named.join(names, "component").select(F.col("node").alias("set_key"), "component_id"), "groups")
    found = signed.drop("bands").join(names, "set_key", "left")
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", *ROW_KEY, "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def _linked(members: DataFrame, candidates: DataFrame, sets: DataFrame) -> DataFrame:
    """``node, component`` of all nodes that confirmed links connect."""
    pairs = stored(_stars(members.withColumn("component", F.col("node")), ["node"]), "pairs")
    groups = stored(connected_components(_confirmed(pairs, sets)), "components")
    tried, turn = pairs, 0
    while True:
        turn += 1
        named = candidates.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        placed = stored(named.select("node", "n", "component", F.explode(_band_pairs(turn)).alias("bucket")), "buckets")
        split = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        placed = stored(placed.join(split.filter("low < high").select("bucket"), "bucket"), "buckets")
        orders = [f"xxhash64(node, bucket, {turn * CENTRES + i})" for i in range(CENTRES)]
        pairs = stored(_stars(placed, orders).join(tried, ["a", "b"], "left_anti"), "pairs")
        links = stored(_confirmed(pairs, sets), "links")
        tried = tried.unionByName(pairs)
        last = links.isEmpty()
        if last:
            pairs = _remaining_pairs(named.select("node", "n", "component"), sets)
            pairs = stored(pairs.join(tried, ["a", "b"], "left_anti"), "pairs")
            links = stored(_confirmed(pairs, sets), "links")
        if not links.isEmpty():
            links = links.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))
            groups = stored(connected_components(links), "components")
        if last:
            return groups


def _remaining_pairs(named: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs ``a, b`` of different components that may be similar; no similar pair is missing.

    Sets of n and m shingles are similar if they share at least p / (100 + p) * (n + m), where
    p is ``SIMILAR_PERCENT``. That many must be left in both sets from their first common
    shingle on. This bounds how late it can stand in a set, most strictly in the smaller one.
    """
    p = SIMILAR_PERCENT
    held = named.join(sets, "node").select("node", "n", "component", F.explode("shingles").alias("shingle"))
    spread = held.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    ordered = (
        held.join(spread.filter("low < high").select("shingle", "holders"), "shingle")
        .groupBy("node", "n", "component")
        .agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("found"))
        .filter(f"100 * size(found) >= {p} * n")
        .select("node", "n", "component", F.size("found").alias("size"), F.posexplode("found").alias("place", "found"))
        .select("node", "n", "component", "found.shingle", F.expr("size - place").alias("left"))
        .filter(f"100 * left >= {p} * n")
        .withColumn("early", F.expr(f"{100 + p} * left >= {2 * p} * n"))
    )
    ordered = stored(ordered, "early_shingles")
    # Members of a shingle's largest component meet only those of others, never each other.
    sizes = ordered.groupBy("shingle", "component").agg(F.count("*").alias("members"), F.max("early").alias("early"))
    largest = sizes.groupBy("shingle").agg(
        F.max_by("component", F.struct("members", "component")).alias("largest"),
        F.count("*").alias("components"),
        F.max("early").alias("any_early"),
    )
    largest = largest.filter("components > 1 and any_early").select("shingle", "largest")
    placed = stored(ordered.join(largest, "shingle").withColumn("inside", F.expr("component = largest")), "placed")
    side = lambda name, inside: [
        F.xxhash64("shingle", inside).alias("key"),
        *[F.col(c).alias(f"{name}_{c}") for c in ("node", "n", "component", "left")],
    ]
    smaller = placed.filter("early").select(*side("a", F.col("inside")))
    meets = F.explode(F.expr("if(inside, array(false), array(false, true))"))
    larger = placed.withColumn("meets", meets).select(*side("b", F.col("meets")))
    return (
        skew_safe_join(smaller, larger, "key")
        .filter("a_component <> b_component and (a_n < b_n or a_n = b_n and a_node <> b_node)")
        .filter(f"{100 + p} * least(a_left, b_left) >= {p} * (a_n + b_n)")
        .select(F.greatest("a_node", "b_node").alias("a"), F.least("a_node", "b_node").alias("b"))
        .distinct()
    )


def _band_pairs(turn: int) -> F.Column:
    """Keys of two bands each, ``2 * turn - 1`` or ``2 * turn`` bands apart.

    Fewer nodes than in a band's bucket share one, and more alike ones.
    """
    both = F.array(F.lit(2 * turn - 1), F.lit(2 * turn))
    starts = F.sequence(F.lit(0), F.lit(BANDS - 1))
    second = lambda i, apart: F.xxhash64(F.get("bands", i), F.get("bands", (i + apart) % BANDS))
    return F.flatten(F.transform(both, lambda apart: F.transform(starts, lambda i: second(i, apart))))


def _stars(placed: DataFrame, orders: list[str]) -> DataFrame:
    """Pairs ``a, b`` of each bucket's members with its centre, the first node by each order.

    Members already connected with the centre, or too different from it in size, are left out.
    """
    first = [F.min(F.struct(F.expr(o).alias("order"), "node", "component", "n")) for o in orders]
    centres = placed.groupBy("bucket").agg(F.array(*first).alias("centres"))
    wanted = f"component <> c.component and 100 * least(n, c.n) >= {SIMILAR_PERCENT} * greatest(n, c.n)"
    return (
        placed.join(centres, "bucket")
        .withColumn("c", F.explode(F.expr(f"filter(centres, c -> {wanted})")))
        .select(F.greatest("node", "c.node").alias("a"), F.least("node", "c.node").alias("b"))
        .distinct()
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicates` keeps, repeated rows once.

    All columns keep their values, whatever their names.
    """
    kept = near_duplicates(docs).filter("kept").select(*ROW_KEY).distinct()
    return whole_rows(docs).join(kept, ROW_KEY).dropDuplicates(ROW_KEY).select("row.*")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``, a row per document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return near_duplicates(docs).select("doc_id", "n_shingles", "component_id", "kept")
