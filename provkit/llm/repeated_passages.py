"""Remove passages of 20 or more words that already stand earlier in the corpus.

Suffix automata of reference texts tell where a passage first stands. The corpus is its own
reference, so the reference grows with it and fits no broadcast. It is cut into shards, and a
text visits only those that can hold a copy of it: every 20-word window elects an anchor, the
eight words in it with the smallest hash. Equal windows elect equal anchors, and neighbouring
windows mostly the same one. The windows that share one anchor's place form a run.

A run that repeats as a whole is settled at once. Different runs with the same anchor meet in
a shard, whose automaton finds the windows that stand earlier in it. An anchor with too many
runs for one shard is spread over several; the windows that are new in theirs then meet again,
dealt by their words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from provkit.llm.rows import ROW_KEY, with_row_key
from provkit.llm.storage import discard, stored
from provkit.llm.suffix_automaton import SuffixAutomaton
from provkit.llm.textblocks import Words, blocks, mixed, window_hashes, words_of

WINDOW_WORDS = 20
ANCHOR_WORDS = 8
#: Runs that one automaton holds, of at most 32 words each.
SHARD_RUNS = 4_000

RUNS = "doc_id long, row_key long, row_check int, anchor long, run long, start long, n long, words array<long>"
#: ``words`` is null for repeated windows, and else those of a window to look for in other shards.
JUDGED = "doc_id long, row_key long, row_check int, start long, n long, words array<long>"


def elected(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each window's anchor, and whether the window before elected another place."""
    grams = window_hashes(hashes, ANCHOR_WORDS)
    choice = WINDOW_WORDS - ANCHOR_WORDS + 1
    if len(grams) < choice:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    lowest = grams[: len(grams) - choice + 1].copy()
    places = np.arange(len(lowest))
    for i in range(1, choice):
        ahead = grams[i : i + len(lowest)]
        lower = ahead < lowest
        places = np.where(lower, np.arange(i, i + len(lowest)), places)
        lowest = np.where(lower, ahead, lowest)
    return lowest, np.diff(places, prepend=-1) != 0


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([a.view(np.int64) for a in arrays], pa.list_(pa.int64()))


def _passages(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The ``sizes[i]`` words from ``starts[i]`` on, as a list for each i."""
    offsets = np.append(0, np.cumsum(sizes))
    words = hashes[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(words.view(np.int64)))


def _per_row(words: Words) -> Iterator[np.ndarray]:
    for start, stop in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        yield words.hashes[start:stop]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        found = [anchor[fresh] for anchor, fresh in map(elected, _per_row(words_of(block["text"])))]
        yield pa.record_batch({**{name: block[name] for name in ROW_KEY}, "anchors": _lists(found)})


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        words = words_of(block["text"])
        rows, anchors, keys, starts, lengths = [], [], [], [], []
        for row, (hashes, repeated) in enumerate(zip(_per_row(words), block["repeated"])):
            known = np.sort(np.array(repeated.values, np.int64).view(np.uint64))
            anchor, fresh = elected(hashes)
            first = np.flatnonzero(fresh)
            length = np.diff(first, append=len(anchor))
            found = window_hashes(hashes, WINDOW_WORDS)
            key = np.add.reduceat(mixed(found + (np.arange(len(found)) - np.repeat(first, length)).astype(np.uint64)), first)
            at = np.searchsorted(known, anchor[first])
            shared = np.flatnonzero(known[np.minimum(at, len(known) - 1)] == anchor[first])
            rows.append(np.full(len(shared), row))
            anchors.append(anchor[first][shared])
            keys.append(key[shared])
            starts.append(first[shared])
            lengths.append(length[shared])
        rows, starts, lengths = map(np.concatenate, (rows, starts, lengths))
        columns = {name: block[name].take(pa.array(rows)) for name in ("doc_id", *ROW_KEY)}
        columns |= {name: pa.array(np.concatenate(x).view(np.int64)) for name, x in (("anchor", anchors), ("run", keys))}
        columns |= {"start": pa.array(starts), "n": pa.array(lengths)}
        yield pa.record_batch({**columns, "words": _passages(words.hashes, words.first[rows] + starts, lengths + WINDOW_WORDS - 1)})


def _judged(shard: pa.Table) -> pa.Table:
    """The windows of a shard's runs that stand earlier in it, and the new ones of ``spread`` runs."""
    order = [(name, "ascending") for name in ("doc_id", *ROW_KEY, "start")]
    shard = shard.take(pc.sort_indices(shard, order, null_placement="at_end")).combine_chunks()
    sizes = pc.list_value_length(shard["words"]).to_numpy()
    places = np.cumsum(sizes) - sizes
    hashes = pc.list_flatten(shard["words"]).to_numpy()
    words = hashes.tolist()
    passages = [words[start : start + size] for start, size in zip(places.tolist(), sizes.tolist())]
    reference = SuffixAutomaton()
    for passage, place in zip(passages, places.tolist()):
        reference.add(passage, place)
    firsts = np.concatenate([reference.first_ends(passage, WINDOW_WORDS) for passage in passages])
    counts = sizes - WINDOW_WORDS + 1
    run = np.repeat(np.arange(len(counts)), counts)
    offset = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
    repeated = firsts < places[run] + offset + WINDOW_WORDS - 1
    # Neighbouring repeated windows make one span.
    fresh = repeated & np.concatenate(([True], ~repeated[:-1] | (run[1:] != run[:-1])))
    span_sizes = np.bincount(np.cumsum(fresh)[repeated] - 1, minlength=fresh.sum())
    sought = np.flatnonzero(~repeated & shard["spread"].to_numpy()[run])
    windows = hashes[(places[run] + offset)[sought, None] + np.arange(WINDOW_WORDS)]
    at = np.concatenate((np.flatnonzero(fresh), sought))
    columns = {name: shard[name].take(pa.array(run[at])) for name in ("doc_id", *ROW_KEY)}
    columns["start"] = pa.array(shard["start"].to_numpy()[run[at]] + offset[at])
    columns["n"] = pa.array(np.concatenate((span_sizes, np.ones(len(sought), np.int64))))
    columns["words"] = pa.array([None] * len(span_sizes) + list(windows), pa.list_(pa.int64()))
    return pa.table(columns)


def _judge(runs: DataFrame, shard: Column) -> DataFrame:
    runs = runs.select("doc_id", *ROW_KEY, "start", "words", "spread", shard.alias("shard"))
    return runs.groupBy("shard").applyInArrow(_judged, JUDGED)


def _repeated_windows(firsts: DataFrame, shard_runs: int) -> DataFrame:
    """Spans of windows in the first places of different runs that also stand earlier."""
    several = stored(firsts.groupBy("anchor").count().filter("count > 1"), "shared_anchors")
    hot = F.col("count") > shard_runs
    total, spread = several.agg(F.sum("count"), F.sum(F.when(hot, F.col("count")))).first()
    runs = firsts.join(several, "anchor").select("anchor", "count", "first.*").withColumn("spread", hot)
    part = F.pmod(F.xxhash64(*ROW_KEY, "start"), F.ceil(F.col("count") / shard_runs))
    alone = F.pmod(F.xxhash64("anchor"), F.lit(math.ceil((total or 0) / shard_runs) or 1))
    judged = stored(_judge(runs, F.when(hot, F.xxhash64("anchor", part)).otherwise(alone)), "judged")
    discard(several)
    spans = judged.filter("words is null")
    if spread:
        # Of equal windows, at most one per shard is left.
        shards = math.ceil(spread * (WINDOW_WORDS - ANCHOR_WORDS + 1) / shard_runs)
        sought = judged.filter("words is not null").withColumn("spread", F.lit(False))
        spans = spans.unionByName(_judge(sought, F.pmod(F.xxhash64("words"), F.lit(shards))))
    return spans.select(*ROW_KEY, "start", "n")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        texts, counts, removed = [], [], []
        for text, starts in zip(block["text"], block["starts"]):
            words = (text.as_py() or "").encode().split()
            if starts.is_valid:
                edges = np.zeros(len(words) + 1, np.int64)
                first, n = (np.array(starts.values.field(name), np.int64) for name in ("start", "n"))
                np.add.at(edges, first, 1)
                np.add.at(edges, first + n - 1 + WINDOW_WORDS, -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept = [word for word, out in zip(words, gone.tolist()) if not out]
            else:
                kept = words
            texts.append(b" ".join(kept).decode())
            counts.append(len(words))
            removed.append(len(words) - len(kept))
        names = [name for name in block.schema.names if name not in ("text", "starts")]
        columns = [*(block[name] for name in names), pa.array(texts, pa.string())]
        columns += [pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, [*names, "text", "n_words", "n_removed"])


def without_repeats(docs: DataFrame, shard_runs: int = SHARD_RUNS) -> DataFrame:
    """Cut every word of ``docs(doc_id, text, ...)`` that a repeated window covers.

    A window of 20 words repeats if the same words also start earlier: in a document with a
    smaller doc_id, or before in the same one. Windows are judged on the given texts.
    Returns ``doc_id, text, n_words, n_removed``; ``text`` holds the kept words joined by one
    space. Null texts have no words; rows without doc_id come last; exact repeats of a row
    count as one document. Other columns are ignored. ``shard_runs`` bounds the memory of a
    task and does not change the result.
    """
    keyed = with_row_key(docs.select("doc_id", "text"))
    anchors = keyed.mapInArrow(_anchors, "row_key long, row_check int, anchors array<long>")
    elections = stored(anchors.dropDuplicates(ROW_KEY), "anchors")
    anchors = elections.select(*ROW_KEY, F.explode("anchors").alias("anchor"))
    # Stored, so that the join can split a very common anchor.
    often = stored(anchors.groupBy("anchor").count().filter("count > 1").select("anchor"), "repeated_anchors")
    repeated = anchors.join(often, "anchor").groupBy(*ROW_KEY).agg(F.collect_set("anchor").alias("repeated"))
    suspects = keyed.join(repeated, ROW_KEY).dropDuplicates(ROW_KEY).select("doc_id", *ROW_KEY, "text", "repeated")
    runs = stored(suspects.mapInArrow(_runs, RUNS), "runs")
    discard(elections, often)
    order = [F.col("doc_id").isNull().alias("unnamed"), "doc_id", *ROW_KEY, "start"]
    firsts = stored(runs.groupBy("anchor", "run").agg(F.min(F.struct(*order, "words")).alias("first")), "firsts")
    place = F.struct("first.row_key", "first.row_check", "first.start")
    later = runs.drop("words").join(firsts.select("anchor", "run", place.alias("first")), ["anchor", "run"])
    later = later.filter(F.struct(*ROW_KEY, "start") != F.col("first"))
    # The first of equal runs holds the first of their windows, so the others need no look.
    spans = later.select(*ROW_KEY, "start", "n").unionByName(_repeated_windows(firsts, shard_runs))
    starts = stored(spans.groupBy(*ROW_KEY).agg(F.collect_list(F.struct("start", "n")).alias("starts")), "starts")
    discard(runs, firsts)
    schema = StructType([StructField("doc_id", LongType()), StructField("text", StringType())])
    schema = schema.add("n_words", "long").add("n_removed", "long")
    return keyed.join(starts, ROW_KEY, "left").select("doc_id", "text", "starts").mapInArrow(_cut, schema)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of all ``documents``: word counts and a digest of the kept text."""
    found = without_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"))
    digest = F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    return found.select("doc_id", "n_words", "n_removed", digest)
