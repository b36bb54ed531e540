"""Approximate nearest neighbours by cosine with an inverted multi-index.

Unit vectors are cut in two halves, each quantised with its own small codebook, and a pair
of codes names a cell. A query walks the cells in order of the summed distance of its halves
to the codes, from a heap, until the cells hold ``SHARE`` of all vectors. Their vectors are
then compared exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from provkit.llm.storage import stored

#: Codes of each half; their square is the number of cells.
CODES = 32
#: The codebooks are fitted on at most this many vectors, the first by hash of their id.
TRAINING_VECTORS = 20_000
#: A query compares at least this share of all vectors.
SHARE = 0.5
#: Vectors of a cell that one task compares at a time.
BLOCK_ROWS = 4_096

_FOUND = "query_id long, vec_id long, score double"


class Codebooks(NamedTuple):
    """Centroids of the first and the second half."""

    first: np.ndarray
    second: np.ndarray


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares of very large or small components stay in range.
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points * points).sum(1)[:, None] - 2 * points @ centres.T + (centres * centres).sum(1)


def codebook(points: np.ndarray, codes: int = CODES, rounds: int = 12) -> np.ndarray:
    """Centroids by k-means from fixed random starts; fewer if there are fewer points."""
    points = points.reshape(len(points), -1)
    centres = points[np.random.default_rng(7).permutation(len(points))[:codes]].copy()
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(1)
        for code in np.unique(nearest):
            centres[code] = points[nearest == code].mean(0)
    return centres


def nearest_cells(first: np.ndarray, second: np.ndarray, counts: np.ndarray, wanted: float) -> list[int]:
    """Cells by summed distance of their two codes until they hold ``wanted`` vectors."""
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, seen, cells, held = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}, [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]) * len(second) + int(b[j])
        if counts[cell]:
            cells.append(cell)
            held += counts[cell]
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(heap, (first[a[x]] + second[b[y]], x, y))
    return cells


def _usable(vectors: DataFrame) -> DataFrame:
    """One finite, non-zero vector per id, all of the most common length."""
    fit = "embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
    rows = vectors.select("vec_id", "embedding").filter("vec_id is not null").filter(fit)
    rows = rows.filter("exists(embedding, x -> x <> 0)").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return rows.withColumn("length", F.size("embedding"))


def nearest(vectors: DataFrame, is_query: str, k: int = 5, share: float = SHARE) -> DataFrame:
    """The ``k`` nearest vectors of each query among all others in ``vectors(vec_id, embedding)``.

    ``is_query`` is a condition on ``vec_id``. Returns ``query_id, rank, vec_id, score``, the
    cosine in double precision, nearest first and ties by the smaller vec_id. Vectors that
    are null, zero, or hold null or non-finite components take no part, nor do rows without
    vec_id and vectors of an uncommon length. An id stands for one vector: of repeated ids the
    smallest vector counts. Other columns are ignored.
    """
    usable = stored(_usable(vectors), "vectors")
    lengths = usable.groupBy("length").count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return usable.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    usable = usable.filter(F.col("length") == lengths["length"]).drop("length")
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRAINING_VECTORS).select("embedding").toArrow()
    points = _unit(_matrix(sample["embedding"]))
    half = (points.shape[1] + 1) // 2
    books = Codebooks(codebook(points[:, :half]), codebook(points[:, half:]))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                unit = _unit(_matrix(batch["embedding"]))
                codes = [_distances(p, c).argmin(1) for p, c in zip((unit[:, :half], unit[:, half:]), books)]
                cell = pa.array(codes[0] * len(books.second) + codes[1], pa.int32())
                yield pa.RecordBatch.from_arrays([*batch.columns, cell], [*batch.schema.names, "cell"])

    filed = stored(usable.mapInArrow(file, "vec_id long, embedding array<float>, cell int"), "cells")
    # At most CODES squared rows.
    sizes = {row["cell"]: row["count"] for row in filed.groupBy("cell").count().collect()}
    counts = np.zeros(len(books.first) * len(books.second), np.int64)
    counts[list(sizes)] = list(sizes.values())
    wanted = max(share * counts.sum(), 200 * k)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = _unit(_matrix(batch["embedding"])) if batch.num_rows else np.zeros((0, half + 1))
            near = [_distances(p, c) for p, c in zip((unit[:, :half], unit[:, half:]), books)]
            cells = [nearest_cells(a, b, counts, wanted) for a, b in zip(*near)]
            blocks = [[c * 2**32 + i for c in found for i in range(-(-counts[c] // BLOCK_ROWS))] for found in cells]
            yield pa.record_batch(
                {"query_id": batch["vec_id"], "query": batch["embedding"], "blocks": pa.array(blocks, pa.list_(pa.int64()))}
            )

    queries = filed.filter(is_query).select("vec_id", "embedding")
    queries = queries.mapInArrow(walk, "query_id long, query array<float>, blocks array<long>")
    queries = queries.select("query_id", "query", F.explode("blocks").alias("block"))
    blocks_of = F.element_at(F.lit([-(-int(n) // BLOCK_ROWS) or 1 for n in counts]), F.col("cell") + 1)
    block = F.col("cell") * F.lit(2**32) + F.pmod(F.xxhash64("vec_id"), blocks_of)
    entries = filed.select("vec_id", "embedding", block.alias("block"))

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        return _nearest_of(asked, held, k)

    found = queries.groupBy("block").cogroup(entries.groupBy("block")).applyInArrow(compare, _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _nearest_of(asked: pa.Table, held: pa.Table, k: int) -> pa.Table:
    """The k nearest held vectors of each query, ties included until they are ordered."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if asked.num_rows and held.num_rows:
        ids, vectors = held["vec_id"].to_numpy(), _unit(_matrix(held["embedding"]))
        query_ids, queries = asked["query_id"].to_numpy(), _unit(_matrix(asked["query"]))
        for query_id, query in zip(query_ids, queries):
            # Summed the same way for every row, so equal vectors get equal scores.
            score = (vectors * query).sum(1)
            others = np.flatnonzero(ids != query_id)
            if len(others) > k:
                cut = np.partition(score[others], len(others) - k)[len(others) - k]
                others = others[score[others] >= cut]
            best = others[np.lexsort((ids[others], -score[others]))][:k]
            found.append((np.full(len(best), query_id), ids[best], score[best]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0)] * 3
    kinds = (pa.int64(), pa.int64(), pa.float64())
    return pa.table({n: pa.array(c, t) for n, c, t in zip(("query_id", "vec_id", "score"), columns, kinds)})


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 nearest of all ``embeddings`` for every fiftieth."""
    return nearest(spark.read.parquet(f"{source_dir}/embeddings.parquet"), "vec_id % 50 = 0")
