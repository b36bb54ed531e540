"""Toxicity scores from a sparse linear model over hashed word n-grams and skip-grams.

The model is logistic regression trained with FTRL-proximal: every weight has its own
learning rate, and the L1 term keeps all weights at exactly zero that the labels do not
support, so the trained model is a small table that goes to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from provkit.llm.textblocks import blocks, mixed, words_of

#: Features are hashed into this many buckets, which also bounds the model's size.
FEATURE_BITS = 20
#: The model is fitted on at most this many labelled documents, spread evenly over all.
TRAINING_ROWS = 12_000
EPOCHS = 3

_LABELLED = "doc_id is not null and text is not null and toxic is not null"
_NEXT, _SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class Model(NamedTuple):
    """Non-zero weights by feature bucket, and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row number and bucket of every word, word pair and pair with one word between."""
    words = words_of(texts, lower=True)
    rows = np.repeat(np.arange(len(texts)), np.diff(words.first))
    h, shift = words.hashes, np.uint64(64 - FEATURE_BITS)
    found = [(rows, h)]
    for gap, factor in ((1, _NEXT), (2, _SKIP)):
        together = rows[gap:] == rows[:-gap]
        found.append((rows[gap:][together], mixed(h[:-gap] * factor + h[gap:])[together]))
    return np.concatenate([r for r, _ in found]), np.concatenate([(x >> shift).astype(np.int64) for _, x in found])


def _distinct(rows: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique(rows << FEATURE_BITS | buckets)
    return both >> FEATURE_BITS, both & ((1 << FEATURE_BITS) - 1)


def _training_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        rows, buckets = _distinct(*_features(block["text"]))
        ends = np.searchsorted(rows, np.arange(1, block.num_rows))
        features = [x.astype(np.int32).tobytes() for x in np.split(buckets, ends)]
        yield pa.record_batch({"toxic": block["toxic"], "features": pa.array(features, pa.binary())})


def _trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row: the model learned from all rows of the task."""
    labels, features = [np.zeros(0, np.int32)], []
    for batch in batches:
        labels.append(batch["toxic"].to_numpy())
        features += [np.frombuffer(x.as_buffer(), np.int32) for x in batch["features"]]
    model = train(features, np.concatenate(labels))
    lists = {name: pa.array([getattr(model, name)]) for name in ("buckets", "weights")}
    yield pa.record_batch({**lists, "intercept": pa.array([model.intercept], pa.float64())})


def fit(labelled: DataFrame) -> Model:
    """Train on ``labelled(doc_id, text, toxic)``.

    At most ``TRAINING_ROWS`` rows are used, those with the smallest hash of their doc_id;
    rows with a null in any of the three columns are left out. Without both labels the
    model has no weights and scores everything by the labels' mean (0 without labels).
    One task trains on these rows in a fixed order, and only the model reaches the caller.
    """
    sample = (
        labelled.filter(_LABELLED)
        .select("text", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("doc_id").alias("order"))
        .orderBy("order", "toxic", F.xxhash64("text"))
        .limit(TRAINING_ROWS)
        .repartition(32, "order")
        .select("text", "toxic")
        .mapInArrow(_training_features, "toxic int, features binary")
        .withColumn("place", F.monotonically_increasing_id())
    )
    rows = sample.repartition(1).sortWithinPartitions("place").select("toxic", "features")
    found = rows.mapInArrow(_trained, "buckets array<bigint>, weights array<double>, intercept double").toArrow()
    if not found.num_rows:  # Without any row there may be no task.
        return train([], np.zeros(0))
    buckets, weights = (found[name].combine_chunks().flatten().to_numpy() for name in ("buckets", "weights"))
    return Model(buckets, weights, found["intercept"][0].as_py())


def train(
    features: list[np.ndarray],
    labels: np.ndarray,
    rate: float = 1.0,
    steadiness: float = 1.0,
    l1: float = 4.0,
    l2: float = 0.1,
) -> Model:
    """FTRL-proximal over distinct feature buckets per row, in ``EPOCHS`` fixed shuffles."""
    if not len(labels) or labels.min() == labels.max():
        mean = labels.mean() if len(labels) else 0.0
        return Model(np.zeros(0, np.int64), np.zeros(0), 30.0 * (2 * mean - 1))
    size = 1 << FEATURE_BITS
    pull, seen = np.zeros(size + 1), np.zeros(size + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        z, bound = pull[at], np.where(at == size, 0.0, l1)
        return -np.sign(z) * np.maximum(np.abs(z) - bound, 0) / ((steadiness + np.sqrt(seen[at])) / rate + l2)

    for epoch in range(EPOCHS):
        for i in np.random.default_rng(epoch).permutation(len(labels)):
            at = np.append(features[i], size)
            w = weights(at)
            error = _probability(w.sum()) - labels[i]
            grown = seen[at] + error * error
            pull[at] += error - (np.sqrt(grown) - np.sqrt(seen[at])) / rate * w
            seen[at] = grown
    final = weights(np.arange(size + 1))
    kept = np.flatnonzero(final[:size])
    return Model(kept, final[kept], float(final[size]))


def _probability(margin: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def scores(texts: pa.Array, model: Model) -> np.ndarray:
    """The probability of the toxic label for each whole text."""
    dense = np.zeros(1 << FEATURE_BITS)
    dense[model.buckets] = model.weights
    return _scores(texts, dense, model.intercept)


def _scores(texts: pa.Array, dense: np.ndarray, intercept: float) -> np.ndarray:
    rows, buckets = _features(texts)
    counted = dense[buckets] != 0
    rows, buckets = _distinct(rows[counted], buckets[counted])
    return _probability(np.bincount(rows, dense[buckets], len(texts)) + intercept)


def score(docs: DataFrame, model: Model, column: str = "score") -> DataFrame:
    """Append ``column``, the probability of toxicity, to ``docs(text, ...)``.

    Only the text counts; a null or empty text gets the score of a text without features.
    A column of the same name is replaced. Rows and other columns stay as they are.
    """
    docs = docs.drop(column)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        dense = np.zeros(1 << FEATURE_BITS)
        dense[model.buckets] = model.weights
        for block in blocks(batches):
            found = pa.array(_scores(block["text"], dense, model.intercept), pa.float64())
            yield pa.RecordBatch.from_arrays([*block.columns, found], [*block.schema.names, column])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(column, DoubleType())]))


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """At most ``TRAINING_ROWS`` labelled documents that are not held out for measuring accuracy.

    They are chosen by id alone, so that no other document's text leaves its task. Where a
    document has several labels, any toxic one counts.
    """
    marks = labels.filter("doc_id is not null and toxic is not null").filter(~held_out(F.col("doc_id")))
    marks = marks.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = docs.select("doc_id").distinct().join(marks, "doc_id")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def held_out(doc_id: F.Column) -> F.Column:
    """Every fifth document, by the checksum of its id, is kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all ``documents`` with a model learned from ``labels``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    model = fit(training_rows(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))
    return score(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
