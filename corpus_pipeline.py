"""From raw documents to a mixed and sharded training corpus.

``run(spark, source_dir)`` applies the stages in order to ``documents``. Each stage's rows are
written before the next stage reads them, so a lost executor repeats no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from provkit.llm.decontamination import without_benchmark
from provkit.llm.mixing import mixed
from provkit.llm.near_duplicates import without_near_duplicates
from provkit.llm.sharding import sharded
from provkit.llm.storage import stored
from provkit.llm.toxicity import fit, score, training_rows


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that a model learned from ``labels`` scores as toxic."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = fit(training_rows(docs, labels))
    return score(docs, model, "toxic_score").filter("toxic_score < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that hold an item of ``benchmark``."""
    return without_benchmark(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out and repeat documents until every source has its target number of words."""
    return mixed(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add each document's ``shard``."""
    return sharded(docs)


#: Called as ``stage(spark, docs, source_dir)``, in this order.
STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents of the finished corpus with their shard."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
