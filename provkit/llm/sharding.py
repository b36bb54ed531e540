"""Stable shards for documents by jump consistent hashing.

The shard of a document follows from its key and the number of shards alone, with no table
of the ring. When a shard is appended, it takes its share of the documents from all the
others, and no document moves between the old shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from provkit.llm.rows import numbered

SHARDS = 16
#: A key jumps about ln(shards) times; this many suffice for any number of shards.
JUMPS = 128


def jump_hash(key: str | Column, shards: int) -> Column:
    """The shard, from 0, of a key among ``shards`` shards.

    Standing at shard b, a key draws r in (0, 1] from a generator seeded by the key and b,
    and jumps to floor((b + 1) / r); the last shard before it leaves the range is its own.
    A null key has a shard like any other value.
    """
    start = F.struct(F.lit(-1).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))

    def jump(state: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 11) + 1) / F.lit(2.0**53)
        # Beyond the range it no longer matters where a jump leads, only that it fits a long.
        ahead = F.least(F.floor((state["next"] + 1) / draw), F.lit(shards)).cast("long")
        moved = F.struct(state["next"].alias("at"), ahead.alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    steps = F.sequence(F.lit(1), F.lit(min(shards, JUMPS)))
    return F.aggregate(steps, start, jump, lambda state: state["at"].cast("int"))


def shard_slots(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Give every row of ``docs(doc_id, text, ...)`` its shard and its place in that shard.

    Returns ``doc_id, size, text_crc32, shard, slot, grown_shard``: ``size`` is the text's
    UTF-8 bytes plus 1, ``slot`` counts gapless from 0 within a shard, in order of doc_id,
    and ``grown_shard`` is the shard once one more is appended. A null text has no bytes;
    rows without doc_id share one shard; repeated rows get slots of their own. Other
    columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        jump_hash("doc_id", shards).alias("shard"),
        jump_hash("doc_id", shards + 1).alias("grown_shard"),
    )
    placed = numbered(rows, ["shard", "doc_id", "text_crc32", "size"], "number")
    # One row per shard.
    firsts = placed.groupBy("shard").agg(F.min("number").alias("first"))
    found = placed.join(F.broadcast(firsts), "shard")
    return found.select(
        "doc_id", "size", "text_crc32", "shard", (F.col("number") - F.col("first")).alias("slot"), "grown_shard"
    )


def sharded(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with their ``shard``, the rows of a shard together in a few tasks."""
    return docs.withColumn("shard", jump_hash("doc_id", shards)).hint("rebalance", "shard")


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ``documents`` in 16 shards decided by their ids."""
    found = shard_slots(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return found.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
