"""A Merkle manifest of a document table, and proofs that a document belongs to it.

Every document is a leaf. Per language, eight consecutive nodes at a time are hashed into their
parent until one node, the language's subroot, is left; the subroots give the root the same
way. Anyone who holds a document, its ``path`` and the root can check the document alone.

Each level is one window over its nodes: lag and lead columns at fixed offsets, masked by a
node's slot and the length of its run, hold the siblings, and the first child of each run
hashes the parent. Runs never cross the bounds of a window, so a large language is spread
over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provkit.llm.rows import numbered
from provkit.llm.storage import stored

#: Nodes that are hashed into one parent.
RUN = 8
#: Nodes that one window holds; a multiple of ``RUN``.
WINDOW_NODES = RUN**5

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
OWN_COLUMNS = ("doc_id", "leaf", "subroot", "root", "path")
_PATH = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of the parts, joined without a separator."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column) -> Column:
    """The leaf of a document with these ``LEAF_COLUMNS``.

    Each value is preceded by its length in bytes, so no two documents are joined to the same text.
    """

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(framed, values))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf gives with the siblings of its path."""
    return F.aggregate(path, leaf, lambda node, run: digest(run["left"], node, run["right"]))


def path_digest(path: Column) -> Column:
    """One digest of all siblings of a path, from the leaf upwards and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["left"], run["right"])), ""), 256)


def manifest(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id, leaf, subroot, root, path`` of every row of ``docs``, and its columns ``keep``.

    ``docs`` has the ``LEAF_COLUMNS``, any of which may be null; other columns are ignored.
    Leaves of a language ascend by doc_id, null first; rows that share a doc_id are ordered by
    their leaf, so repeated rows give the same root in any order. Documents without language form one
    tree, which comes first. ``path`` holds, per level, the siblings to the left and right. An
    empty table gives no rows. ``keep`` must not name a column of the result.
    """
    if taken := set(keep) & set(OWN_COLUMNS):
        raise ValueError(f"columns {sorted(taken)} are part of the manifest")
    # Texts sort by their bytes, and a missing language before any other.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-"))
    kept = [F.col(name).alias(f"kept_{name}") for name in keep]
    leaves = docs.select("doc_id", tree.alias("tree"), leaf_digest(*map(F.col, LEAF_COLUMNS)).alias("node"), *kept)
    leaves = numbered(leaves, ["tree", "doc_id", "node"], "n")
    grown = _grown(leaves).withColumnRenamed("top", "subroot")
    subroots = grown.filter("n = 0").select("tree", F.col("subroot").alias("node"))
    subroots = numbered(subroots, ["tree"], "n").select(F.lit("").alias("tree"), "node", "n", F.col("tree").alias("below"))
    above = _grown(subroots).select(F.col("below").alias("tree"), F.col("top").alias("root"), F.col("path").alias("above"))
    return grown.join(above, "tree").select(
        "doc_id",
        F.col("node").alias("leaf"),
        "subroot",
        "root",
        F.concat("path", "above").alias("path"),
        *[F.col(f"kept_{name}").alias(name) for name in keep],
    )


def _grown(nodes: DataFrame) -> DataFrame:
    """Add ``path`` and ``top`` to all nodes of some trees, and number each tree's nodes from 0.

    ``nodes`` has the columns ``tree``, ``node`` and ``n``, which numbers one tree's nodes
    after the other's.
    """
    trees = stored(nodes.groupBy("tree").agg(F.min("n").alias("first"), F.count("*").alias("size")), "trees")
    most = trees.agg(F.max("size")).first()[0] or 0
    return _level(nodes.join(trees, "tree").withColumn("n", F.col("n") - F.col("first")).drop("first"), most)


def _level(nodes: DataFrame, most: int) -> DataFrame:
    """``path`` and ``top`` of the nodes of one level, of which no tree has more than ``most``."""
    if most <= 1:
        return nodes.withColumns({"path": F.array().cast(_PATH), "top": F.col("node")})
    nodes = stored(_with_siblings(nodes), "nodes")
    parents = nodes.filter(f"n % {RUN} = 0 and size > 1").select(
        "tree", F.expr(f"n div {RUN}").alias("n"), F.ceil(F.col("size") / RUN).alias("size"), digest("node", "right").alias("node")
    )
    above = _level(parents, -(-most // RUN)).select("tree", F.col("n").alias("parent"), F.col("path").alias("above"), "top")
    own = F.array(F.struct("left", "right"))
    return (
        nodes.withColumn("parent", F.expr(f"n div {RUN}"))
        .join(above, ["tree", "parent"], "left")
        .withColumn("path", F.when(F.col("size") > 1, F.concat(own, "above")).otherwise(F.array().cast(_PATH)))
        .withColumn("top", F.coalesce("top", "node"))
        .drop("parent", "above", "left", "right")
    )


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add the digests ``left`` and ``right`` of each node in its run."""
    window = Window.partitionBy("tree", F.expr(f"n div {WINDOW_NODES}")).orderBy("n")
    slot = F.col("n") % RUN
    left = [F.when(slot >= i, F.lag("node", i).over(window)) for i in range(RUN - 1, 0, -1)]
    follows = lambda i: (slot + i < RUN) & (F.col("n") + i < F.col("size"))
    right = [F.when(follows(i), F.lead("node", i).over(window)) for i in range(1, RUN)]
    return nodes.withColumns({"left": F.concat_ws("", *left), "right": F.concat_ws("", *right)})
