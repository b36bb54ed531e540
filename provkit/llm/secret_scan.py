"""Find credentials in documents, and link the parts of multipart ones.

Assignments to names like ``password``, access key ids and long hexadecimal runs count on
their own. A random-looking token alone proves nothing; it is reported only when an access
key id and an endpoint stand within ``SCOPE`` characters of it, so that together they are
a usable credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from provkit.llm.rows import ROW_KEY, with_row_key
from provkit.llm.storage import stored

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SHORTEST_VALUE = 6
ACCESS_ID = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"[0-9a-f]{24,}"
#: Parts that mean something only next to each other.
TOKEN = r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{32,}={0,2}(?![A-Za-z0-9+/=_-])"
ENDPOINT = r"https?://[A-Za-z0-9.-]+"
#: Parts of one credential are at most this many characters apart.
SCOPE = 400
KINDS = ("assign", "access", "hex")
#: Matches whose places are added up together.
RUN = 256


def _spans(pattern: str, kind: int, keep: Column | None = None) -> Column:
    """``start, kind, end`` of every match in ``text``, in code points.

    The text between the matches and the matches themselves take turns, so the lengths of
    both add up to the places. Matches are taken in runs: the lengths before a run are added
    up once, and only short lists grow match by match, so twice the matches take twice the time.
    """
    gaps = F.split("text", pattern, -1)
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    lengths = F.zip_with(gaps, found, lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("n")))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def add(state: Column, piece: Column) -> Column:
        begin = state["at"] + piece["gap"]
        end = begin + piece["n"]
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def add_run(state: Column, run: Column) -> Column:
        # The text after the last match has no match behind it.
        matches = F.filter(run, lambda piece: piece["n"].isNotNull())
        start = F.struct(state["at"].alias("at"), none.alias("spans"))
        done = F.aggregate(matches, start, add)
        return F.struct(done["at"].alias("at"), F.concat(state["runs"], F.array(done["spans"])).alias("runs"))

    def cut(pieces: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(pieces), F.lit(RUN)), lambda i: F.slice(pieces, i, RUN))

    # As the element of an array, the list is made once and not for every run.
    runs = F.get(F.transform(F.array(lengths), cut), 0)
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,kind:int,end:int>>>").alias("runs"))
    spans = F.aggregate(runs, nothing, add_run, lambda state: F.flatten(state["runs"]))
    if keep is not None:
        kept = F.filter(F.arrays_zip(spans.alias("span"), keep.alias("keep")), lambda x: x["keep"])
        spans = F.transform(kept, lambda x: x["span"])
    return F.when(F.regexp_like("text", F.lit(pattern)), spans).otherwise(none)


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of spans, by start, joined by commas."""
    names = F.array(*map(F.lit, (*KINDS, "linked")))
    text = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(F.array_sort(spans), text), ",")


def _linked(parts: DataFrame) -> DataFrame:
    """Tokens with an access id and an endpoint in scope, gathered by row key.

    An interval join on cells as wide as the scope: a token looks into its own cell and the
    two beside it. Of each cell only the first and last id and endpoint matter, so a cell
    full of parts is as cheap as one with two.
    """
    cell = F.floor(F.col("part.start") / SCOPE)
    where = [*ROW_KEY, "cell"]
    others = parts.select(*ROW_KEY, F.explode("ids").alias("part"), F.lit("id").alias("role")).unionByName(
        parts.select(*ROW_KEY, F.explode("endpoints").alias("part"), F.lit("endpoint").alias("role"))
    )
    ends = others.withColumn("cell", cell).groupBy(*where, "role")
    ends = ends.agg(F.min("part.start").alias("first"), F.max("part.start").alias("last"))
    near = F.explode(F.array(*(F.col("cell") + i for i in (-1, 0, 1)))).alias("cell")
    reach = ends.select(*ROW_KEY, near, "role", "first", "last")
    tokens = parts.select(*ROW_KEY, F.explode("tokens").alias("part")).withColumn("cell", cell).distinct()
    inside = F.expr(f"abs(first - part.start) <= {SCOPE} or abs(last - part.start) <= {SCOPE}")
    linked = tokens.join(reach, where).filter(inside).groupBy(*ROW_KEY, "part").agg(F.count_distinct("role").alias("roles"))
    return linked.filter("roles = 2").groupBy(*ROW_KEY).agg(F.collect_list("part").alias("linked"))


def secrets(docs: DataFrame) -> DataFrame:
    """Credentials in every whole text of ``docs(doc_id, text, ...)``, a row per document.

    Returns ``doc_id``, the counts ``n_assign``, ``n_access``, ``n_hex`` and ``n_linked``,
    ``base`` (spans that count on their own) and ``spans`` (with linked tokens), both as
    ``kind:start:end`` by start, joined by commas; places are code points, the end exclusive.
    A null or empty text has none. Repeated rows get equal results. Other columns are ignored.
    """
    value = F.regexp_extract_all("text", F.lit(ASSIGNMENT), F.lit(2))
    long_enough = F.transform(value, lambda v: F.length(v) >= SHORTEST_VALUE)
    found = with_row_key(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))).select(
        "doc_id",
        *ROW_KEY,
        _spans(ASSIGNMENT, 0, long_enough).alias("assign"),
        _spans(ACCESS_ID, 1).alias("ids"),
        _spans(HEX_RUN, 2).alias("hex"),
        _spans(TOKEN, 3).alias("tokens"),
        _spans(ENDPOINT, 4).alias("endpoints"),
    )
    found = stored(found, "parts")
    complete = found.filter("size(tokens) > 0 and size(ids) > 0 and size(endpoints) > 0").dropDuplicates(ROW_KEY)
    joined = found.join(_linked(complete), ROW_KEY, "left")
    base = F.concat("assign", "ids", "hex")
    linked = F.coalesce("linked", F.array().cast("array<struct<start:int,kind:int,end:int>>"))
    counts = {"n_assign": "assign", "n_access": "ids", "n_hex": "hex"}
    return joined.select(
        "doc_id",
        *(F.size(column).cast("long").alias(name) for name, column in counts.items()),
        F.size(linked).cast("long").alias("n_linked"),
        _listed(base).alias("base"),
        _listed(F.concat(base, linked)).alias("spans"),
    )


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in all ``documents``."""
    found = secrets(spark.read.parquet(f"{source_dir}/documents.parquet"))
    digest = F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", "n_assign", "n_access", "n_hex", digest, "spans", "n_linked")
