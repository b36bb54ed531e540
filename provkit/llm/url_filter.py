"""Judge URLs by rules on host and path, and by a learned model where no rule fits.

The model is logistic regression over hashed character n-grams of host and path. It learns
from a small table of labelled URLs and runs as DataFrame expressions only.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Verdicts by host and path prefix; a rule also covers the host's subdomains.
RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}
#: Lengths of the character n-grams.
GRAMS = (3, 4)
BUCKETS = 1 << 14
#: The model is fitted on at most this many distinct labelled URLs, the first by hash.
TRAINING_URLS = 5_000


def host_and_path(url: str | Column) -> dict[str, Column]:
    """``host`` (A-Z lower-cased) and ``path`` of a URL; both empty without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return {"host": F.translate(host, upper, upper.lower()), "path": path}


def longest_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        inside = (host == domain) | host.endswith("." + domain)
        found = F.when(inside & path.startswith(slash + start), F.lit(rule)).otherwise(found)
    return found


def _grams(urls: DataFrame) -> DataFrame:
    """Character n-grams of host and path, each marked with its part; long URLs in full."""

    def of(part: str, size: int) -> Column:
        padded = F.concat(F.lit("^"), F.col(part), F.lit("$"))
        # Each match takes one character and looks ahead at the whole n-gram.
        found = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{size}}}))."), F.lit(1))
        found = F.when(F.length(padded) < size, F.array(padded)).otherwise(found)
        return F.transform(found, lambda gram: F.concat(F.lit(part[0]), gram))

    return urls.withColumn("grams", F.concat(*(of(part, size) for part in ("host", "path") for size in GRAMS)))


def fit(labelled: DataFrame) -> PipelineModel:
    """Learn from ``labelled(host, path, verdict)``; at least one row is needed."""
    order = F.xxhash64("host", "path")
    sample = labelled.select("host", "path", "verdict").distinct().orderBy(order, "verdict").limit(TRAINING_URLS)
    rows = _grams(sample).withColumn("label", (F.col("verdict") == BLOCK).cast("double"))
    hashing = HashingTF(numFeatures=BUCKETS, binary=True, inputCol="grams", outputCol="features")
    model = LogisticRegression(regParam=0.01, maxIter=30).fit(hashing.transform(rows))
    return PipelineModel([hashing, model])


def judge(urls: DataFrame, rules: Mapping[str, str], model: PipelineModel | None) -> DataFrame:
    """Append ``host``, ``path``, ``rule`` and ``verdict`` to ``urls(url, ...)``.

    The longest fitting rule decides; without one, the model does, and without a model the
    URL is allowed. Null URLs and those without ``://`` have an empty host and path and are
    judged like any other. Columns with these four names are replaced.
    """
    parts = urls.drop("host", "path", "rule", "verdict").withColumns(host_and_path("url"))
    parts = parts.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    columns = parts.columns
    if model is None:
        learned = F.lit(ALLOW)
    else:
        # The model adds columns of its own, so the given ones travel in a struct.
        packed = parts.select(F.struct(*columns).alias("row"), "host", "path")
        blocked = vector_to_array("probability")[1] >= 0.5
        parts = model.transform(_grams(packed)).select("row.*", F.when(blocked, BLOCK).otherwise(ALLOW).alias("verdict"))
        learned = F.col("verdict")
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    return parts.withColumn("verdict", F.coalesce(by_rule, learned)).select(*columns, "verdict")


def judged_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdicts for the URLs of all ``pages``; those a rule decides are the model's labels."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url")
    labelled = judge(pages, RULES, None).filter("rule is not null")
    model = None if labelled.isEmpty() else fit(labelled)
    return judge(pages, RULES, model).select("page_id", "host", "path", "rule", "verdict")
