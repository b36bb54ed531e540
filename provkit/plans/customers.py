"""Jobs over customer master data: column copies to Parquet and JSON record encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provkit.config import output_root, run_suffix
from provkit.functions.records import json_encode
from provkit.plans.catalog import table_path
from provkit.sinks.writers import fan_out, write_parquet
from provkit.sources.files import parquet_scan

# Columns copied by the customer subset job.
CUSTOMER_COPY_COLUMNS = ("id", "name")


def copy_to_parquet_twice(df: DataFrame, first_path: str, second_path: str) -> DataFrame:
    """Write ``df`` to two new Parquet folders; the second copy is read from the first.

    An existing folder is an error. Returns the first folder read back.
    """
    return fan_out(
        (first_path, lambda: write_parquet(df, first_path)),
        [(second_path, lambda stored: write_parquet(stored, second_path))],
    )


def encode_customers(customers: DataFrame) -> DataFrame:
    """``(id, json)`` where json is ``{"name":...,"id":...}``; a NULL name becomes ``""``
    and a NULL id 0, the record's defaults."""
    record = json_encode([("name", "name", ""), ("id", "id", 0)])
    return customers.select("id", record.alias("json"))


def customer_subset_copy_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy id and name of customer records to two run-suffixed Parquet folders."""
    customers = parquet_scan(spark, table_path(source_dir, "customer_records"), CUSTOMER_COPY_COLUMNS)
    suffix = run_suffix()
    root = output_root(spark)
    return copy_to_parquet_twice(
        customers, f"{root}/customers_{suffix}.parquet", f"{root}/customers_copy_{suffix}.parquet"
    )


def customer_json_encode_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer record encoded as a JSON object of name and id."""
    customers = parquet_scan(spark, table_path(source_dir, "customer_records"), ("id", "name"))
    return encode_customers(customers).select(F.col("id").cast("bigint"), "json")


# Reference SQL (DuckDB dialect) stating what the jobs above return.
CUSTOMER_ID_NAME_SQL = "SELECT id, name FROM customer_records"

CUSTOMER_JSON_RECORDS_SQL = """
SELECT id, json_object('name', coalesce(name, ''), 'id', coalesce(id, 0))::VARCHAR AS json
FROM customer_records
"""
