"""provkit: batch ETL and data-provenance jobs expressed on the Spark DataFrame API.

The package is organised by role:

* ``provkit.functions`` - column expressions (Java-compatible splitting, strict integer
  parsing, UTF-16 lengths, JSON encoding and strict decoding).
* ``provkit.sources`` - readers for Parquet, JSON Lines and text, and parsers that turn
  tables of landed text lines into typed rows.
* ``provkit.sinks`` - writers that never overwrite, including multi-destination fan-out.
* ``provkit.operators`` - relational, text, validation and provenance-log operators.
* ``provkit.plans`` - the end-to-end jobs, each runnable as ``job(spark, source_dir)``.
* ``provkit.streaming`` - incremental token counts with Structured Streaming.

Every operator takes and returns DataFrames or Columns, so Catalyst plans and optimises
the whole job; no operator runs Python per row or collects data to the driver.
"""

__version__ = "0.1.0"
