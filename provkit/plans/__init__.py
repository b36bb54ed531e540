"""End-to-end jobs. Each module groups the jobs over one kind of source data; every
job has a ``*_job(spark, source_dir)`` entry point reading ``<source_dir>/<table>.parquet``."""
