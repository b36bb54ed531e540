"""The command-line runner lists jobs and writes a job's result to a new folder."""

from __future__ import annotations

import os

from provkit.__main__ import JOBS, main
from provkit.config import run_suffix
from tests.conftest import source_dir


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in JOBS)


def test_run_writes_the_result(spark, scratch):
    out = os.path.join(scratch, f"cli_{run_suffix()}")
    assert main(["run", "run_retries", source_dir("sf0.01"), "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns[:2] == ["applicationID", "execution"]
    assert written.count() > 0
