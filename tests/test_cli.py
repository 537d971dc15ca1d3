"""The command-line runner prints or writes a query's result."""

import subprocess
import sys

import pytest

from subscope.__main__ import available


def test_every_job_is_available():
    names = available()
    assert "revenue_by_plan" in names and "load_dataset" in names
    assert not any(n.startswith("_") for n in names)


def test_runner_writes_a_result(data_root, scratch, spark):
    out = f"{scratch}/revenue"
    subprocess.run(
        [sys.executable, "-m", "subscope", "revenue_by_plan", f"{data_root}/sf0.001", "--out", out, "--master", "local[2]"],
        check=True,
        capture_output=True,
        timeout=300,
    )
    assert spark.read.parquet(out).count() > 0


def test_runner_rejects_unknown_queries():
    with pytest.raises(SystemExit):
        from subscope.__main__ import main

        main(["no_such_query", "/nowhere"])
