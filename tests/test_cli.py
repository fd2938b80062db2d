"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import contextlib
import io

from tripflow.__main__ import jobs, main


def test_runs_a_report(spark, sf001, scratch):
    main(["trips_by_passenger_count", "--tables", sf001, "--out", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").count() > 0
