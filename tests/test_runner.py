"""The command-line runner writes a job's result."""

from __future__ import annotations

import os

import pytest

from vitalspark.__main__ import available_jobs, main


def test_every_job_is_listed():
    names = available_jobs()
    assert {"bronze_to_silver", "detection_run", "stream_bronze_grid", "case_mean"} <= set(names)


def test_runner_writes_parquet(spark, data_root, scratch):
    out = os.path.join(scratch, "case_mean")
    assert main(["case_mean", os.path.join(data_root, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(SystemExit):
        main(["no_such_job", os.path.join(data_root, "sf0.001"), os.path.join(scratch, "x")])
