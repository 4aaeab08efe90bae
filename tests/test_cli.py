"""The command line lists every job and runs one."""

from __future__ import annotations

import os
import uuid

from dockflow.__main__ import job_names, main
from tests.conftest import data_dir


def test_command_line_runs_a_job_and_writes_its_result(spark):
    names = job_names()
    assert {"build_mart_station_health", "quality_report", "ingest_status_files"} <= set(names)
    out = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"cli-{uuid.uuid4().hex}")
    assert main(["raw_status_profile", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == 1
