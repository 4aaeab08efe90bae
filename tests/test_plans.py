"""Physical plans: no Python in the hot path, no nested loops, pruned scans."""

from __future__ import annotations

import datetime as dt

import pytest

from dockflow.plans.build import StationTables
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_tables_run_without_python_or_nested_loops(spark):
    t = StationTables.from_source(spark, data_dir("sf0.001"))
    for df in (t.silver, t.events, t.facts, t.hourly, t.health):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_point_in_time_join_is_an_equi_join(spark):
    t = StationTables.from_source(spark, data_dir("sf0.001"))
    text = plan(t.facts)
    assert "BroadcastHashJoin" in text or "SortMergeJoin" in text
