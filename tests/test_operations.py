"""Redistribution pairs, the catalog's change log and the dashboard datasets."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

from dockflow import jobs


def _km(a, b):
    (p, q), (r, s) = ((math.radians(x) for x in point) for point in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def test_dashboard_datasets_hold_the_rows_reported(spark, tmp_path):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = {r.dataset: r for r in jobs.dashboard_refresh(spark, source, str(tmp_path)).collect()}
    assert len(rows) == 5 and rows["region_list"].source_table == "dim_region"
    for name, row in rows.items():
        assert spark.read.parquet(f"{tmp_path}/datasets/{name}").count() == row.row_count > 0
