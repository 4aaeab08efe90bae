"""Sums per station and day that add up to the station scorecard.

The scorecard covers all history, but a refresh changes facts of a few days only.
So a rebuild of the scorecard reads the facts of just those days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.plans.marts import station_sums
from dockflow.sources.day_results import refresh_days


def refresh_station_days(spark: SparkSession, facts_path: str, path: str) -> DataFrame:
    """Bring the sums at ``path`` up to date with the fact table at ``facts_path``; return all of them."""
    return refresh_days(spark, facts_path, path, lambda facts: station_sums(facts, "capture_date"))
