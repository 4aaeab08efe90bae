"""Availability facts, hourly occupancy by region and the station scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions import calendar_parts, fill_rate, health_status, ratio_half_up
from dockflow.functions.rates import mean_half_up, rate_ticks
from dockflow.operators.joins import BROADCAST_MAX_ROWS, point_in_time_join
from dockflow.operators.versions import current_version_join
from dockflow.plans.catalog import (
    UNKNOWN_ID,
    UNKNOWN_KEY,
    UNKNOWN_REGION_NAME,
    UNKNOWN_STATION_NAME,
    real_versions,
)

FACT_COLUMNS = (
    "captured_at",
    "capture_date",
    "capture_hour",
    "station_id",
    "station_key",
    "region_id",
    "region_name",
    "num_bikes_available",
    "num_ebikes_available",
    "num_docks_available",
    "total_docks",
    "capacity",
    "bike_fill_rate",
    "is_operational",
    "is_empty",
    "is_full",
    "report_lag_seconds",
)

HOURLY_COLUMNS = (
    "hour_start",
    "capture_date",
    "capture_hour",
    "region_id",
    "region_name",
    "stations",
    "observations",
    "operational_observations",
    "bikes_available",
    "ebikes_available",
    "docks_available",
    "avg_fill_rate",
    "downtime_rate",
    "empty_rate",
    "full_rate",
    "avg_report_lag_seconds",
)

HEALTH_COLUMNS = (
    "station_id",
    "station_name",
    "short_name",
    "latitude",
    "longitude",
    "capacity",
    "region_id",
    "region_name",
    "health_status",
    "is_chronic",
    "observations",
    "operational_observations",
    "downtime_rate",
    "empty_rate",
    "full_rate",
    "avg_fill_rate",
    "first_seen_at",
    "last_seen_at",
)


def fct_station_availability(
    status: DataFrame,
    dim: DataFrame,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
    hot: list | None = None,
) -> DataFrame:
    """Each clean observation with the station version valid when it was captured.

    Unmatched observations (never listed, in a catalog gap, retired, NULL id)
    take the unknown member: key 'UNKNOWN', region '-1' / 'Unknown', NULL
    capacity. The region is copied onto the fact so the hourly table needs no
    join. Observations that carry their capture date keep that column, and with
    it the order in which they can be written.
    """
    versions = real_versions(dim).select(
        "station_id",
        F.col("station_key").alias("_key"),
        F.col("region_id").alias("_region_id"),
        F.col("region_name").alias("_region_name"),
        F.col("capacity").alias("_capacity"),
        "valid_from",
        "valid_to",
    )
    joined = point_in_time_join(
        status, versions, "station_id", "captured_at", max_broadcast_rows=max_broadcast_rows, hot=hot
    )
    cal = calendar_parts("captured_at")
    matched = F.col("_key").isNotNull()
    return joined.select(
        "captured_at",
        F.col("capture_date") if "capture_date" in status.columns else cal["capture_date"].alias("capture_date"),
        cal["capture_hour"].alias("capture_hour"),
        "station_id",
        F.coalesce("_key", F.lit(UNKNOWN_KEY)).alias("station_key"),
        F.when(matched, F.col("_region_id")).otherwise(F.lit(UNKNOWN_ID)).alias("region_id"),
        F.when(matched, F.col("_region_name")).otherwise(F.lit(UNKNOWN_REGION_NAME)).alias("region_name"),
        "num_bikes_available",
        "num_ebikes_available",
        "num_docks_available",
        "total_docks",
        F.col("_capacity").alias("capacity"),
        fill_rate().alias("bike_fill_rate"),
        "is_operational",
        "is_empty",
        "is_full",
        "report_lag_seconds",
    )


def _rate_aggregates() -> list:
    """Partial-aggregatable counts behind the downtime, empty, full and fill rates."""
    return [
        F.count(F.lit(1)).alias("observations"),
        F.count_if(F.col("is_operational")).alias("operational_observations"),
        F.count_if(F.col("is_empty")).alias("_empty"),
        F.count_if(F.col("is_full")).alias("_full"),
        F.sum(rate_ticks("bike_fill_rate")).alias("_fill_ticks"),
        F.count("bike_fill_rate").alias("_fill_n"),
    ]


def _rates() -> list:
    """Downtime, empty and full rates from the counts; a NULL state counts as downtime."""
    obs, op = F.col("observations"), F.col("operational_observations")
    return [
        mean_half_up("_fill_ticks", "_fill_n", 4).alias("avg_fill_rate"),
        ratio_half_up(obs - op, obs, 4).alias("downtime_rate"),
        ratio_half_up("_empty", op, 4).alias("empty_rate"),
        ratio_half_up("_full", op, 4).alias("full_rate"),
    ]


def agg_system_hourly(facts: DataFrame) -> DataFrame:
    """Occupancy per UTC hour and region.

    Every aggregate combines map-side (counts, sums, tick sums); the distinct
    station count is planned by Spark as a partial distinct on (group, station),
    so a hot station never concentrates in one task. Bike and dock sums cover
    every observation, so two captures in one hour count twice.
    """
    hourly = facts.withColumn("hour_start", F.date_trunc("hour", "captured_at")).groupBy(
        "hour_start", "capture_date", "capture_hour", "region_id", "region_name"
    ).agg(
        F.countDistinct("station_id").alias("stations"),
        *_rate_aggregates(),
        F.sum("num_bikes_available").alias("bikes_available"),
        F.sum("num_ebikes_available").alias("ebikes_available"),
        F.sum("num_docks_available").alias("docks_available"),
        F.sum(F.col("report_lag_seconds").cast("long")).alias("_lag_sum"),
        F.count("report_lag_seconds").alias("_lag_n"),
    )
    return hourly.select(
        "hour_start",
        "capture_date",
        F.col("capture_hour").cast("int").alias("capture_hour"),
        "region_id",
        "region_name",
        F.col("stations").cast("long").alias("stations"),
        "observations",
        "operational_observations",
        "bikes_available",
        "ebikes_available",
        "docks_available",
        *_rates(),
        ratio_half_up("_lag_sum", "_lag_n", 1).alias("avg_report_lag_seconds"),
    ).select(*HOURLY_COLUMNS)


def station_sums(facts: DataFrame, *by: str) -> DataFrame:
    """Counts and sums per station, and per value of ``by``, that can be added up."""
    return facts.groupBy("station_id", *by).agg(
        *_rate_aggregates(), F.min("captured_at").alias("first_seen_at"), F.max("captured_at").alias("last_seen_at")
    )


def station_counts(sums: DataFrame) -> DataFrame:
    """Per station over all history: counts, rates, first and last capture, from any partial ``sums``."""
    added = ("observations", "operational_observations", "_empty", "_full", "_fill_ticks", "_fill_n")
    counts = sums.groupBy("station_id").agg(
        *[F.sum(c).alias(c) for c in added],
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
    )
    return counts.select(
        "station_id",
        "observations",
        "operational_observations",
        *_rates(),
        "first_seen_at",
        "last_seen_at",
    )


def mart_station_health(
    facts: DataFrame, dim: DataFrame, max_broadcast_rows: int = 200_000
) -> DataFrame:
    """Station scorecard over all facts: rates, health status and the current description.

    Aggregated before the dimension join; every aggregate is partial, so the
    busiest station is pre-combined in each task before the shuffle.
    """
    return health_from_sums(station_sums(facts), dim, max_broadcast_rows)


def health_from_sums(sums: DataFrame, dim: DataFrame, max_broadcast_rows: int = 200_000) -> DataFrame:
    """Station scorecard from sums per station, or per station and day.

    A station without a current version (retired, never listed, NULL id) is
    'Unknown station' in region '-1' / 'Unknown'.
    """
    scored = station_counts(sums).withColumn("health_status", health_status())
    joined = current_version_join(
        scored,
        dim.select(
            "station_id",
            F.col("station_name").alias("_name"),
            "short_name",
            "latitude",
            "longitude",
            "capacity",
            F.col("region_id").alias("_region_id"),
            F.col("region_name").alias("_region_name"),
            "is_current",
        ),
        "station_id",
        ["_name", "short_name", "latitude", "longitude", "capacity", "_region_id", "_region_name"],
        max_broadcast_rows,
    )
    return joined.select(
        "station_id",
        F.coalesce("_name", F.lit(UNKNOWN_STATION_NAME)).alias("station_name"),
        "short_name",
        "latitude",
        "longitude",
        "capacity",
        F.coalesce("_region_id", F.lit(UNKNOWN_ID)).alias("region_id"),
        F.coalesce("_region_name", F.lit(UNKNOWN_REGION_NAME)).alias("region_name"),
        "health_status",
        F.col("health_status").startswith("CHRONIC").alias("is_chronic"),
        "observations",
        "operational_observations",
        "downtime_rate",
        "empty_rate",
        "full_rate",
        "avg_fill_rate",
        "first_seen_at",
        "last_seen_at",
    )
