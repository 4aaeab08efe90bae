"""Station catalog history, the station and region dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.calendar import EPOCH
from dockflow.operators.latest import latest_capture
from dockflow.operators.members import with_unknown_member
from dockflow.operators.scd2 import history_from_captures
from dockflow.operators.versions import (
    lookup,
    number_versions,
    surrogate_key,
    unknown_defaults,
    validity_bounds,
)

STATION_KEY = "station_id"
TRACKED = (
    "station_name",
    "short_name",
    "latitude",
    "longitude",
    "capacity",
    "region_id",
    "station_type",
    "has_kiosk",
)
HISTORY_COLUMNS = (STATION_KEY, *TRACKED, "valid_from", "valid_to")

DIM_STATION_COLUMNS = (
    "station_key",
    "station_id",
    "version_number",
    "station_name",
    "short_name",
    "latitude",
    "longitude",
    "capacity",
    "station_type",
    "has_kiosk",
    "region_id",
    "region_name",
    "valid_from",
    "valid_to",
    "is_current",
)

UNKNOWN_KEY = "UNKNOWN"
UNKNOWN_ID = "-1"
UNKNOWN_REGION_NAME = "Unknown"
UNKNOWN_STATION_NAME = "Unknown station"


def station_history(captures: DataFrame) -> DataFrame:
    """Type 2 history of the catalog, capture by capture (validated keys)."""
    return history_from_captures(captures, STATION_KEY, TRACKED, "captured_at")


def newest_regions(region_captures: DataFrame) -> DataFrame:
    """Rows of the newest region capture, repeats kept."""
    return latest_capture(region_captures, "captured_at")


def dim_region(region_captures: DataFrame) -> DataFrame:
    """Region dimension: the newest capture plus the unknown member ('-1', 'Unknown')."""
    regions = newest_regions(region_captures).select(
        "region_id", "region_name", F.col("_ingested_at").alias("loaded_at")
    )
    return with_unknown_member(
        regions, {"region_id": UNKNOWN_ID, "region_name": UNKNOWN_REGION_NAME}
    )


def region_names(regions: DataFrame) -> DataFrame:
    """One name per region id (the first in code-point order if a capture repeats an id)."""
    return (
        regions.where(F.col("region_id").isNotNull())
        .groupBy("region_id")
        .agg(F.min("region_name").alias("_region_name"))
    )


def station_key(station_id: str, start: str) -> F.Column:
    """Version key: md5 of the station id and the real start in epoch microseconds."""
    return surrogate_key(station_id, F.unix_micros(F.col(start)))


def dim_station(history: DataFrame, regions: DataFrame) -> DataFrame:
    """Station dimension: numbered, keyed, back-dated versions plus the unknown member.

    Version 1 of every station is back-dated to 1970 so facts older than the
    first catalog capture still match. The key hashes the real start. A NULL
    region becomes '-1'; an unlisted region keeps its id and is named
    'Unknown'.
    """
    versions = number_versions(history, STATION_KEY).withColumn(
        "station_key", station_key(STATION_KEY, "valid_from")
    )
    versions = validity_bounds(versions, EPOCH)
    named = lookup(versions, region_names(regions).withColumnRenamed("_region_name", "region_name"), "region_id")
    dim = unknown_defaults(
        named.select(*DIM_STATION_COLUMNS),
        {"region_id": UNKNOWN_ID, "region_name": UNKNOWN_REGION_NAME},
    )
    return with_unknown_member(
        dim,
        {
            "station_key": UNKNOWN_KEY,
            "station_id": UNKNOWN_ID,
            "version_number": 0,
            "station_name": UNKNOWN_STATION_NAME,
            "region_id": UNKNOWN_ID,
            "region_name": UNKNOWN_REGION_NAME,
            "valid_from": EPOCH,
            "is_current": False,
        },
    )


def real_versions(dim: DataFrame) -> DataFrame:
    """Dimension rows without the unknown member."""
    return dim.where(F.col("station_key") != UNKNOWN_KEY)
