"""Readers for the landed tables of a station feed system.

A source folder holds one Parquet table per name (a file or a folder):
``station_status_raw``, ``station_information_captures``, ``region_captures``,
``feed_records`` and ``landing_days`` (records with the time their file landed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STATUS_COUNTERS = (
    "num_bikes_available",
    "num_ebikes_available",
    "num_bikes_disabled",
    "num_docks_available",
    "num_docks_disabled",
)
STATUS_FLAGS = ("is_installed", "is_renting", "is_returning")

RAW_STATUS_SCHEMA = T.StructType(
    [T.StructField("captured_at", T.TimestampType()), T.StructField("station_id", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in STATUS_COUNTERS + STATUS_FLAGS]
    + [
        T.StructField("last_reported", T.LongType()),
        T.StructField("_rescued_data", T.StringType()),
        T.StructField("_source_file", T.StringType()),
        T.StructField("_ingested_at", T.TimestampType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("capacity", T.LongType()),
        T.StructField("region_id", T.StringType()),
        T.StructField("station_type", T.StringType()),
        T.StructField("has_kiosk", T.BooleanType()),
        T.StructField("_ingested_at", T.TimestampType()),
    ]
)

REGION_SCHEMA = T.StructType(
    [
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("region_id", T.StringType()),
        T.StructField("region_name", T.StringType()),
        T.StructField("_ingested_at", T.TimestampType()),
    ]
)

FEED_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("captured_at", T.StringType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("last_updated", T.LongType()),
        T.StructField("ttl", T.LongType()),
        T.StructField("record", T.StringType()),
    ]
)

LANDING_DAY_SCHEMA = T.StructType([*FEED_RECORD_SCHEMA.fields, T.StructField("landed_at", T.TimestampType())])

STATUS_RAW = "station_status_raw"
CATALOG_CAPTURES = "station_information_captures"
REGION_CAPTURES = "region_captures"
FEED_RECORDS = "feed_records"
LANDING_DAYS = "landing_days"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Read one landed table with its declared schema (columns in declared order)."""
    return spark.read.schema(schema).parquet(table_path(source_dir, name))


def status_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, STATUS_RAW, RAW_STATUS_SCHEMA)


def catalog_captures(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, CATALOG_CAPTURES, CATALOG_SCHEMA)


def region_captures(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, REGION_CAPTURES, REGION_SCHEMA)


def feed_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, FEED_RECORDS, FEED_RECORD_SCHEMA)


def landing_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, LANDING_DAYS, LANDING_DAY_SCHEMA)
