"""Loading a landing day of status files onto an existing raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.plans.refresh import incremental_refresh, read_keyed
from dockflow.plans.status import SILVER_COLUMNS, time_ordered_status
from dockflow.sources import sinks
from dockflow.sources.feed import VEHICLE_TYPES_FIELD, VEHICLE_TYPES_TYPE, parse_status_documents
from dockflow.sources.tables import RAW_STATUS_SCHEMA
from dockflow.streaming.ingest import read_documents


def landed_status_rows(
    spark: SparkSession, landing_status_dir: str, vehicle_types: bool = False
) -> DataFrame:
    """Raw rows from every landed status file (batch), without load time.

    With ``vehicle_types``, the known record schema also holds the list of
    vehicle types available, kept as a typed column instead of being rescued.
    """
    extra = {VEHICLE_TYPES_FIELD: VEHICLE_TYPES_TYPE} if vehicle_types else None
    return parse_status_documents(read_documents(spark, landing_status_dir), extra_fields=extra)


def append_after_existing(spark: SparkSession, raw_path: str, rows: DataFrame) -> int:
    """Append ``rows`` to the raw table with a load time later than every stored one.

    New columns are added to the table schema; older rows read NULL.
    """
    newest = sinks.read_table(spark, raw_path).agg(F.max("_ingested_at").alias("m")).first()["m"]
    load_time = F.current_timestamp()
    if newest is not None:
        load_time = F.greatest(load_time, F.lit(newest).cast("timestamp") + F.expr("INTERVAL 1 SECOND"))
    stamped = rows.withColumn("_ingested_at", load_time)
    ordered = stamped.select(
        *RAW_STATUS_SCHEMA.fieldNames(), *[c for c in stamped.columns if c not in RAW_STATUS_SCHEMA.fieldNames()]
    )
    return sinks.append_table(ordered, raw_path)


def evolve_raw_table(spark: SparkSession, raw_path: str, landing_status_dir: str) -> DataFrame:
    """Append the landing day, adding the vehicle types column; return the raw table."""
    append_after_existing(spark, raw_path, landed_status_rows(spark, landing_status_dir, vehicle_types=True))
    raw = sinks.read_table(spark, raw_path)
    return raw.select(*RAW_STATUS_SCHEMA.fieldNames(), *[c for c in raw.columns if c not in RAW_STATUS_SCHEMA.fieldNames()])


def landing_day_refresh(
    spark: SparkSession, raw_path: str, landing_status_dir: str, silver_path: str
) -> DataFrame:
    """Clean status built over the raw table, then the landing day appended and one refresh."""
    incremental_refresh(spark, sinks.read_table(spark, raw_path, RAW_STATUS_SCHEMA), silver_path, time_ordered_status, clustered=True)
    append_after_existing(spark, raw_path, landed_status_rows(spark, landing_status_dir))
    incremental_refresh(spark, sinks.read_table(spark, raw_path, RAW_STATUS_SCHEMA), silver_path, time_ordered_status, clustered=True)
    return read_keyed(spark, silver_path, SILVER_COLUMNS)
