"""Build the station tables from a source folder, lazily or into table folders.

``StationTables`` composes the whole chain (clean status, event log, history,
dimensions, facts, hourly table, scorecard). Lazily, each table is a Catalyst
plan over the raw tables. With ``materialize(root)``, each is written once as
a Parquet table under ``root`` and read back, which cuts lineage and lets the
checks and marts scan files instead of recomputing the chain.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dockflow.plans import catalog, marts, status
from dockflow.sources import sinks
from dockflow.sources import tables as src

# Time-laid-out tables (hourly partitions, sorted by capture time) and their own columns.
TIME_LAYOUT = {
    "silver_station_status": status.SILVER_COLUMNS,
    "silver_station_events": status.EVENT_COLUMNS,
    "fct_station_availability": marts.FACT_COLUMNS,
}

BUILT_TABLES = (
    "silver_station_status",
    "silver_station_events",
    "snap_station_information",
    "dim_region",
    "dim_station",
    "fct_station_availability",
    "agg_system_hourly",
    "mart_station_health",
)


class StationTables:
    """The station tables of one source folder."""

    def __init__(
        self,
        spark: SparkSession,
        raw: DataFrame,
        catalog_captures: DataFrame,
        region_captures: DataFrame,
    ):
        self.spark = spark
        self.raw = raw
        self.catalog_captures = catalog_captures
        self.region_captures = region_captures

    @classmethod
    def from_source(cls, spark: SparkSession, source_dir: str) -> "StationTables":
        return cls(
            spark,
            src.status_raw(spark, source_dir),
            src.catalog_captures(spark, source_dir),
            src.region_captures(spark, source_dir),
        )

    @cached_property
    def silver(self) -> DataFrame:
        return status.silver_station_status(self.raw)

    def silver_for_write(self) -> DataFrame:
        """Clean status range-clustered by capture date and time, ready to write."""
        return status.silver_station_status(self.raw, date_clustered=True)

    @cached_property
    def events(self) -> DataFrame:
        return status.station_events(self.raw)

    @cached_property
    def history(self) -> DataFrame:
        return catalog.station_history(self.catalog_captures)

    @cached_property
    def regions(self) -> DataFrame:
        return catalog.newest_regions(self.region_captures)

    @cached_property
    def dim_region(self) -> DataFrame:
        return catalog.dim_region(self.region_captures)

    @cached_property
    def dim_station(self) -> DataFrame:
        return catalog.dim_station(self.history, self.regions)

    @cached_property
    def facts(self) -> DataFrame:
        return marts.fct_station_availability(self.silver, self.dim_station)

    @cached_property
    def hourly(self) -> DataFrame:
        return marts.agg_system_hourly(self.facts)

    @cached_property
    def health(self) -> DataFrame:
        return marts.mart_station_health(self.facts, self.dim_station)

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "silver_station_status": self.silver,
            "silver_station_events": self.events,
            "snap_station_information": self.history,
            "dim_region": self.dim_region,
            "dim_station": self.dim_station,
            "fct_station_availability": self.facts,
            "agg_system_hourly": self.hourly,
            "mart_station_health": self.health,
        }


def write_built_table(
    spark: SparkSession, df: DataFrame, root: str, name: str, clustered: bool = False
) -> DataFrame:
    """Write one built table under ``root`` and return it read back (same columns)."""
    path = f"{root}/{name}"
    if name in TIME_LAYOUT:
        own = TIME_LAYOUT[name]
        columns = [*own, *[c for c in df.columns if c not in own and c not in sinks.TIME_PARTITIONS]]
        sinks.write_time_clustered(df, path, "captured_at", clustered=clustered)
    else:
        columns = df.columns
        sinks.replace_table(df, path)
    return read_built_table(spark, root, name, columns)


def read_built_table(spark: SparkSession, root: str, name: str, columns: list[str]) -> DataFrame:
    """Read a built table, keeping only its own columns (not the date partition)."""
    df = sinks.read_table(spark, f"{root}/{name}")
    return df.select(*columns)


def materialize(tables: StationTables, root: str, names=BUILT_TABLES) -> dict[str, DataFrame]:
    """Write the requested tables and what they depend on, each read back once written.

    Downstream tables read their written upstream tables, so the chain is
    computed once and every check or mart scans files.
    """
    spark = tables.spark
    want = set(names)
    need_facts = bool(want & {"fct_station_availability", "agg_system_hourly", "mart_station_health"})
    need_dim = need_facts or bool(want & {"dim_station", "snap_station_information"})
    out: dict[str, DataFrame] = {}

    def write(name: str, attr: str | None = None) -> None:
        df = getattr(tables, attr) if attr else None
        out[name] = write_built_table(spark, df, root, name)
        if attr:
            tables.__dict__[attr] = out[name]

    if "silver_station_status" in want:
        out["silver_station_status"] = write_built_table(
            spark, tables.silver_for_write(), root, "silver_station_status", clustered=True
        )
        tables.__dict__["silver"] = out["silver_station_status"]
    elif need_facts:
        # Facts only: feed them the range-clustered clean status directly
        # instead of writing and re-reading it.
        tables.__dict__["silver"] = tables.silver_for_write()
    if "silver_station_events" in want:
        write("silver_station_events", "events")
    if need_dim:
        write("snap_station_information", "history")
        write("dim_station", "dim_station")
    if "dim_region" in want:
        write("dim_region", "dim_region")
    if need_facts:
        # Clean status was just written range-clustered on capture time and the
        # version join is map-side, so fact rows arrive time-clustered already.
        out["fct_station_availability"] = write_built_table(
            spark, tables.facts, root, "fct_station_availability", clustered=True
        )
        tables.__dict__["facts"] = out["fct_station_availability"]
    if "agg_system_hourly" in want:
        write("agg_system_hourly", "hourly")
    if "mart_station_health" in want:
        write("mart_station_health", "health")
    return {k: v for k, v in out.items() if k in want}
