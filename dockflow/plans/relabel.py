"""The event log in a lasting place: kept current by a stream, and rebuilt when its labelling rule changes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions import event_type
from dockflow.plans.status import station_events
from dockflow.sources import sinks
from dockflow.sources.generations import TableHome
from dockflow.sources.tables import RAW_STATUS_SCHEMA
from dockflow.streaming.ingest import StreamTable, append_stream, stream_table


def demand_first_event_type(installed: Column, renting: Column, returning: Column) -> Column:
    """The former labelling rule: it asks for bikes and docks before service, and so files failures as demand."""
    return (
        F.when(F.col("num_bikes_available") == 0, F.lit("NO_BIKES"))
        .when(F.col("num_docks_available") == 0, F.lit("NO_DOCKS"))
        .otherwise(event_type(installed, renting, returning))
    )


class EventLog:
    """The event log of the raw table at ``raw_path``, kept under ``root`` together with its stream's checkpoint."""

    def __init__(self, spark: SparkSession, raw_path: str, root: str):
        self.spark, self.raw_path = spark, raw_path
        self.home = TableHome(spark, root)

    def _stream(self, folder: str, label: Callable[..., Column]) -> None:
        raw = stream_table(self.spark, self.raw_path, RAW_STATUS_SCHEMA)
        # Identifies the content of the raw row, so that two logs of the same rows can be compared.
        source_row = F.xxhash64(*RAW_STATUS_SCHEMA.fieldNames()).alias("source_row")
        append_stream(station_events(raw, label, [source_row]), StreamTable.under(folder))

    def rebuild(self, label: Callable[..., Column] = event_type) -> None:
        """Label every raw row anew; the new log and its checkpoint replace the current ones in one step."""
        self.home.replace(lambda folder: self._stream(folder, label))

    def refresh(self, label: Callable[..., Column] = event_type) -> None:
        """Append the events of raw rows that arrived since the last run."""
        folder = self.home.current()
        if folder:
            self._stream(folder, label)
        else:
            self.rebuild(label)

    @property
    def events(self) -> DataFrame:
        """The current log. It stays readable after a later rebuild."""
        return sinks.read_table(self.spark, StreamTable.under(self.home.current()).table)


def label_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per station, how many events have each pair of labels in two logs of the same raw rows.

    Rows with equal content have equal labels, so they are counted before the logs meet.
    """
    row = ["captured_at", "_ingested_at", "source_row"]
    before = old.groupBy("station_id", *row, F.col("event_type").alias("old_event_type")).agg(F.count("*").alias("rows"))
    after = new.select(*row, F.col("event_type").alias("new_event_type")).distinct()
    return before.join(after, row).groupBy("station_id", "old_event_type", "new_event_type").agg(F.sum("rows").alias("events"))
