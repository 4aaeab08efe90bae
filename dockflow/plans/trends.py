"""Trend and operations views: daily station availability and load latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.plans.marts import _rate_aggregates, _rates


def station_daily_availability(facts: DataFrame) -> DataFrame:
    """Per station and UTC day: observations and the downtime, empty and full rates.

    The daily counterpart of the scorecard, to see when a station broke or
    started running empty. Rates follow the scorecard's rules (exact,
    half-up to 4 places; NULL empty and full rates without operational
    observations). Grouped by (station, day), every aggregate combines
    map-side, so the busiest station is split across days and tasks.
    """
    daily = facts.groupBy("station_id", "capture_date").agg(
        *_rate_aggregates(),
        F.min("captured_at").alias("first_capture"),
        F.max("captured_at").alias("last_capture"),
    )
    return daily.select(
        "station_id",
        "capture_date",
        "observations",
        "operational_observations",
        *_rates(),
        "first_capture",
        "last_capture",
    )


def load_latency(raw: DataFrame) -> DataFrame:
    """Per load batch: rows loaded, the capture window they cover and how late they came.

    ``max_delay_minutes`` is the load time minus the oldest capture in the
    batch; ``late_rows`` counts rows loaded more than two hours after their
    capture, which the three-hour lookback of the next refresh may miss.
    Replays and outages show up as batches with a large delay.
    """
    delay_min = (F.unix_micros("_ingested_at") - F.unix_micros("captured_at")) / F.lit(60_000_000.0)
    return raw.groupBy("_ingested_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("captured_at").alias("captures"),
        F.min("captured_at").alias("oldest_capture"),
        F.max("captured_at").alias("newest_capture"),
        F.max(delay_min).alias("max_delay_minutes"),
        F.count_if(delay_min > F.lit(120.0)).alias("late_rows"),
    ).select(
        F.col("_ingested_at").alias("ingested_at"),
        "rows",
        "captures",
        "oldest_capture",
        "newest_capture",
        "max_delay_minutes",
        "late_rows",
    )


def outage_episodes(facts: DataFrame) -> DataFrame:
    """Runs of consecutive captures in which a station was not operational.

    One row per station and episode: ``started_at`` and ``ended_at`` are the
    first and last non-operational captures of the run, ``recovered_at`` the
    next operational capture (NULL while the outage lasts), ``observations``
    the captures in the run and ``duration_minutes`` the time from start to
    recovery (or to the last capture when still down). A NULL state counts as
    down, as in the downtime rate; a NULL station id is one station.

    Islands are found in two levels so no station's full history sits in one
    task: first within each (station, hour) with a window, collapsing runs to
    hourly segments; then across hours with a window over those segments,
    whose count per station is bounded by hours and state changes, not rows.
    """
    from pyspark.sql import Window

    down = F.coalesce(~F.col("is_operational"), F.lit(True))
    rows = facts.select(
        "station_id", "captured_at", down.alias("down"), F.date_trunc("hour", "captured_at").alias("_hour")
    )
    in_hour = Window.partitionBy("station_id", "_hour").orderBy("captured_at")
    rows = rows.withColumn(
        "_change", F.coalesce(F.lag("down").over(in_hour) != F.col("down"), F.lit(True)).cast("int")
    ).withColumn("_seg", F.sum("_change").over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))
    segments = rows.groupBy("station_id", "_hour", "_seg").agg(
        F.first("down").alias("down"),
        F.min("captured_at").alias("first_at"),
        F.max("captured_at").alias("last_at"),
        F.count(F.lit(1)).alias("n"),
    )
    across = Window.partitionBy("station_id").orderBy("first_at")
    segments = (
        segments.withColumn("_next_at", F.lead("first_at").over(across))
        .withColumn("_change", F.coalesce(F.lag("down").over(across) != F.col("down"), F.lit(True)).cast("int"))
        .withColumn("_episode", F.sum("_change").over(across.rowsBetween(Window.unboundedPreceding, 0)))
    )
    episodes = (
        segments.where("down")
        .groupBy("station_id", "_episode")
        .agg(
            F.min("first_at").alias("started_at"),
            F.max("last_at").alias("ended_at"),
            F.max_by("_next_at", "first_at").alias("recovered_at"),
            F.sum("n").alias("observations"),
        )
    )
    end = F.coalesce("recovered_at", "ended_at")
    return episodes.select(
        "station_id",
        "started_at",
        "ended_at",
        "recovered_at",
        F.col("observations").cast("long").alias("observations"),
        ((F.unix_micros(end) - F.unix_micros("started_at")) / F.lit(60_000_000.0)).alias("duration_minutes"),
    )
