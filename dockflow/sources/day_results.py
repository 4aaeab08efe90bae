"""Results stored per day of a keyed time series, recomputed only for days that changed.

A refresh rewrites a few days of a table. What is derived per day (sums, check
results) is stored with a hash of the names of the day's files. Spark gives every
file that it writes a new name, so the hash tells whether a day has changed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.sources import sinks


def changed_days(spark: SparkSession, table: DataFrame, path: str) -> dict[str, str]:
    """Days of a stored ``table`` whose results at ``path`` are missing or out of date, with their files' hash."""
    stored = {}
    if sinks.table_exists(spark, path):
        rows = sinks.read_table(spark, path).groupBy("capture_date").agg(F.first("files").alias("files")).collect()
        stored = {str(r["capture_date"]): r["files"] for r in rows}
    current = {day: hashlib.sha256("/".join(sorted(files)).encode()).hexdigest() for day, files in sinks.stored_days(table).items()}
    return {day: files for day, files in current.items() if stored.get(day) != files}


def refresh_days(spark: SparkSession, table_path: str, path: str, derive: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Bring the results at ``path`` up to date with the table at ``table_path``; return those of all days.

    ``derive`` turns rows of the table into results with a ``capture_date``, at
    least one for every day. Only changed days are read and rewritten. A table
    never loses a day, except when it is replaced together with its results.
    """
    table = sinks.read_table(spark, table_path)
    changed = changed_days(spark, table, path)
    if changed:
        files = spark.createDataFrame(list(changed.items()), "_day string, files string")
        chosen = table.where(F.col("capture_date").cast("date").isin([F.lit(d).cast("date") for d in changed]))
        rows = derive(chosen).join(F.broadcast(files), F.col("capture_date").cast("string") == F.col("_day")).drop("_day")
        writer = rows.repartition("capture_date").write.partitionBy("capture_date")
        if sinks.table_exists(spark, path):
            writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.parquet(path)
    return sinks.read_table(spark, path)
