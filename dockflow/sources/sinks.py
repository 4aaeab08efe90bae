"""Table writes: replace, time-clustered layout, keyed upsert, schema evolution.

Tables are Parquet folders. Keyed time series are partitioned by the UTC date
of their capture time, or by date and hour, and sorted by it inside files, so
a recent time range reads, and a lookback upsert rewrites, only the partitions
it touches. ``spark.dockflow.layout.granularity`` chooses: ``day`` (default)
keeps files large for a single system's feed; ``hour`` suits large
installations, where one day is too much to rewrite on every hourly refresh. Writes that replace data first materialize their input
in a folder of the shared storage, cutting lineage to the files
they are about to overwrite.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.operators.joins import null_safe_condition
from dockflow.session import new_workspace


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished batch write or a streaming sink log."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    return any(
        fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{marker}"))
        for marker in ("_SUCCESS", "_spark_metadata")
    )


def has_no_files(error: AnalysisException) -> bool:
    """True when a read failed only because the folder holds no data file, as after a build without rows."""
    return error.getCondition() == "UNABLE_TO_INFER_SCHEMA"


def read_table(
    spark: SparkSession, path: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read a table folder, merging schemas so columns added later read NULL.

    With ``schema`` given, a table that does not exist yet reads as empty. A
    table that exists but cannot be read is an error.
    """
    if schema is not None and not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read.option("mergeSchema", "true")
    if schema is not None:
        try:
            df = reader.parquet(path)
        except AnalysisException as error:
            if not has_no_files(error):
                raise
            return spark.createDataFrame([], schema)
        return df.select(
            *[
                (F.col(f.name) if f.name in df.columns else F.lit(None))
                .cast(f.dataType)
                .alias(f.name)
                for f in schema.fields
            ],
            *[c for c in df.columns if c not in schema.fieldNames()],
        )
    return reader.parquet(path)


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    clustered: bool = False,
) -> int:
    """Replace the table's rows and schema; return the number of rows written.

    The count is observed during the write itself, not by a second pass. With
    ``cluster_by``, rows are range-partitioned and sorted on those columns so
    each file covers a narrow time range and each date folder gets few files;
    ``clustered`` says the input is already range-partitioned that way, so
    only the (usually already satisfied) sort remains.
    """
    obs = Observation("written")
    if cluster_by:
        if not clustered:
            df = df.repartitionByRange(*cluster_by)
        df = df.sortWithinPartitions(*cluster_by)
    # Counted behind the range shuffle, whose sampling reads its input once more.
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get.get("rows", 0))


# Partition columns a keyed time series may use, derived from the capture time.
TIME_PARTITIONS = ("capture_date", "capture_hour")
GRANULARITY_CONF = "spark.dockflow.layout.granularity"


def time_partitions(spark: SparkSession) -> tuple[str, ...]:
    """Partition columns for new keyed tables: by day (default) or by day and hour."""
    granularity = (spark.conf.get(GRANULARITY_CONF, "day") or "day").lower()
    if granularity not in ("day", "hour"):
        raise ValueError(f"{GRANULARITY_CONF} must be day or hour, not {granularity!r}")
    return TIME_PARTITIONS if granularity == "hour" else TIME_PARTITIONS[:1]


def table_time_partitions(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The time partition columns an existing table was written with."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/capture_date=*/capture_hour=*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern)
    return TIME_PARTITIONS if found is not None and len(found) > 0 else TIME_PARTITIONS[:1]


def stored_days(table: DataFrame) -> dict[str, list[str]]:
    """The capture dates of a stored table, each with the names of its files; no file is read."""
    days: dict[str, list[str]] = {}
    for path in table.inputFiles():
        found = re.search(r"/capture_date=([^/]+)/", path)
        if found:
            days.setdefault(found[1], []).append(path.rpartition("/")[2])
    return days


def with_time_partitions(df: DataFrame, ts: str, parts: Sequence[str] = TIME_PARTITIONS) -> DataFrame:
    """Add the UTC date (and hour) of ``ts`` when missing (the session zone must be UTC)."""
    if "capture_date" in parts and "capture_date" not in df.columns:
        df = df.withColumn("capture_date", F.to_date(ts))
    if "capture_hour" in parts and "capture_hour" not in df.columns:
        df = df.withColumn("capture_hour", F.hour(ts))
    return df


def write_time_clustered(
    df: DataFrame, path: str, ts: str, clustered: bool = False, parts: Sequence[str] | None = None
) -> int:
    """Replace a keyed time series laid out by UTC date (and hour) of ``ts``, sorted by ``ts``."""
    parts = list(parts if parts is not None else time_partitions(df.sparkSession))
    df = with_time_partitions(df, ts, parts)
    return replace_table(df, path, partition_by=parts, cluster_by=[*parts, ts], clustered=clustered)


def append_table(df: DataFrame, path: str) -> int:
    """Append rows to a table, adding new columns (older files read NULL)."""
    obs = Observation("appended")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
    return int(obs.get.get("rows", 0))


def evolve_schema(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Union by name; columns new in ``updates`` are appended, older rows read NULL."""
    return target.unionByName(updates, allowMissingColumns=True)


def staged(rows: DataFrame) -> DataFrame:
    """``rows`` written to a new folder of the shared checkpoint folder and read back.

    As columns they take about a quarter of the room of a checkpoint.
    """
    path = f"{new_workspace(rows.sparkSession, 'staged')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def upsert(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keys: Sequence[str],
    ts: str,
    clustered: bool = False,
) -> int:
    """Replace rows matching ``keys``, insert new keys, delete nothing.

    The table is partitioned by the date (and hour) of ``ts``, which is part
    of the key, so a row never changes partition. Only the partitions present
    in ``updates`` are read and rewritten (dynamic partition overwrite);
    untouched rows of those partitions are carried over. The table's existing
    layout is kept. Partitions that the table lacks are written from the
    updates as they are, without another shuffle if these are ``clustered``
    by ``ts``. Key comparison is NULL-safe. Applying
    the same updates twice leaves the table unchanged. Returns the number of
    update rows applied. Assumes a single writer; recover a broken table with a
    full refresh.
    """
    exists = table_exists(spark, path)
    parts = list(table_time_partitions(spark, path) if exists else time_partitions(spark))
    new = staged(with_time_partitions(updates, ts, parts))
    touched = new.select(*parts).distinct().collect()
    if not touched:
        return 0
    if not exists:
        return replace_table(new, path, partition_by=parts, cluster_by=[*parts, ts])
    # One flat IN over partition values (not a chain of ORs), so a run that
    # touches many partitions still prunes to exactly those.
    key = F.concat_ws("/", *[F.col(c).cast("string") for c in parts])
    wanted = sorted({"/".join(str(v) for v in row) for row in touched})
    days = sorted({row[0] for row in touched})
    existing = read_table(spark, path).where(F.col("capture_date").isin(days) & key.isin(wanted))
    held = {"/".join(str(v) for v in row) for row in existing.select(*parts).distinct().collect()}
    also = [k for k in keys if k != ts]
    # Partitions already held go first: if a run ends between the writes, the next one still finds the new days to be missing.
    if held:
        shared = new.where(key.isin(sorted(held)))
        kept = existing.join(shared, null_safe_condition(existing, shared, keys), "left_anti")
        merged = staged(evolve_schema(kept, shared.select(*shared.columns)))
        _overwrite_partitions(merged, path, parts, ts, also)
    if len(held) < len(wanted):
        _overwrite_partitions(new.where(F.coalesce(~key.isin(sorted(held)), F.lit(True))), path, parts, ts, also, clustered)
    return new.count()


def replace_partitions(rows: DataFrame, path: str, ts: str) -> None:
    """Replace the time partitions of an existing table that ``rows`` fall in, each as a whole.

    ``rows`` must not be read from the table itself; other partitions stay as they are.
    """
    parts = list(table_time_partitions(rows.sparkSession, path))
    _overwrite_partitions(with_time_partitions(rows, ts, parts), path, parts, ts)


def _overwrite_partitions(rows: DataFrame, path: str, parts: Sequence[str], ts: str, also: Sequence[str] = (), clustered: bool = False) -> None:
    (
        (rows if clustered else rows.repartitionByRange(*parts, ts, *also))
        .sortWithinPartitions(*parts, ts)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )
