"""Running maxima over a whole table without a window that one task must hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def running_max(
    rows: DataFrame, value: str, at: str, name: str, then: tuple[str | Column, ...] = (), own: bool = True
) -> DataFrame:
    """``rows`` with column ``name``: the greatest whole number ``value`` of all rows up to each one.

    Rows are ordered by the timestamp ``at`` (never NULL), then by ``then``. With
    ``own`` false the row itself does not count, and the first one gets NULL. The
    maximum is taken within each day and then carried over from earlier days, of
    which only one value a day reaches the Spark driver.
    """
    dated = rows.withColumn("_day", F.to_date(at))
    carried, so_far = [], None
    for row in sorted(dated.groupBy("_day").agg(F.max(value).alias("most")).collect(), key=lambda r: r["_day"]):
        carried.append((row["_day"], so_far))
        so_far = max((x for x in (so_far, row["most"]) if x is not None), default=None)
    schema = T.StructType([T.StructField("_day", T.DateType()), T.StructField("_carried", T.LongType())])
    before = rows.sparkSession.createDataFrame(carried, schema)
    within = Window.partitionBy("_day").orderBy(at, *then).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    joined = dated.withColumn(name, F.max(value).over(within)).join(F.broadcast(before), "_day")
    return joined.withColumn(name, F.greatest(name, "_carried")).drop("_day", "_carried")
