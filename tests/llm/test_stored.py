"""Derived tables that are stored keep no shuffle files behind them."""

from __future__ import annotations

import time

from dockflow.llm.common import SHUFFLE_CLEANUP, stored


def shuffle_files(spark) -> int:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return files.mkString(" ").count("shuffle_")


def test_stored_rows_outlive_their_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP)
    rows = stored(spark.range(1000).selectExpr("id % 7 k", "struct(id, null n) s").groupBy("k").agg({"k": "count"}).withColumnRenamed("count(k)", "n"))
    for _ in range(40):
        if shuffle_files(spark) <= before:
            break
        time.sleep(0.25)
    assert shuffle_files(spark) <= before
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
    assert sum(r["n"] for r in rows.collect()) == 1000
    assert stored(rows.where("k < 0")).count() == 0
