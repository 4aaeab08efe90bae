"""Session settings and the shared working folder.

Jobs write their tables under the folder the cluster names in
``spark.checkpoint.dir`` (shared storage that survives executor loss). The
folder is read from the session, never invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """All capture, report and load times are UTC instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


# Bytes of a stored table that one task reads at most. A status row takes some 7 bytes in a
# well-packed file and 300 in memory, so a task of Spark's usual 128 MB would sort or buffer gigabytes.
SCAN_BYTES = 8 << 20


def use_small_scans(spark: SparkSession) -> None:
    """Let each task read at most ``SCAN_BYTES`` of the stored tables; a lower setting stays."""
    name = "spark.sql.files.maxPartitionBytes"
    size = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(name))
    if size > SCAN_BYTES:
        spark.conf.set(name, str(SCAN_BYTES))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object store prefix) before running dockflow jobs"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the shared folder for ``DataFrame.checkpoint`` if not yet done."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    ensure_checkpoint_dir(spark)
    return f"{shared_dir(spark)}/dockflow/{label}-{uuid.uuid4().hex[:12]}"
