"""Files that tasks write and read themselves, outside Spark's own readers and writers."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Storage schemes as Hadoop names them, and as Arrow's file systems do.
ARROW_SCHEMES = {"file": "file", "hdfs": "hdfs", "viewfs": "viewfs", "s3a": "s3", "s3": "s3", "gs": "gs", "abfs": "abfs", "abfss": "abfss"}


def task_uri(spark: SparkSession, path: str) -> str:
    """``path`` as a full address that tasks on any machine can open.

    A path without a scheme belongs to the cluster's default file system, not
    to the disk of the machine that happens to run a task. Raises ``ValueError``
    for storage that tasks cannot open.
    """
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(target).toUri()
    scheme = uri.getScheme()
    if scheme not in ARROW_SCHEMES:
        raise ValueError(f"tasks cannot write files to {scheme}:// storage: {path}")
    return f"{ARROW_SCHEMES[scheme]}://{uri.getAuthority() or ''}{uri.getPath()}"


def write_file(uri: str, content: bytes) -> None:
    """Write one file, with the folders above it."""
    from pyarrow import fs

    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    with system.open_output_stream(path) as out:
        out.write(content)


def read_file(uri: str) -> bytes:
    from pyarrow import fs

    system, path = fs.FileSystem.from_uri(uri)
    with system.open_input_stream(path) as file:
        return file.read()
