"""Helpers shared by the vector operators: whole-number vectors, exact distances, stored tables."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Components stay below this size, so that squared distances of up to 64 components fit 64 bits.
LARGEST = 1 << 27


def whole_vectors(rows: DataFrame, vector_col: str, scale: int) -> DataFrame:
    """``rows`` with ``vector_col`` replaced by floor(``scale`` * component), as ints.

    Rows whose vector is null, or has a null or non-finite component, are left
    out. A component that reaches ``LARGEST`` stops the job.
    """
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(vector_col, lambda x: F.abs(x.cast("double") * scale) < LARGEST)
    checked = F.when(fits, whole).otherwise(F.raise_error(F.lit(f"{vector_col} has a component too large to compare exactly")))
    return rows.where(F.col(vector_col).isNotNull() & sound).withColumn(vector_col, checked.cast("array<int>"))


def stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written to a new folder at ``path`` and read from there."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def drop_stored(rows: DataFrame, path: str) -> None:
    """Delete a folder that :func:`stored` wrote, once nothing reads it any more."""
    target = rows.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(rows.sparkSession._jsc.hadoopConfiguration()).delete(target, True)


def matrix(batch: pa.RecordBatch, column: str, width: int, kind: type = np.int64) -> np.ndarray:
    """A list column as an array with one row per list; every list has ``width`` values."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(-1, width)


def lists(values: np.ndarray) -> pa.ListArray:
    """The rows of a two-dimensional array as a list column."""
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(values).reshape(-1)))


def squared_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of each row of ``a`` to the same row of ``b``, or to the one row ``b``."""
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


def digest(values: np.ndarray) -> str:
    """SHA-256 of whole numbers in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, values.reshape(-1).tolist())).encode()).hexdigest()
