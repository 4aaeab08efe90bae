"""Unknown members that keep dimension joins total."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_unknown_member(dim: DataFrame, values: dict[str, Any]) -> DataFrame:
    """Append one sentinel row; columns not in ``values`` are typed NULLs."""
    row = dim.sparkSession.range(1).select(
        *[
            F.lit(values.get(f.name)).cast(f.dataType).alias(f.name)
            for f in dim.schema.fields
        ]
    )
    return dim.unionByName(row)
