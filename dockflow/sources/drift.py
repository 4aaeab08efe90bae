"""Which record fields of a feed drifted: unknown names and wrongly typed values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.sources.feed import json_type_ok, known_status_fields
from dockflow.sources.landing import stamp_instant


def drift_fields(records: DataFrame) -> DataFrame:
    """Per document and field: 'unknown' names and known names holding another JSON type.

    ``records`` are feed record rows of one feed (``captured_at`` text,
    ``record`` JSON). Only top-level record fields count, names compare
    exactly, and null values or missing fields are neither. ``records``
    counts the document's records showing the field. Exploding each record's
    own fields keeps every row the size of one record; the grouping is by
    (document, field), whose partial aggregation bounds the shuffle.
    """
    known = known_status_fields()
    entries = records.where(F.col("record").isNotNull()).select(
        stamp_instant("captured_at").alias("captured_at"),
        F.explode(F.try_variant_get(F.parse_json("record"), "$", "map<string,variant>")).alias("field", "value"),
    )
    kind = F.when(~F.col("field").isin(*known), F.lit("unknown")).when(
        ~json_type_ok(F.col("field"), F.schema_of_variant("value")), F.lit("wrong_type")
    )
    return (
        entries.select("captured_at", "field", kind.alias("kind"))
        .where(F.col("kind").isNotNull())
        .groupBy("captured_at", "field", "kind")
        .agg(F.count(F.lit(1)).alias("records"))
    )
