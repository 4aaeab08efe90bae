"""Small numbers packed into one, so that rows take less room while they are shuffled."""

from __future__ import annotations

from functools import reduce
from operator import add, and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACKED = "_packed"


def pack_small(df: DataFrame, bits: dict[str, int]) -> DataFrame:
    """``df`` with the integer columns in ``bits`` packed into one long, each in so many bits (63 in all at most).

    A shuffled row spends eight bytes on every number, which compress poorly. Rows
    with a NULL, a negative or a larger value keep all their numbers as they are.
    The packed number comes last. :func:`unpack_small` restores the columns.
    """
    fits = reduce(and_, [F.col(c).between(0, (1 << n) - 1) for c, n in bits.items()])
    places = _places(bits)
    whole = reduce(add, [F.shiftleft(F.col(c).cast("long"), places[c]) for c in bits])
    kept = [F.when(~F.coalesce(fits, F.lit(False)), F.col(c)).alias(c) if c in bits else F.col(f"`{c}`") for c in df.columns]
    return df.select(*kept, F.when(fits, whole).alias(PACKED))


def unpack_small(df: DataFrame, bits: dict[str, int]) -> DataFrame:
    """The rows that :func:`pack_small` was given, with the same columns and types."""
    places = _places(bits)

    def restored(c: str):
        value = F.shiftrightunsigned(PACKED, places[c]).bitwiseAND(F.lit((1 << bits[c]) - 1))
        return F.coalesce(value.cast(df.schema[c].dataType), F.col(c)).alias(c)

    return df.select(*[restored(c) if c in bits else F.col(f"`{c}`") for c in df.columns if c != PACKED])


def _places(bits: dict[str, int]) -> dict[str, int]:
    """The lowest bit of each column."""
    widths = list(bits.values())
    return {c: sum(widths[:i]) for i, c in enumerate(bits)}
