"""Exact rates and the station health label.

Rates are exact quotients rounded half-up. Dividing two doubles and rounding
gives the wrong answer on ties (57 / 800 = 0.07125 is stored as 0.0712499...),
so quotients are taken in decimal arithmetic, where Spark's division keeps 18
fractional digits and ``round`` is half-up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Health labels in the order their conditions are tested.
HEALTH_STATUSES = (
    "CHRONIC_OUTAGE",
    "CHRONICALLY_EMPTY",
    "CHRONICALLY_FULL",
    "EPISODICALLY_EMPTY",
    "EPISODICALLY_FULL",
    "HEALTHY",
)

CHRONIC_THRESHOLD = 0.5
EPISODIC_THRESHOLD = 0.15


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_half_up(num: str | Column, den: str | Column, places: int) -> Column:
    """``num / den`` as an exact quotient rounded half-up to ``places`` digits.

    Integer-valued inputs only. NULL when either side is NULL or ``den`` is 0.
    """
    n = _col(num).cast("decimal(20,0)")
    d = F.nullif(_col(den), F.lit(0)).cast("decimal(20,0)")
    return F.round(n / d, places).cast("double")


def rate_ticks(rate: str | Column, places: int = 4) -> Column:
    """A rate already rounded to ``places`` digits as an exact integer count of units.

    Summing ticks instead of doubles keeps means of rounded rates exact and
    independent of summation order.
    """
    return F.round(_col(rate) * F.lit(10**places)).cast("long")


def mean_of_rounded(rate: str | Column, places: int = 4) -> tuple[Column, Column]:
    """Aggregates (sum of ticks, count) whose ratio is the exact mean of ``rate``."""
    return F.sum(rate_ticks(rate, places)), F.count(_col(rate))


def mean_half_up(tick_sum: str | Column, count: str | Column, places: int = 4) -> Column:
    """Mean of rounded rates from their tick sum and count, rounded half-up."""
    return ratio_half_up(_col(tick_sum), _col(count) * F.lit(10**places), places)


def health_status(
    downtime: str | Column = "downtime_rate",
    empty: str | Column = "empty_rate",
    full: str | Column = "full_rate",
    chronic: float = CHRONIC_THRESHOLD,
    episodic: float = EPISODIC_THRESHOLD,
) -> Column:
    """First true of six conditions on the rounded rates (see ``HEALTH_STATUSES``).

    There is no episodic outage class: high but sub-chronic downtime can still
    be HEALTHY. NULL rates never match.
    """
    d, e, f = _col(downtime), _col(empty), _col(full)
    return (
        F.when(d >= chronic, F.lit("CHRONIC_OUTAGE"))
        .when(e >= chronic, F.lit("CHRONICALLY_EMPTY"))
        .when(f >= chronic, F.lit("CHRONICALLY_FULL"))
        .when(e >= episodic, F.lit("EPISODICALLY_EMPTY"))
        .when(f >= episodic, F.lit("EPISODICALLY_FULL"))
        .otherwise(F.lit("HEALTHY"))
    )
