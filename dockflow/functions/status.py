"""Expressions over one station status observation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six event labels, in the order their conditions are tested.
EVENT_TYPES = (
    "OUT_OF_SERVICE",
    "DISABLED",
    "NOT_RENTING",
    "NOT_RETURNING",
    "NO_BIKES",
    "NO_DOCKS",
)

# Epoch seconds that fit a Spark timestamp (years 0001 to 9999).
_MIN_EPOCH_SECONDS = -62135596800
_MAX_EPOCH_SECONDS = 253402300799


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_is_true(c: str | Column) -> Column:
    """A feed flag as boolean: any non-zero number is true, NULL stays NULL."""
    return _col(c) != F.lit(0)


def last_reported_at(c: str | Column = "last_reported") -> Column:
    """The station clock (epoch seconds) as a timestamp; NULL when unrepresentable."""
    s = _col(c)
    return F.when(
        s.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), F.timestamp_seconds(s)
    )


def report_lag_seconds(
    captured_at: str | Column = "captured_at", last_reported: str | Column = "last_reported"
) -> Column:
    """Capture time in whole seconds (fraction dropped) minus the station clock.

    An int; NULL when either input is NULL or the difference leaves the int range.
    """
    diff = F.try_subtract(F.unix_timestamp(_col(captured_at)), _col(last_reported))
    return diff.try_cast("int")


def total_docks(
    bikes: str | Column = "num_bikes_available",
    bikes_disabled: str | Column = "num_bikes_disabled",
    docks: str | Column = "num_docks_available",
    docks_disabled: str | Column = "num_docks_disabled",
) -> Column:
    """Available and disabled bikes plus available and disabled docks.

    E-bikes are already counted among bikes. NULL if any part is NULL (or the
    sum overflows a bigint).
    """
    return F.try_add(
        F.try_add(_col(bikes), _col(bikes_disabled)),
        F.try_add(_col(docks), _col(docks_disabled)),
    )


def availability_flags(
    installed: str | Column,
    renting: str | Column,
    returning: str | Column,
    bikes: str | Column = "num_bikes_available",
    docks: str | Column = "num_docks_available",
) -> dict[str, Column]:
    """``is_operational``, ``is_empty`` and ``is_full`` in three-valued logic.

    ``is_operational`` is installed AND renting AND returning. ``is_empty`` and
    ``is_full`` apply only to an operational station and are NULL otherwise.
    The flag arguments must already be booleans.
    """
    operational = _col(installed) & _col(renting) & _col(returning)
    return {
        "is_operational": operational,
        "is_empty": F.when(operational, _col(bikes) == 0),
        "is_full": F.when(operational, _col(docks) == 0),
    }


def is_notable(
    installed: str | Column,
    renting: str | Column,
    returning: str | Column,
    bikes: str | Column = "num_bikes_available",
    docks: str | Column = "num_docks_available",
) -> Column:
    """No bikes, no docks, or a boolean flag false; NULL comparisons are not true."""
    cond = (
        (_col(bikes) == 0)
        | (_col(docks) == 0)
        | ~_col(installed)
        | ~_col(renting)
        | ~_col(returning)
    )
    return F.coalesce(cond, F.lit(False))


def event_type(
    installed: str | Column,
    renting: str | Column,
    returning: str | Column,
    bikes: str | Column = "num_bikes_available",
    docks: str | Column = "num_docks_available",
) -> Column:
    """The first true of the six event conditions (see ``EVENT_TYPES``).

    Operational problems are tested before availability, so a switched-off
    station with zero bikes is OUT_OF_SERVICE rather than NO_BIKES. A NULL flag
    skips its branch.
    """
    ins, ren, ret = _col(installed), _col(renting), _col(returning)
    return (
        F.when(~ins, F.lit("OUT_OF_SERVICE"))
        .when(~ren & ~ret, F.lit("DISABLED"))
        .when(~ren, F.lit("NOT_RENTING"))
        .when(~ret, F.lit("NOT_RETURNING"))
        .when(_col(bikes) == 0, F.lit("NO_BIKES"))
        .when(_col(docks) == 0, F.lit("NO_DOCKS"))
    )


def fill_rate(
    bikes: str | Column = "num_bikes_available",
    docks_total: str | Column = "total_docks",
    operational: str | Column = "is_operational",
) -> Column:
    """Bikes over total docks (never catalog capacity), exact, half-up to 4 places.

    NULL unless the station is operational and has at least one dock.
    """
    from dockflow.functions.rates import ratio_half_up

    return F.when(
        _col(operational) & (_col(docks_total) > 0),
        ratio_half_up(_col(bikes), _col(docks_total), 4),
    )
