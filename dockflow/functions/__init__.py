"""Column expressions: typed flags, dock totals, rates, event and health labels.

Every function returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation; none is a Python UDF.
"""

from dockflow.functions.status import (
    EVENT_TYPES,
    availability_flags,
    event_type,
    fill_rate,
    flag_is_true,
    is_notable,
    last_reported_at,
    report_lag_seconds,
    total_docks,
)
from dockflow.functions.rates import (
    HEALTH_STATUSES,
    health_status,
    rate_ticks,
    ratio_half_up,
)
from dockflow.functions.calendar import calendar_parts, EPOCH

__all__ = [
    "EVENT_TYPES",
    "HEALTH_STATUSES",
    "EPOCH",
    "availability_flags",
    "calendar_parts",
    "event_type",
    "fill_rate",
    "flag_is_true",
    "health_status",
    "is_notable",
    "last_reported_at",
    "rate_ticks",
    "ratio_half_up",
    "report_lag_seconds",
    "total_docks",
]
