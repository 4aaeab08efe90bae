"""UTC calendar parts of a capture time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def calendar_parts(ts: str | Column = "captured_at") -> dict[str, Column]:
    """``capture_date``, ``capture_hour`` and ``hour_start`` of a timestamp.

    The session time zone must be UTC (``dockflow.session.use_utc``).
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return {
        "capture_date": F.to_date(c),
        "capture_hour": F.hour(c),
        "hour_start": F.date_trunc("hour", c),
    }
