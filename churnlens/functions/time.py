"""Elapsed-time helpers on zone-less timestamps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Completed 24-hour periods from ``start`` to ``end``.

    The difference of two zone-less timestamps is a day-time interval, so the
    count is elapsed time and never shifts with the session time zone or a
    daylight-saving change: 18:00 to 12:00 three days later is 2.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.extract(F.lit("DAY"), e - s).cast("long")


def ntz_literal(value: datetime | None) -> Column:
    """A zone-less timestamp literal that no session time zone can shift."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
