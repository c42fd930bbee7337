"""Time conversions and calendar parts.

Event times are epoch milliseconds.  Calendar parts are computed in the session
time zone, which :func:`cadence.session.configure` pins to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(c) -> Column:
    """Epoch milliseconds to a timestamp, keeping the milliseconds."""
    return F.timestamp_millis(_col(c))


def epoch_ms_to_second(c) -> Column:
    """Epoch plus ``floor(ms / 1000)`` seconds: the timestamp with milliseconds dropped."""
    return F.timestamp_seconds(F.floor(_col(c) / F.lit(1000)))


def epoch_ms_to_date(c) -> Column:
    """Epoch milliseconds to the calendar date."""
    return F.to_date(F.timestamp_millis(_col(c)))


def truncate_to_second(c) -> Column:
    """A timestamp cut to the whole second."""
    return F.date_trunc("second", _col(c))


def weekday_monday0(c) -> Column:
    """Day of week with Monday 0 through Sunday 6."""
    return F.weekday(_col(c))


def weekday_sunday0(c) -> Column:
    """Day of week with Sunday 0 through Saturday 6."""
    return F.dayofweek(_col(c)) - F.lit(1)


def calendar_parts(c, weekday: str = "monday0") -> list[Column]:
    """``hour, day, week, month, year, weekday`` of a timestamp, all ``int``.

    ``week`` is the ISO 8601 week number; ``year`` is the calendar year.
    ``weekday`` is ``"monday0"`` (Monday 0) or ``"sunday0"`` (Sunday 0).
    """
    t = _col(c)
    wd = weekday_monday0(t) if weekday == "monday0" else weekday_sunday0(t)
    return [
        F.hour(t).cast("int").alias("hour"),
        F.dayofmonth(t).cast("int").alias("day"),
        F.weekofyear(t).cast("int").alias("week"),
        F.month(t).cast("int").alias("month"),
        F.year(t).cast("int").alias("year"),
        wd.cast("int").alias("weekday"),
    ]
