"""Calendar and duration expressions over wall-clock (``timestamp_ntz``) times.

Trip times carry no time zone, so every expression here works on the wall
clock and never depends on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names for day numbers 1 (Sunday) to 7 (Saturday).
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# English month names for month numbers 1 to 12.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trip_seconds(pickup: Column | str, dropoff: Column | str) -> Column:
    """Dropoff minus pickup in whole seconds of wall clock (may be 0 or negative).

    ``unix_timestamp`` of a ``timestamp_ntz`` reads the wall clock as UTC, so the
    difference is independent of the session time zone and of clock changes.
    """
    return F.unix_timestamp(_col(dropoff)) - F.unix_timestamp(_col(pickup))


def trip_speed(distance: Column | str, seconds: Column | str) -> Column:
    """Miles per hour: ``distance * 3600 / seconds``; null when seconds is 0 or null."""
    return F.try_divide(_col(distance) * F.lit(3600.0), _col(seconds))


def month_label(ts: Column | str) -> Column:
    """Unpadded ``M-yyyy`` label of a timestamp's month, e.g. ``1-2019``."""
    return F.date_format(_col(ts), "M-yyyy")


def month_start_from_label(label: Column | str) -> Column:
    """First day of the month named by an ``M-yyyy`` label."""
    return F.try_to_date(_col(label), "M-yyyy")


def weekday(ts: Column | str) -> Column:
    """Day of week, 1 = Sunday ... 7 = Saturday."""
    return F.dayofweek(_col(ts))


def day_name(day_number: Column | str) -> Column:
    """English name of a day number (1 = Sunday)."""
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), _col(day_number).cast("int"))


def month_name(month_number: Column | str) -> Column:
    """Full English name of a month number (1 = January)."""
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), _col(month_number).cast("int"))
