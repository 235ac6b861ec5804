"""Row filters and derived trip columns.

Every filter is a plain ``filter`` of built-in expressions, so Catalyst pushes
the null checks and timestamp ranges into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.calendar import trip_seconds, trip_speed
from farebox.functions.vendors import company_of, is_listed_vendor, is_shared

# A cab trip is incomplete when any of these is null.
CLEAN_REQUIRED_COLUMNS = [
    "pickup_datetime",
    "dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "trip_distance",
    "RatecodeID",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "passenger_count",
]

# Default bounds of the cab reports: pickups and dropoffs from 2017-01-01 up to
# midnight at the start of 2023-12-31 (the rest of that day is outside).
CLEAN_START = "2017-01-01 00:00:00"
CLEAN_END = "2023-12-31 00:00:00"


def ts(text: str) -> Column:
    """A wall-clock timestamp literal (``timestamp_ntz``)."""
    return F.lit(text).cast("timestamp_ntz")


def drop_incomplete(df: DataFrame, columns: list[str] = CLEAN_REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return df.na.drop(how="any", subset=columns)


def within_dates(
    df: DataFrame,
    start: str = CLEAN_START,
    end: str = CLEAN_END,
    pickup: str = "pickup_datetime",
    dropoff: str = "dropoff_datetime",
) -> DataFrame:
    """Keep trips whose pickup **and** dropoff lie in ``[start, end]`` (inclusive)."""
    lo, hi = ts(start), ts(end)
    return df.filter(F.col(pickup).between(lo, hi) & F.col(dropoff).between(lo, hi))


def with_trip_metrics(df: DataFrame, pickup: str = "pickup_datetime", dropoff: str = "dropoff_datetime") -> DataFrame:
    """Add ``time_diff`` (whole wall-clock seconds) and ``speed`` (miles per hour)."""
    return df.withColumn("time_diff", trip_seconds(pickup, dropoff)).withColumn(
        "speed", trip_speed("trip_distance", "time_diff")
    )


def plausible_speed(df: DataFrame, lo: float = 0.0, hi: float = 100.0) -> DataFrame:
    """Keep ``lo < speed < hi``; a null speed is dropped."""
    return df.filter((F.col("speed") > lo) & (F.col("speed") < hi))


def positive_trips(df: DataFrame) -> DataFrame:
    """Distance, fare, total, passengers and tip all strictly positive (untipped trips drop)."""
    cond = F.lit(True)
    for c in ("trip_distance", "fare_amount", "total_amount", "passenger_count", "tip_amount"):
        cond = cond & (F.col(c) > 0)
    return df.filter(cond)


def clean_cab_trips(df: DataFrame, start: str = CLEAN_START, end: str = CLEAN_END) -> DataFrame:
    """The cab cleaning chain: complete rows, in-range times, plausible speed.

    Adds ``time_diff`` and ``speed``. Repeated rows are kept and count each time.
    """
    return plausible_speed(with_trip_metrics(within_dates(drop_incomplete(df), start, end)))


def cleaning_outcome(pickup: str = "pickup_datetime", dropoff: str = "dropoff_datetime", start: str = CLEAN_START, end: str = CLEAN_END) -> Column:
    """Which rule of :func:`clean_cab_trips` removes a trip first, or ``clean``.

    ``incomplete``, ``outside_dates``, ``no_duration`` (pickup and dropoff in the same second)
    or ``implausible_speed``. For raw cab tables, name their own time columns.
    """
    times = {"pickup_datetime": pickup, "dropoff_datetime": dropoff}
    incomplete = F.greatest(*[F.col(times.get(c, c)).isNull() for c in CLEAN_REQUIRED_COLUMNS])
    inside = F.col(pickup).between(ts(start), ts(end)) & F.col(dropoff).between(ts(start), ts(end))
    seconds = trip_seconds(pickup, dropoff)
    speed = trip_speed("trip_distance", seconds)
    return (
        F.when(incomplete, "incomplete").when(~inside, "outside_dates").when(seconds == 0, "no_duration")
        .when((speed > 0) & (speed < 100), "clean").otherwise("implausible_speed")
    )


def listed_vendor_trips(df: DataFrame, vendor_col: str = "vendor_id") -> DataFrame:
    """Trips of the four known companies (exact licence ids), with a ``company`` column."""
    return df.filter(is_listed_vendor(vendor_col)).withColumn("company", company_of(vendor_col))


def shared_trips(df: DataFrame) -> DataFrame:
    """Shared rides: either shared flag exactly ``Y``."""
    return df.filter(is_shared())


def long_trips(df: DataFrame, min_seconds: int = 300) -> DataFrame:
    """Trips with ``trip_time > min_seconds`` (strictly; null drops)."""
    return df.filter(F.col("trip_time") > min_seconds)


def label_period(df: DataFrame, cutoff: str = "2020-03-01 00:00:00", pickup: str = "pickup_datetime") -> DataFrame:
    """Add ``period``: ``before`` for pickups before ``cutoff``, ``after`` from it on, null otherwise."""
    c = ts(cutoff)
    return df.withColumn(
        "period", F.when(F.col(pickup) < c, F.lit("before")).when(F.col(pickup) >= c, F.lit("after"))
    )
