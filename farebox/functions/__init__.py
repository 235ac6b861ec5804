"""Column expressions shared by every job; all are built-in Spark expressions."""

from farebox.functions.calendar import (
    day_name,
    month_label,
    month_name,
    month_start_from_label,
    trip_seconds,
    trip_speed,
    weekday,
)
from farebox.functions.numeric import round_half_away, safe_ratio
from farebox.functions.vendors import (
    COMPANY_DISPLAY_NAMES,
    LISTED_VENDORS,
    company_display_name,
    company_of,
    is_listed_vendor,
    is_shared,
    tip_class,
)

__all__ = [
    "COMPANY_DISPLAY_NAMES",
    "LISTED_VENDORS",
    "company_display_name",
    "company_of",
    "day_name",
    "is_listed_vendor",
    "is_shared",
    "month_label",
    "month_name",
    "month_start_from_label",
    "round_half_away",
    "safe_ratio",
    "tip_class",
    "trip_seconds",
    "trip_speed",
    "weekday",
]
