"""``DataFrame -> DataFrame`` building blocks used by the jobs."""

from farebox.operators.cleaning import (
    CLEAN_REQUIRED_COLUMNS,
    clean_cab_trips,
    drop_incomplete,
    label_period,
    listed_vendor_trips,
    long_trips,
    plausible_speed,
    positive_trips,
    shared_trips,
    with_trip_metrics,
    within_dates,
)
from farebox.operators.joins import bounded_broadcast, with_zone_names, with_zones
from farebox.operators.reshape import pivot_fixed, report_order, share_of_total, top_per_group

__all__ = [
    "CLEAN_REQUIRED_COLUMNS",
    "bounded_broadcast",
    "clean_cab_trips",
    "drop_incomplete",
    "label_period",
    "listed_vendor_trips",
    "long_trips",
    "pivot_fixed",
    "plausible_speed",
    "positive_trips",
    "report_order",
    "share_of_total",
    "shared_trips",
    "top_per_group",
    "with_trip_metrics",
    "with_zone_names",
    "with_zones",
    "within_dates",
]
