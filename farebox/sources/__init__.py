"""Readers that conform raw inputs to canonical schemas, and the result sinks."""

from farebox.sources.cab import CAB_SERVICES, conform_cab, read_cab_trips, scan_cab_files
from farebox.sources.cases import CASES_SCHEMA, read_cases_csv, read_daily_cases
from farebox.sources.ride_hail import RIDE_HAIL_COLUMNS, conform_ride_hail, read_ride_hail
from farebox.sources.tables import read_table, table_path
from farebox.sources.zones import read_zone_lookup, read_zone_names, read_zone_shapes

__all__ = [
    "CAB_SERVICES",
    "CASES_SCHEMA",
    "RIDE_HAIL_COLUMNS",
    "conform_cab",
    "conform_ride_hail",
    "read_cab_trips",
    "read_cases_csv",
    "read_daily_cases",
    "read_ride_hail",
    "read_table",
    "read_zone_lookup",
    "read_zone_names",
    "read_zone_shapes",
    "scan_cab_files",
    "table_path",
]
