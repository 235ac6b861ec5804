"""Every job that SQL can state is compared with its DuckDB reference query,
on the small tables and on the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from farebox.plans import cab, etl, market, model, pandemic, per_trip, quality, ride_hail, stats, zones
from farebox.streaming import jobs as streams
from tests.conftest import assert_matches_sql

CASES = [
    (cab.cab_monthly_metrics, cab.CAB_MONTHLY_METRICS_SQL),
    (cab.cab_monthly_metrics_by_source, cab.CAB_MONTHLY_METRICS_BY_SOURCE_SQL),
    (cab.cab_monthly_metrics_weighted, cab.CAB_MONTHLY_METRICS_WEIGHTED_SQL),
    (cab.cab_monthly_chronological, cab.CAB_MONTHLY_CHRONOLOGICAL_SQL),
    (cab.cab_rate_code_metrics, cab.CAB_RATE_CODE_METRICS_SQL),
    (cab.cab_rate_code_metrics_by_source, cab.CAB_RATE_CODE_METRICS_BY_SOURCE_SQL),
    (cab.rate_code_tip_share, cab.RATE_CODE_TIP_SHARE_SQL),
    (cab.cab_zone_metrics_by_source, cab.CAB_ZONE_METRICS_BY_SOURCE_SQL),
    (cab.cab_zone_map_metrics, cab.CAB_ZONE_MAP_METRICS_SQL),
    (cab.cab_trips_with_zones, cab.CAB_TRIPS_WITH_ZONES_SQL),
    (cab.cab_trip_ingest, cab.CAB_TRIP_INGEST_SQL),
    (cab.cab_payment_mix, cab.CAB_PAYMENT_MIX_SQL),
    (cab.cab_zone_pair_flows, cab.CAB_ZONE_PAIR_FLOWS_SQL),
    (cab.cab_speed_by_hour, cab.CAB_SPEED_BY_HOUR_SQL),
    (zones.zone_lookup_load, zones.ZONE_LOOKUP_LOAD_SQL),
    (zones.zone_names_dedup, zones.ZONE_NAMES_DEDUP_SQL),
    (zones.zone_shapes_load, zones.ZONE_SHAPES_LOAD_SQL),
    (pandemic.yearly_avg_fare, pandemic.YEARLY_AVG_FARE_SQL),
    (pandemic.yearly_avg_tip, pandemic.YEARLY_AVG_TIP_SQL),
    (pandemic.monthly_trips_by_year, pandemic.MONTHLY_TRIPS_BY_YEAR_SQL),
    (pandemic.fare_by_hour_weekday, pandemic.FARE_BY_HOUR_WEEKDAY_SQL),
    (pandemic.fare_matrix, pandemic.FARE_MATRIX_SQL),
    (pandemic.trips_before_after, pandemic.TRIPS_BEFORE_AFTER_SQL),
    (pandemic.revenue_before_after, pandemic.REVENUE_BEFORE_AFTER_SQL),
    (pandemic.period_stats, pandemic.PERIOD_STATS_SQL),
    (pandemic.period_comparison, pandemic.PERIOD_COMPARISON_SQL),
    (pandemic.relative_demand, pandemic.RELATIVE_DEMAND_SQL),
    (pandemic.demand_displacement, pandemic.DEMAND_DISPLACEMENT_SQL),
    (pandemic.displacement_matrix, pandemic.DISPLACEMENT_MATRIX_SQL),
    (pandemic.monthly_avg_total, pandemic.MONTHLY_AVG_TOTAL_SQL),
    (pandemic.monthly_cases, pandemic.MONTHLY_CASES_SQL),
    (pandemic.fares_with_cases, pandemic.FARES_WITH_CASES_SQL),
    (pandemic.fare_case_correlation, pandemic.FARE_CASE_CORRELATION_SQL),
    (pandemic.fare_month_year_matrix, pandemic.FARE_MONTH_YEAR_MATRIX_SQL),
    (ride_hail.shared_trips_per_company, ride_hail.SHARED_TRIPS_PER_COMPANY_SQL),
    (ride_hail.shared_company_growth, ride_hail.SHARED_COMPANY_GROWTH_SQL),
    (ride_hail.shared_rush_hours, ride_hail.SHARED_RUSH_HOURS_SQL),
    (ride_hail.shared_rush_matrix, ride_hail.SHARED_RUSH_MATRIX_SQL),
    (ride_hail.shared_drops_per_zone, ride_hail.SHARED_DROPS_PER_ZONE_SQL),
    (ride_hail.top_shared_zone, ride_hail.TOP_SHARED_ZONE_SQL),
    (ride_hail.shared_drop_zone_map, ride_hail.SHARED_DROP_ZONE_MAP_SQL),
    (ride_hail.tip_zone_map, ride_hail.TIP_ZONE_MAP_SQL),
    (ride_hail.trip_duration_zone_map, ride_hail.TRIP_DURATION_ZONE_MAP_SQL),
    (ride_hail.daily_tips, ride_hail.DAILY_TIPS_SQL),
    (ride_hail.tips_per_company, ride_hail.TIPS_PER_COMPANY_SQL),
    (ride_hail.tips_per_zone, ride_hail.TIPS_PER_ZONE_SQL),
    (ride_hail.top_tip_zone, ride_hail.TOP_TIP_ZONE_SQL),
    (ride_hail.tip_rush_hours, ride_hail.TIP_RUSH_HOURS_SQL),
    (ride_hail.tip_rush_matrix, ride_hail.TIP_RUSH_MATRIX_SQL),
    (ride_hail.tip_trend, ride_hail.TIP_TREND_SQL),
    (ride_hail.monthly_tip_counts, ride_hail.MONTHLY_TIP_COUNTS_SQL),
    (ride_hail.yearly_tip_ratio, ride_hail.YEARLY_TIP_RATIO_SQL),
    (ride_hail.trip_duration_by_zone, ride_hail.TRIP_DURATION_BY_ZONE_SQL),
    (ride_hail.longest_trip_zone, ride_hail.LONGEST_TRIP_ZONE_SQL),
    (ride_hail.longest_trip_zone_overall, ride_hail.LONGEST_TRIP_ZONE_OVERALL_SQL),
    (ride_hail.pickups_per_zone, ride_hail.PICKUPS_PER_ZONE_SQL),
    (ride_hail.total_pickups_over_time, ride_hail.TOTAL_PICKUPS_OVER_TIME_SQL),
    (ride_hail.vendor_comparison, ride_hail.VENDOR_COMPARISON_SQL),
    (ride_hail.pickup_month_year_matrix, ride_hail.PICKUP_MONTH_YEAR_MATRIX_SQL),
    (ride_hail.top_pickup_zones, ride_hail.TOP_PICKUP_ZONES_SQL),
    (ride_hail.pickup_growth, ride_hail.PICKUP_GROWTH_SQL),
    (ride_hail.seasonal_box_stats, ride_hail.SEASONAL_BOX_STATS_SQL),
    (market.market_volume_by_service, market.MARKET_VOLUME_BY_SERVICE_SQL),
    (market.pandemic_recovery_index, market.PANDEMIC_RECOVERY_INDEX_SQL),
    (market.zone_activity_scorecard, market.ZONE_ACTIVITY_SCORECARD_SQL),
    (market.vendor_market_share, market.VENDOR_MARKET_SHARE_SQL),
    (market.shared_trip_share_by_zone, market.SHARED_TRIP_SHARE_BY_ZONE_SQL),
    (market.borough_monthly_pickups, market.BOROUGH_MONTHLY_PICKUPS_SQL),
    (market.monthly_tip_share_of_fare, market.MONTHLY_TIP_SHARE_OF_FARE_SQL),
    (market.ride_hail_driver_pay_share, market.RIDE_HAIL_DRIVER_PAY_SHARE_SQL),
    (market.airport_trip_trends, market.AIRPORT_TRIP_TRENDS_SQL),
    (per_trip.cab_trip_means, per_trip.CAB_TRIP_MEANS_SQL),
    (per_trip.ride_hail_trip_means, per_trip.RIDE_HAIL_TRIP_MEANS_SQL),
    (per_trip.wav_request_share, per_trip.WAV_REQUEST_SHARE_SQL),
    (per_trip.cab_fare_components, per_trip.CAB_FARE_COMPONENTS_SQL),
    (quality.source_coverage, quality.SOURCE_COVERAGE_SQL),
    (quality.stray_trips_report, quality.STRAY_TRIPS_REPORT_SQL),
    (quality.duplicate_trips_report, quality.DUPLICATE_TRIPS_REPORT_SQL),
    (quality.distinct_vendors, quality.DISTINCT_VENDORS_SQL),
    (stats.cab_metric_correlations, stats.CAB_METRIC_CORRELATIONS_SQL),
    (stats.cab_amount_density, stats.CAB_AMOUNT_DENSITY_SQL),
    (model.cab_model_features, model.CAB_MODEL_FEATURES_SQL),
    (etl.ride_hail_time_etl, etl.RIDE_HAIL_TIME_ETL_SQL),
    (etl.ride_hail_vendor_split, etl.RIDE_HAIL_VENDOR_SPLIT_SQL),
    (streams.stream_ride_hail_ingest, streams.STREAM_RIDE_HAIL_INGEST_SQL),
    (streams.stream_tip_trend, streams.STREAM_TIP_TREND_SQL),
    (streams.stream_shared_trips_per_company, streams.STREAM_SHARED_TRIPS_PER_COMPANY_SQL),
    (streams.stream_zone_hourly_pickups, streams.STREAM_ZONE_HOURLY_PICKUPS_SQL),
    (streams.stream_cab_monthly_metrics, cab.CAB_MONTHLY_METRICS_WEIGHTED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_small_tables(spark, small, job, sql):
    assert_matches_sql(job(spark, small), small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_odd_tables(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)
