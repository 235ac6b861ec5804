"""Ride-hail reports: shared rides, tipping, trip durations and pickup volume.

A ride-hail source file is one (company, source_month) pair. Reports that
"average over files" aggregate with the company and source month in the key
first, then average those per-file values without weights, as the established
reports do. Only the four known licence ids count, compared exactly.

Zero rows for a company's empty month come from a per-month aggregate over all
rows that carries one conditional count per company, exploded into a row per
company: the month grid needs no join at all.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.calendar import day_name, month_name, trip_seconds, weekday
from farebox.functions.numeric import round_half_away
from farebox.functions.vendors import LISTED_VENDORS, company_display_name, is_shared
from farebox.operators.cleaning import listed_vendor_trips, long_trips, shared_trips
from farebox.operators.joins import bounded_broadcast, with_zone_names, zone_map_table
from farebox.operators.reshape import pivot_fixed, report_order, top_per_group
from farebox.plans.zones import dedup_zone_names, shape_zone_names, zone_shapes_load
from farebox.sources.monthly import months_of_years
from farebox.sources.ride_hail import read_ride_hail
from farebox.sources.sinks import write_report_csv
from farebox.sources.zones import read_zone_names

# Weeks per month and days per month used to turn monthly counts into typical
# weekly and daily figures.
WEEKS_PER_MONTH = 4.3
DAYS_PER_MONTH = 30.4


def listed(spark: SparkSession, root: str, months: Sequence[dt.date] | None = None) -> DataFrame:
    """Trips of the four known companies, with ``company``; only source ``months`` when given."""
    return listed_vendor_trips(read_ride_hail(spark, root, months))


def _maybe_write(df: DataFrame, out: str | None, sort_by: Sequence[str]) -> DataFrame:
    if out is not None:
        write_report_csv(df, out, sort_by=sort_by)
    return df


def company_month_grid(rides: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """One row per (company, source_month present in ``rides``) with zero-filled measures.

    ``measures`` maps an output name to a boolean condition; each is counted per
    company and month. Months come from all rows, listed companies or not.
    """
    aggs = []
    for vid, company in LISTED_VENDORS.items():
        for name, cond in measures.items():
            aggs.append(F.count_if((F.col("vendor_id") == vid) & cond).alias(f"{company}__{name}"))
    per_month = rides.groupBy("source_month").agg(*aggs)
    cells = F.array(
        *[
            F.struct(F.lit(company).alias("company"), *[F.col(f"{company}__{n}").alias(n) for n in measures])
            for company in LISTED_VENDORS.values()
        ]
    )
    return per_month.select("source_month", F.inline(cells))


def _per_weekday_hour(trips: DataFrame, value: Column, name: str) -> DataFrame:
    """Per file and (weekday, hour) ``value``, then the unweighted mean over files."""
    per_file = trips.groupBy(
        "company", "source_month", weekday("pickup_datetime").alias("weekday"), F.hour("pickup_datetime").alias("hour")
    ).agg(value.alias("v"))
    return per_file.groupBy("weekday", "hour").agg(F.avg("v").alias(name))


def weekday_hour_matrix(spark: SparkSession, cells: DataFrame, value_col: str) -> DataFrame:
    """Weekday-by-hour matrix with all seven weekdays (1 = Sunday) and their English names."""
    wide = pivot_fixed(cells, ["weekday"], "hour", range(24), value_col)
    days = spark.range(1, 8).select(F.col("id").cast("int").alias("weekday"))
    return days.join(wide, "weekday", "left").select(
        "weekday", day_name("weekday").alias("weekday_name"), *[str(h) for h in range(24)]
    )


def _with_shape_names(values: DataFrame, zone_col: str, shapes: DataFrame) -> DataFrame:
    """Inner join to the shaped zones: one row per value, with the smallest shape zone text."""
    names = bounded_broadcast(shape_zone_names(shapes).withColumnRenamed("location_id", zone_col))
    return values.join(names, zone_col, "inner")


def _top_mapped_zone(values: DataFrame, zone_col: str, value_col: str, shapes: DataFrame) -> DataFrame:
    """Per vendor, the shaped zone with the highest value (ties: lower zone id)."""
    mapped = _with_shape_names(values.filter(F.col(value_col).isNotNull()), zone_col, shapes)
    best = top_per_group(
        mapped, ["vendor_id"], [F.col(value_col), -F.col(zone_col)], [zone_col, "zone", value_col]
    )
    return best.select(
        "vendor_id", company_display_name("vendor_id").alias("company"), zone_col, "zone", value_col
    )


# ---------------------------------------------------------------- shared rides


def shared_trips_per_company(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Shared-ride trips per company and file month, zero rows kept for empty months."""
    grid = company_month_grid(read_ride_hail(spark, root), {"pickup_count": is_shared()})
    result = grid.select(
        "company",
        F.month("source_month").alias("month"),
        F.year("source_month").alias("year"),
        F.col("pickup_count").cast("bigint").alias("pickup_count"),
    )
    return _maybe_write(result, out, ["company", "year", "month"])


def shared_company_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly shared-ride counts per company as a dated series in time order."""
    a = shared_trips_per_company(spark, root)
    g = a.groupBy("company", F.make_date("year", "month", F.lit(1)).alias("month_start")).agg(
        F.sum("pickup_count").cast("bigint").alias("pickup_count")
    )
    return report_order(g, "company", "month_start")


def shared_rush_hours(spark: SparkSession, root: str, weeks: float = WEEKS_PER_MONTH, out: str | None = None) -> DataFrame:
    """Typical weekly shared pickups per weekday and hour, averaged over company files."""
    s = shared_trips(listed(spark, root))
    result = _per_weekday_hour(s, F.count(F.lit(1)) / F.lit(weeks), "count")
    return _maybe_write(result, out, ["weekday", "hour"])


def shared_rush_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Weekday-by-hour matrix of typical shared pickups, for a heat map."""
    return weekday_hour_matrix(spark, shared_rush_hours(spark, root), "count")


def shared_drops_per_zone(spark: SparkSession, root: str, days: float = DAYS_PER_MONTH, out: str | None = None) -> DataFrame:
    """Typical daily shared dropoffs per drop zone and vendor, averaged over monthly files."""
    s = shared_trips(listed(spark, root))
    per_file = s.groupBy("company", "source_month", "drop_zone", "vendor_id").agg(F.count(F.lit(1)).alias("n"))
    result = per_file.groupBy("drop_zone", "vendor_id").agg((F.avg("n") / F.lit(days)).alias("drop_count"))
    return _maybe_write(result, out, ["drop_zone", "vendor_id"])


def top_shared_zone(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor, the mapped drop zone with the most typical daily shared dropoffs."""
    return _top_mapped_zone(shared_drops_per_zone(spark, root), "drop_zone", "drop_count", zone_shapes_load(spark, root))


def shared_drop_zone_map(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor, every zone shape with its typical daily shared dropoffs (null when none)."""
    m = zone_map_table(
        zone_shapes_load(spark, root), shared_drops_per_zone(spark, root), "drop_zone", ["drop_count"],
        by_col="vendor_id", by_values=list(LISTED_VENDORS),
    )
    return m.select("vendor_id", "location_id", "zone", "geometry", "drop_count")


# ---------------------------------------------------------------- tips


def daily_tips(spark: SparkSession, root: str, years: Sequence[int] = (2019,)) -> DataFrame:
    """Mean tip per source file, drop zone, vendor and pickup day, for files of ``years``."""
    t = listed(spark, root, months_of_years(years))
    return t.groupBy("source_month", "drop_zone", "vendor_id", F.to_date("pickup_datetime").alias("date")).agg(
        F.avg("tips").alias("tips")
    )


def tips_per_company(spark: SparkSession, root: str, years: Sequence[int] = (2019,), out: str | None = None) -> DataFrame:
    """The daily zone tip means with the zone dropped but not regrouped (one row per daily row)."""
    return _maybe_write(daily_tips(spark, root, years).select("vendor_id", "date", "tips"), out, ["vendor_id", "date"])


def tips_per_zone(spark: SparkSession, root: str, years: Sequence[int] = (2019,), out: str | None = None) -> DataFrame:
    """Average daily tip per drop zone and vendor (unweighted mean of the daily means)."""
    result = daily_tips(spark, root, years).groupBy("drop_zone", "vendor_id").agg(F.avg("tips").alias("tips"))
    return _maybe_write(result, out, ["drop_zone", "vendor_id"])


def top_tip_zone(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor, the mapped drop zone with the highest average daily tip."""
    return _top_mapped_zone(tips_per_zone(spark, root), "drop_zone", "tips", zone_shapes_load(spark, root))


def tip_zone_map(spark: SparkSession, root: str, years: Sequence[int] = (2019,)) -> DataFrame:
    """Per vendor, every zone shape with its average daily tip (null when none), as behind each tip map."""
    m = zone_map_table(
        zone_shapes_load(spark, root), tips_per_zone(spark, root, years), "drop_zone", ["tips"],
        by_col="vendor_id", by_values=list(LISTED_VENDORS),
    )
    return m.select("vendor_id", "location_id", "zone", "geometry", "tips")


def tip_rush_hours(spark: SparkSession, root: str, divisor: float = WEEKS_PER_MONTH, out: str | None = None) -> DataFrame:
    """Mean positive tip per weekday and hour, averaged over company files, divided by ``divisor``.

    The established report divides the mean tip by the weeks-per-month factor;
    ``divisor=1`` gives the plain mean.
    """
    t = listed(spark, root).filter(F.col("tips") > 0)
    result = _per_weekday_hour(t, F.avg("tips") / F.lit(divisor), "tips")
    return _maybe_write(result, out, ["weekday", "hour"])


def tip_rush_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Weekday-by-hour matrix of the tip rush-hour values, for a heat map."""
    return weekday_hour_matrix(spark, tip_rush_hours(spark, root), "tips")


def tip_trend(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Tipped (> 0) and untipped (= 0) trips per company and file month, zero rows kept."""
    grid = company_month_grid(
        read_ride_hail(spark, root),
        {"tip_count": F.col("tips") > 0, "without_tip_count": F.col("tips") == 0},
    )
    result = grid.select(
        "company",
        F.year("source_month").alias("year"),
        F.month("source_month").alias("month"),
        F.col("tip_count").cast("bigint").alias("tip_count"),
        F.col("without_tip_count").cast("bigint").alias("without_tip_count"),
    )
    return _maybe_write(result, out, ["company", "year", "month"])


def monthly_tip_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tipped and untipped trips per file month, summed over companies."""
    return (
        tip_trend(spark, root)
        .groupBy("year", "month")
        .agg(
            F.sum("tip_count").cast("bigint").alias("tip_count"),
            F.sum("without_tip_count").cast("bigint").alias("without_tip_count"),
        )
    )


def yearly_tip_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Per file year, tipped trips divided by untipped ones (odds, not a share)."""
    y = (
        tip_trend(spark, root)
        .groupBy("year")
        .agg(
            F.sum("tip_count").cast("bigint").alias("tip_count"),
            F.sum("without_tip_count").cast("bigint").alias("without_tip_count"),
        )
    )
    return y.withColumn(
        "tip_ratio", F.try_divide(F.col("tip_count").cast("double"), F.col("without_tip_count").cast("double"))
    )


# ---------------------------------------------------------------- trip durations


def trip_duration_by_zone(spark: SparkSession, root: str, min_seconds: int = 300, out: str | None = None) -> DataFrame:
    """Mean trip time (s) per pickup zone and vendor over trips longer than ``min_seconds``, averaged over files."""
    t = long_trips(listed(spark, root), min_seconds)
    per_file = t.groupBy("company", "source_month", "start_zone", "vendor_id").agg(F.avg("trip_time").alias("m"))
    result = per_file.groupBy("start_zone", "vendor_id").agg(F.avg("m").alias("trip_time"))
    return _maybe_write(result, out, ["start_zone", "vendor_id"])


def longest_trip_zone(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor, the mapped pickup zone with the longest average trip, in minutes."""
    best = _top_mapped_zone(trip_duration_by_zone(spark, root), "start_zone", "trip_time", zone_shapes_load(spark, root))
    return best.select(
        "vendor_id", "company", "start_zone", "zone", round_half_away(F.col("trip_time") / 60.0, 2).alias("trip_minutes")
    )


def trip_duration_zone_map(spark: SparkSession, root: str) -> DataFrame:
    """Per vendor, every zone shape with its average trip time in minutes (null when none), as behind each duration map."""
    d = trip_duration_by_zone(spark, root).withColumn("trip_minutes", round_half_away(F.col("trip_time") / 60.0, 2))
    m = zone_map_table(
        zone_shapes_load(spark, root), d, "start_zone", ["trip_minutes"],
        by_col="vendor_id", by_values=list(LISTED_VENDORS),
    )
    return m.select("vendor_id", "location_id", "zone", "geometry", "trip_minutes")


def longest_trip_zone_overall(spark: SparkSession, root: str) -> DataFrame:
    """The single (zone, vendor) with the longest average trip, picked before the name lookup.

    Ties go to the lower zone id, then the smaller vendor id. The zone is named
    from the shapes, or ``Unknown`` when the winner has no shape.
    """
    d = trip_duration_by_zone(spark, root).filter(F.col("start_zone").isNotNull())
    top = d.orderBy(F.desc("trip_time"), F.asc("start_zone"), F.asc("vendor_id")).limit(1)
    names = bounded_broadcast(shape_zone_names(zone_shapes_load(spark, root)).withColumnRenamed("location_id", "start_zone"))
    return top.join(names, "start_zone", "left").select(
        "start_zone",
        "vendor_id",
        F.coalesce(F.col("zone"), F.lit("Unknown")).alias("zone"),
        round_half_away(F.col("trip_time") / 60.0, 2).alias("trip_minutes"),
    )


# ---------------------------------------------------------------- pickup volume


def pickups_per_zone(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Pickups per pickup zone, vendor and pickup month (counts add across files)."""
    t = listed(spark, root)
    result = t.groupBy(
        "start_zone", "vendor_id", F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month")
    ).agg(F.count(F.lit(1)).alias("pickup_count"))
    return _maybe_write(result, out, ["start_zone", "vendor_id", "year", "month"])


def monthly_totals(pickups: DataFrame) -> DataFrame:
    """Total pickups per pickup (year, month)."""
    return (
        pickups.filter(F.col("year").isNotNull())
        .groupBy("year", "month")
        .agg(F.sum("pickup_count").cast("bigint").alias("total"))
    )


def total_pickups_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Total pickups per pickup month, in millions."""
    m = monthly_totals(pickups_per_zone(spark, root))
    return m.select(
        F.make_date("year", "month", F.lit(1)).alias("month_start"), (F.col("total") / 1_000_000.0).alias("pickups_millions")
    )


def vendor_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per company and pickup month: mean pickups per zone with a 95% normal confidence band."""
    p = pickups_per_zone(spark, root).withColumn("company", company_display_name("vendor_id"))
    g = p.groupBy("company", "year", "month").agg(
        F.count(F.lit(1)).alias("zones"),
        F.avg("pickup_count").alias("mean_pickups"),
        F.stddev_samp("pickup_count").alias("sd"),
    )
    half = F.when(F.col("zones") >= 2, F.lit(1.96) * F.col("sd") / F.sqrt(F.col("zones")))
    return g.select(
        "company", "year", "month", "zones", "mean_pickups",
        (F.col("mean_pickups") - half).alias("ci_low"), (F.col("mean_pickups") + half).alias("ci_high"),
    )


def vendor_comparison_bootstrap(
    spark: SparkSession, root: str, resamples: int = 1000, seed: int = 0, level: float = 0.95
) -> DataFrame:
    """Mean pickups per zone with a resampled confidence band over zones.

    A Poisson bootstrap: each zone row gets, per resample, an independent
    Poisson(1) weight drawn from a hash of (row key, resample), where the row
    key is hashed once from the zone row and the seed, so the band
    is reproducible and independent of partitioning. Every (company, month,
    resample) mean is a weighted aggregate, and the band is the
    ``(1-level)/2`` and ``(1+level)/2`` quantiles of the resample means. The
    work is rows times resamples and runs fully distributed.
    """
    per_cell = Window.partitionBy("company", "year", "month")
    p = (
        pickups_per_zone(spark, root)
        .withColumn("company", company_display_name("vendor_id"))
        .withColumn("zones", F.count(F.lit(1)).over(per_cell))
        .withColumn("mean_pickups", F.avg("pickup_count").over(per_cell))
    )
    u = (F.abs(F.xxhash64("row_key", "b")) % F.lit(1 << 30)) / F.lit(float(1 << 30))
    # Inverse CDF of Poisson(1): weight k where F(k-1) <= u < F(k).
    cdf, acc = [], 0.0
    for k in range(12):
        acc += math.exp(-1.0) / math.factorial(k)
        cdf.append(acc)
    w = F.lit(len(cdf))
    for k in reversed(range(len(cdf))):
        w = F.when(u < F.lit(cdf[k]), F.lit(k)).otherwise(w)
    # zones and mean_pickups are fixed within a cell, so grouping by them keeps
    # the groups and carries them along without a per-row pick.
    keys = ["company", "year", "month", "zones", "mean_pickups"]
    # The zone rows are few but each becomes `resamples` rows: spread them over
    # every core first (a shuffle of zone rows, not of resampled rows), since
    # adaptive execution would otherwise run the whole expansion in the one
    # task its small input fits in.
    spread = p.repartition(spark.sparkContext.defaultParallelism)
    boot = (
        spread.select(*keys, "pickup_count",
                 F.xxhash64("start_zone", "vendor_id", "year", "month", F.lit(seed)).alias("row_key"),
                 F.explode(F.sequence(F.lit(0), F.lit(resamples - 1))).alias("b"))
        .withColumn("w", w)
        .groupBy(*keys, "b")
        .agg(F.try_divide(F.sum(F.col("w") * F.col("pickup_count")), F.sum("w")).alias("m"))
    )
    lo, hi = (1 - level) / 2, (1 + level) / 2
    return boot.groupBy(*keys).agg(
        F.percentile("m", F.lit(lo)).alias("ci_low"),
        F.percentile("m", F.lit(hi)).alias("ci_high"),
    )


def pickup_month_year_matrix(spark: SparkSession, root: str, years: Sequence[int] = (2019, 2020, 2021, 2022, 2023)) -> DataFrame:
    """Month-by-year matrix of total pickups in millions; all twelve months, gaps are 0."""
    m = monthly_totals(pickups_per_zone(spark, root)).filter(F.col("year").isin(*years))
    wide = pivot_fixed(m.withColumn("v", F.col("total") / 1_000_000.0), ["month"], "year", list(years), "v", agg="sum")
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    out = months.join(wide, "month", "left").na.fill(0.0, subset=[str(y) for y in years])
    return out.select("month", month_name("month").alias("month_name"), *[str(y) for y in years])


def top_pickup_zones(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` pickup zone names with the most pickups, in millions.

    Each id takes the name of its first zone-list row; ids without one (and
    null ids) are ``Unknown``, which competes as one zone.
    """
    per_zone = pickups_per_zone(spark, root).groupBy("start_zone").agg(F.sum("pickup_count").alias("total"))
    named = with_zone_names(per_zone, dedup_zone_names(read_zone_names(spark, root)), "start_zone", "zone")
    per_name = named.groupBy("zone").agg(F.sum("total").alias("total"))
    top = per_name.orderBy(F.desc("total"), F.asc("zone")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("total"), F.asc("zone"))).cast("int").alias("rank"),
        "zone",
        (F.col("total") / 1_000_000.0).alias("pickups_millions"),
    )


def pickup_growth(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month percent change of total pickups within each pickup year."""
    m = monthly_totals(pickups_per_zone(spark, root))
    prev = F.lag("total").over(Window.partitionBy("year").orderBy("month"))
    return m.select(
        "year", "month", "total",
        F.try_divide((F.col("total") - prev).cast("double") * 100.0, prev.cast("double")).alias("pct_change"),
    )


def _interpolated(vals: Column, n: Column, p: float) -> Column:
    """Quantile ``p`` of a sorted array, interpolating linearly at position ``(n-1)*p``."""
    pos = (n - 1) * F.lit(p)
    lo = F.floor(pos)
    frac = pos - lo
    below = F.element_at(vals, (lo + 1).cast("int"))
    above = F.element_at(vals, F.least(lo + 2, n).cast("int"))
    return below + (above - below) * frac


def seasonal_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics per calendar month of zone-vendor monthly pickups, in millions.

    Quartiles interpolate linearly at ``(n-1)*p``; whiskers reach the furthest
    values within 1.5 IQR; values beyond are counted as outliers. The values
    are rows of the pickups-per-zone table, so a month holds at most one value
    per zone, vendor and year: the sorted array per month is bounded by that
    domain, not by the number of trips, and every statistic comes from it in
    one pass over the trips.
    """
    v = pickups_per_zone(spark, root).filter(F.col("month").isNotNull()).select(
        "month", (F.col("pickup_count") / 1_000_000.0).alias("v")
    )
    g = v.groupBy("month").agg(F.array_sort(F.collect_list("v")).alias("vals"))
    n = F.size("vals")
    q = g.select(
        "month",
        "vals",
        n.cast("bigint").alias("n"),
        _interpolated(F.col("vals"), n, 0.25).alias("q1"),
        _interpolated(F.col("vals"), n, 0.5).alias("median"),
        _interpolated(F.col("vals"), n, 0.75).alias("q3"),
    )
    lo = F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))
    return q.select(
        "month",
        month_name("month").alias("month_name"),
        "n",
        "q1",
        "median",
        "q3",
        F.array_min(F.filter("vals", lambda x: x >= lo)).alias("whisker_low"),
        F.array_max(F.filter("vals", lambda x: x <= hi)).alias("whisker_high"),
        F.size(F.filter("vals", lambda x: (x < lo) | (x > hi))).cast("bigint").alias("outliers"),
    )


def approx_trip_time_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile trip time per vendor (mergeable sketch)."""
    t = listed(spark, root).filter(F.col("trip_time").isNotNull())
    g = t.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("trip_time", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return g.select("vendor_id", "trips", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def ride_hail_wait_time(spark: SparkSession, root: str) -> DataFrame:
    """Rider wait (pickup minus request, wall-clock seconds) per company, pickup zone and request hour.

    Trips of the four known companies with both times and a wait of zero or
    more; a pickup recorded before its request is a clock error and left out.
    ``p50_wait`` and ``p90_wait`` are the smallest waits that at least half and nine tenths
    of the group's trips don't exceed. Trips are first counted per whole second of
    waiting, so what is shuffled and sorted is distinct waits and not trips.
    """
    group = ["company", "start_zone", "hour"]
    waits = (
        listed(spark, root)
        .select("company", "start_zone", F.hour("request_datetime").alias("hour"), trip_seconds("request_datetime", "pickup_datetime").alias("wait"))
        .filter(F.col("wait") >= 0).groupBy(*group, "wait").agg(F.count(F.lit(1)).alias("n"))
    )
    whole = Window.partitionBy(*group)
    ranked = waits.withColumn("up_to", F.sum("n").over(whole.orderBy("wait"))).withColumn("trips", F.sum("n").over(whole))

    def reached(tenths: int) -> Column:
        return F.min(F.when(F.col("up_to") * 10 >= F.col("trips") * tenths, F.col("wait")))

    return ranked.groupBy(*group).agg(
        F.sum("n").alias("trips"), (F.sum(F.col("wait") * F.col("n")) / F.sum("n")).alias("avg_wait"), reached(5).alias("p50_wait"), reached(9).alias("p90_wait")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Trips of the four known companies, with the company name.
LISTED_CTE = """
WITH rh AS (
    SELECT *, CASE vendor_id WHEN 'HV0002' THEN 'juno' WHEN 'HV0003' THEN 'uber'
                             WHEN 'HV0004' THEN 'via' WHEN 'HV0005' THEN 'lyft' END AS company,
           (shared_request_flag = 'Y' OR shared_match_flag = 'Y') IS TRUE AS shared,
           CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS weekday, CAST(hour(pickup_datetime) AS INTEGER) AS hour
    FROM ride_hail_trips WHERE vendor_id IN ('HV0002', 'HV0003', 'HV0004', 'HV0005')
),
grid AS (
    SELECT c.company, c.vendor_id, m.source_month
    FROM (SELECT DISTINCT source_month FROM ride_hail_trips) m
    CROSS JOIN (VALUES ('juno', 'HV0002'), ('uber', 'HV0003'), ('via', 'HV0004'), ('lyft', 'HV0005')) c(company, vendor_id)
),
shapes AS (
    SELECT CAST(trim(location_id) AS INTEGER) AS location_id, zone, geometry FROM zone_shapes
    WHERE regexp_full_match(trim(location_id), '[+-]?[0-9]+') AND TRY_CAST(trim(location_id) AS INTEGER) IS NOT NULL
),
shape_names AS (SELECT location_id, min(zone) AS zone FROM shapes GROUP BY location_id),
display AS (
    SELECT * FROM (VALUES ('HV0002', 'Juno'), ('HV0003', 'Uber'), ('HV0004', 'Via'), ('HV0005', 'Lyft')) d(vendor_id, company)
)"""

SHARED_PER_COMPANY_CTE = (
    LISTED_CTE
    + """,
spc AS (
    SELECT g.company, CAST(month(g.source_month) AS INTEGER) AS month, CAST(year(g.source_month) AS INTEGER) AS year,
           coalesce(c.n, 0) AS pickup_count
    FROM grid g LEFT JOIN (SELECT company, source_month, count(*) FILTER (WHERE shared) AS n FROM rh GROUP BY 1, 2) c
      ON c.company = g.company AND c.source_month = g.source_month
)"""
)

SHARED_TRIPS_PER_COMPANY_SQL = SHARED_PER_COMPANY_CTE + "\nSELECT * FROM spc"

SHARED_COMPANY_GROWTH_SQL = (
    SHARED_PER_COMPANY_CTE
    + """
SELECT company, make_date(year, month, 1) AS month_start, CAST(sum(pickup_count) AS BIGINT) AS pickup_count
FROM spc GROUP BY 1, 2 ORDER BY company, month_start"""
)

SHARED_RUSH_CTE = (
    LISTED_CTE
    + """,
sr AS (
    SELECT weekday, hour, avg(v) AS count FROM (
        SELECT company, source_month, weekday, hour, count(*) / 4.3 AS v FROM rh WHERE shared GROUP BY 1, 2, 3, 4
    ) GROUP BY 1, 2
)"""
)

SHARED_RUSH_HOURS_SQL = SHARED_RUSH_CTE + "\nSELECT * FROM sr"


def _weekday_matrix_sql(cte: str, table: str, value: str) -> str:
    cols = ", ".join(f'max(CASE WHEN t.hour = {h} THEN t.{value} END) AS "{h}"' for h in range(24))
    return (
        cte
        + f"""
SELECT d.weekday, dayname(DATE '2023-01-01' + (d.weekday - 1)) AS weekday_name, {cols}
FROM (SELECT CAST(range AS INTEGER) AS weekday FROM range(1, 8)) d
LEFT JOIN {table} t ON t.weekday = d.weekday
GROUP BY d.weekday"""
    )


SHARED_RUSH_MATRIX_SQL = _weekday_matrix_sql(SHARED_RUSH_CTE, "sr", "count")

SHARED_DROPS_CTE = (
    LISTED_CTE
    + """,
sd AS (
    SELECT drop_zone, vendor_id, avg(n) / 30.4 AS drop_count FROM (
        SELECT company, source_month, drop_zone, vendor_id, count(*) AS n FROM rh WHERE shared GROUP BY 1, 2, 3, 4
    ) GROUP BY 1, 2
)"""
)

SHARED_DROPS_PER_ZONE_SQL = SHARED_DROPS_CTE + "\nSELECT * FROM sd"

TOP_SHARED_ZONE_SQL = (
    SHARED_DROPS_CTE
    + """
SELECT vendor_id, company, drop_zone, zone, drop_count FROM (
    SELECT s.vendor_id, d.company, s.drop_zone, n.zone, s.drop_count,
           row_number() OVER (PARTITION BY s.vendor_id ORDER BY s.drop_count DESC, s.drop_zone ASC) AS rk
    FROM sd s JOIN shape_names n ON n.location_id = s.drop_zone JOIN display d ON d.vendor_id = s.vendor_id
    WHERE s.drop_count IS NOT NULL
) WHERE rk = 1"""
)

SHARED_DROP_ZONE_MAP_SQL = (
    SHARED_DROPS_CTE
    + """
SELECT v.vendor_id, s.location_id, s.zone, s.geometry, sd.drop_count
FROM (SELECT DISTINCT vendor_id FROM sd WHERE drop_zone IS NOT NULL) v CROSS JOIN shapes s
LEFT JOIN sd ON sd.vendor_id = v.vendor_id AND sd.drop_zone = s.location_id"""
)

DAILY_TIPS_CTE = (
    LISTED_CTE
    + """,
dt AS (
    SELECT source_month, drop_zone, vendor_id, CAST(pickup_datetime AS DATE) AS date, avg(tips) AS tips
    FROM rh WHERE year(source_month) = 2019 GROUP BY 1, 2, 3, 4
),
tz AS (SELECT drop_zone, vendor_id, avg(tips) AS tips FROM dt GROUP BY 1, 2)"""
)

DAILY_TIPS_SQL = DAILY_TIPS_CTE + "\nSELECT * FROM dt"

TIPS_PER_COMPANY_SQL = DAILY_TIPS_CTE + "\nSELECT vendor_id, date, tips FROM dt"

TIPS_PER_ZONE_SQL = DAILY_TIPS_CTE + "\nSELECT * FROM tz"

TOP_TIP_ZONE_SQL = (
    DAILY_TIPS_CTE
    + """
SELECT vendor_id, company, drop_zone, zone, tips FROM (
    SELECT t.vendor_id, d.company, t.drop_zone, n.zone, t.tips,
           row_number() OVER (PARTITION BY t.vendor_id ORDER BY t.tips DESC, t.drop_zone ASC) AS rk
    FROM tz t JOIN shape_names n ON n.location_id = t.drop_zone JOIN display d ON d.vendor_id = t.vendor_id
    WHERE t.tips IS NOT NULL
) WHERE rk = 1"""
)

TIP_RUSH_CTE = (
    LISTED_CTE
    + """,
tr AS (
    SELECT weekday, hour, avg(v) AS tips FROM (
        SELECT company, source_month, weekday, hour, avg(tips) / 4.3 AS v FROM rh WHERE tips > 0 GROUP BY 1, 2, 3, 4
    ) GROUP BY 1, 2
)"""
)

TIP_RUSH_HOURS_SQL = TIP_RUSH_CTE + "\nSELECT * FROM tr"

TIP_RUSH_MATRIX_SQL = _weekday_matrix_sql(TIP_RUSH_CTE, "tr", "tips")

TIP_TREND_CTE = (
    LISTED_CTE
    + """,
tt AS (
    SELECT g.company, CAST(year(g.source_month) AS INTEGER) AS year, CAST(month(g.source_month) AS INTEGER) AS month,
           coalesce(c.tip_count, 0) AS tip_count, coalesce(c.without_tip_count, 0) AS without_tip_count
    FROM grid g LEFT JOIN (
        SELECT company, source_month, count(*) FILTER (WHERE tips > 0) AS tip_count,
               count(*) FILTER (WHERE tips = 0) AS without_tip_count
        FROM rh GROUP BY 1, 2
    ) c ON c.company = g.company AND c.source_month = g.source_month
)"""
)

TIP_TREND_SQL = TIP_TREND_CTE + "\nSELECT * FROM tt"

MONTHLY_TIP_COUNTS_SQL = (
    TIP_TREND_CTE
    + """
SELECT year, month, CAST(sum(tip_count) AS BIGINT) AS tip_count, CAST(sum(without_tip_count) AS BIGINT) AS without_tip_count
FROM tt GROUP BY 1, 2"""
)

YEARLY_TIP_RATIO_SQL = (
    TIP_TREND_CTE
    + """
SELECT year, CAST(sum(tip_count) AS BIGINT) AS tip_count, CAST(sum(without_tip_count) AS BIGINT) AS without_tip_count,
       CASE WHEN sum(without_tip_count) <> 0 THEN sum(tip_count) / sum(without_tip_count) END AS tip_ratio
FROM tt GROUP BY 1"""
)

DURATION_CTE = (
    LISTED_CTE
    + """,
du AS (
    SELECT start_zone, vendor_id, avg(m) AS trip_time FROM (
        SELECT company, source_month, start_zone, vendor_id, avg(trip_time) AS m FROM rh WHERE trip_time > 300
        GROUP BY 1, 2, 3, 4
    ) GROUP BY 1, 2
)"""
)

TRIP_DURATION_BY_ZONE_SQL = DURATION_CTE + "\nSELECT * FROM du"

LONGEST_TRIP_ZONE_SQL = (
    DURATION_CTE
    + """
SELECT vendor_id, company, start_zone, zone, CAST(round(CAST(trip_time / 60.0 AS DECIMAL(38,9)), 2) AS DOUBLE) AS trip_minutes
FROM (
    SELECT u.vendor_id, d.company, u.start_zone, n.zone, u.trip_time,
           row_number() OVER (PARTITION BY u.vendor_id ORDER BY u.trip_time DESC, u.start_zone ASC) AS rk
    FROM du u JOIN shape_names n ON n.location_id = u.start_zone JOIN display d ON d.vendor_id = u.vendor_id
    WHERE u.trip_time IS NOT NULL
) WHERE rk = 1"""
)

LONGEST_TRIP_ZONE_OVERALL_SQL = (
    DURATION_CTE
    + """
SELECT t.start_zone, t.vendor_id, coalesce(n.zone, 'Unknown') AS zone,
       CAST(round(CAST(t.trip_time / 60.0 AS DECIMAL(38,9)), 2) AS DOUBLE) AS trip_minutes
FROM (SELECT * FROM du WHERE start_zone IS NOT NULL ORDER BY trip_time DESC, start_zone ASC, vendor_id ASC LIMIT 1) t
LEFT JOIN shape_names n ON n.location_id = t.start_zone"""
)

PICKUPS_CTE = (
    LISTED_CTE
    + """,
pz AS (
    SELECT start_zone, vendor_id, CAST(year(pickup_datetime) AS INTEGER) AS year,
           CAST(month(pickup_datetime) AS INTEGER) AS month, count(*) AS pickup_count
    FROM rh GROUP BY 1, 2, 3, 4
),
mt AS (SELECT year, month, CAST(sum(pickup_count) AS BIGINT) AS total FROM pz WHERE year IS NOT NULL GROUP BY 1, 2)"""
)

PICKUPS_PER_ZONE_SQL = PICKUPS_CTE + "\nSELECT * FROM pz"

TOTAL_PICKUPS_OVER_TIME_SQL = PICKUPS_CTE + "\nSELECT make_date(year, month, 1) AS month_start, total / 1000000.0 AS pickups_millions FROM mt"

VENDOR_COMPARISON_SQL = (
    PICKUPS_CTE
    + """
SELECT d.company, p.year, p.month, count(*) AS zones, avg(p.pickup_count) AS mean_pickups,
       CASE WHEN count(*) >= 2 THEN avg(p.pickup_count) - 1.96 * stddev_samp(p.pickup_count) / sqrt(count(*)) END AS ci_low,
       CASE WHEN count(*) >= 2 THEN avg(p.pickup_count) + 1.96 * stddev_samp(p.pickup_count) / sqrt(count(*)) END AS ci_high
FROM pz p JOIN display d ON d.vendor_id = p.vendor_id GROUP BY 1, 2, 3"""
)

PICKUP_MONTH_YEAR_MATRIX_SQL = (
    PICKUPS_CTE
    + "\nSELECT m.month, monthname(make_date(2000, m.month, 1)) AS month_name, "
    + ", ".join(f'coalesce(sum(t.total) FILTER (WHERE t.year = {y}) / 1000000.0, 0.0) AS "{y}"' for y in range(2019, 2024))
    + "\nFROM (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)) m LEFT JOIN mt t ON t.month = m.month GROUP BY m.month"
)

TOP_PICKUP_ZONES_SQL = (
    PICKUPS_CTE
    + """,
names AS (SELECT LocationId, arg_min(zone, row_index) AS zone FROM zone_names GROUP BY LocationId),
per_name AS (
    SELECT coalesce(n.zone, 'Unknown') AS zone, sum(p.pickup_count) AS total
    FROM pz p LEFT JOIN names n ON n.LocationId = p.start_zone GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, zone COLLATE C ASC) AS INTEGER) AS rank, zone,
       total / 1000000.0 AS pickups_millions
FROM per_name ORDER BY total DESC, zone COLLATE C ASC LIMIT 10"""
)

PICKUP_GROWTH_SQL = (
    PICKUPS_CTE
    + """
SELECT year, month, total,
       (total - lag(total) OVER (PARTITION BY year ORDER BY month)) * 100.0
         / nullif(lag(total) OVER (PARTITION BY year ORDER BY month), 0) AS pct_change
FROM mt"""
)

SEASONAL_BOX_STATS_SQL = (
    PICKUPS_CTE
    + """,
v AS (SELECT month, pickup_count / 1000000.0 AS v FROM pz WHERE month IS NOT NULL),
q AS (
    SELECT month, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3
    FROM v GROUP BY month
)
SELECT q.month, monthname(make_date(2000, q.month, 1)) AS month_name, q.n, q.q1, q.median, q.q3,
       min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(v.v) FILTER (WHERE v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN v ON v.month = q.month
GROUP BY q.month, q.n, q.q1, q.median, q.q3"""
)

TIP_ZONE_MAP_SQL = (
    DAILY_TIPS_CTE
    + """
SELECT v.vendor_id, s.location_id, s.zone, s.geometry, tz.tips
FROM (SELECT DISTINCT vendor_id FROM tz WHERE drop_zone IS NOT NULL) v CROSS JOIN shapes s
LEFT JOIN tz ON tz.vendor_id = v.vendor_id AND tz.drop_zone = s.location_id"""
)

TRIP_DURATION_ZONE_MAP_SQL = (
    DURATION_CTE
    + """
SELECT v.vendor_id, s.location_id, s.zone, s.geometry,
       CAST(round(CAST(du.trip_time / 60.0 AS DECIMAL(38,9)), 2) AS DOUBLE) AS trip_minutes
FROM (SELECT DISTINCT vendor_id FROM du WHERE start_zone IS NOT NULL) v CROSS JOIN shapes s
LEFT JOIN du ON du.vendor_id = v.vendor_id AND du.start_zone = s.location_id"""
)
