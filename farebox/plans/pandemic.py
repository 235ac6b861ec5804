"""Pandemic impact on yellow cabs: before/after counts and revenue, demand
displacement between spring 2019 and spring 2020, yearly and monthly fares,
and fares against reported case counts.

These jobs read raw yellow trips with no cleaning. The spring comparison reads
its six source months once, reduces them to one row per (period, weekday,
hour) holding every measure it needs, and derives the period statistics, the
shares and the displacement from that small table.
"""

from __future__ import annotations


from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.calendar import weekday
from farebox.operators.cleaning import ts
from farebox.operators.joins import bounded_broadcast
from farebox.operators.reshape import pivot_fixed, share_of_total
from farebox.sources.cab import read_cab_trips
from farebox.sources.monthly import as_month
from farebox.sources.cases import read_daily_cases
from farebox.sources.sinks import write_report_csv

# Spring files compared by the displacement study.
BEFORE_MONTHS = ("2019-03-01", "2019-04-01", "2019-05-01")
AFTER_MONTHS = ("2020-03-01", "2020-04-01", "2020-05-01")
CUTOFF = "2020-03-01 00:00:00"


def yellow(spark: SparkSession, root: str, months: Sequence[str] | None = None) -> DataFrame:
    """Yellow-cab trips, limited to the source months ``months`` (ISO dates) when given."""
    chosen = None if months is None else [as_month(m) for m in months]
    return read_cab_trips(spark, root, services=("yellow",), months=chosen)


def spring_months(before: Sequence[str] = BEFORE_MONTHS, after: Sequence[str] = AFTER_MONTHS) -> list[str]:
    """The source months the spring comparison reads."""
    return list(before) + list(after)


def _dates(months: Sequence[str]):
    return [F.lit(m).cast("date") for m in months]


# ---------------------------------------------------------------- yearly and monthly figures


def yearly_mean_in_file_year(trips: DataFrame, value_col: str, out_col: str) -> DataFrame:
    """Per file year, the mean of ``value_col`` over rows whose pickup year equals the file year.

    Stray pickups from other years are ignored, never substituted; a year with
    no such row gets null.
    """
    year = F.year("source_month")
    return trips.groupBy(year.alias("year")).agg(
        F.avg(F.when(F.year("pickup_datetime") == year, F.col(value_col))).alias(out_col)
    )


def yearly_avg_fare(spark: SparkSession, root: str) -> DataFrame:
    """Average yellow-cab fare per year from raw trips picked up in their file's year."""
    return yearly_mean_in_file_year(yellow(spark, root), "fare_amount", "avg_fare")


def yearly_avg_tip(spark: SparkSession, root: str) -> DataFrame:
    """Average yellow-cab tip per year from raw trips picked up in their file's year."""
    return yearly_mean_in_file_year(yellow(spark, root), "tip_amount", "avg_tip")


def monthly_trips_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trips by file year and pickup month, for comparing years month by month."""
    t = yellow(spark, root).filter(F.col("pickup_datetime").isNotNull())
    return t.groupBy(F.year("source_month").alias("year"), F.month("pickup_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("trip_count")
    )


def fare_by_hour_weekday(spark: SparkSession, root: str, months: Sequence[str] = ("2021-04-01",)) -> DataFrame:
    """Mean fare per pickup hour and weekday (1 = Sunday) over the chosen file months."""
    t = yellow(spark, root, months).filter(F.col("pickup_datetime").isNotNull())
    return t.groupBy(F.hour("pickup_datetime").alias("hour"), weekday("pickup_datetime").alias("day_of_week")).agg(
        F.avg("fare_amount").alias("avg_fare")
    )


def fare_matrix(spark: SparkSession, root: str, months: Sequence[str] = ("2021-04-01",)) -> DataFrame:
    """Hour-by-weekday matrix of mean fares (columns ``1``..``7``, 1 = Sunday) for a heat map."""
    return pivot_fixed(fare_by_hour_weekday(spark, root, months), ["hour"], "day_of_week", range(1, 8), "avg_fare")


def trips_before_after(spark: SparkSession, root: str, cutoff: str = CUTOFF, out: str | None = None) -> DataFrame:
    """Trips picked up before and from ``cutoff``, as one row; optionally written as one CSV."""
    c = ts(cutoff)
    p = F.col("pickup_datetime")
    result = yellow(spark, root).agg(
        F.count_if(p < c).alias("trips_before"), F.count_if(p >= c).alias("trips_after")
    ).select(c.alias("cutoff"), "trips_before", "trips_after")
    if out is not None:
        write_report_csv(result, out)
    return result


def revenue_before_after(spark: SparkSession, root: str, cutoff: str = CUTOFF) -> DataFrame:
    """Sum of ``total_amount`` before and from ``cutoff``; an empty period gives null."""
    c = ts(cutoff)
    p = F.col("pickup_datetime")
    return yellow(spark, root).agg(
        F.sum(F.when(p < c, F.col("total_amount"))).alias("revenue_before"),
        F.sum(F.when(p >= c, F.col("total_amount"))).alias("revenue_after"),
    ).select(c.alias("cutoff"), "revenue_before", "revenue_after")


# ---------------------------------------------------------------- spring 2019 against spring 2020


def period_cells(trips: DataFrame, before: Sequence[str] = BEFORE_MONTHS, after: Sequence[str] = AFTER_MONTHS) -> DataFrame:
    """One row per (period, day_of_week, hour_of_day) with every measure the study needs.

    Periods are chosen by source file. Rows with a null pickup fall in a null
    cell, which counts for the period statistics but not for the shares.
    """
    period = F.when(F.col("source_month").isin(*_dates(before)), F.lit("before")).when(
        F.col("source_month").isin(*_dates(after)), F.lit("after")
    )
    t = trips.filter(F.col("source_month").isin(*_dates(list(before) + list(after))))
    return t.groupBy(
        period.alias("period"),
        weekday("pickup_datetime").alias("day_of_week"),
        F.hour("pickup_datetime").alias("hour_of_day"),
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count("passenger_count").alias("passenger_rows"),
        F.sum("passenger_count").alias("passenger_sum"),
        F.count_if(F.col("passenger_count") == 1).alias("single_passenger_trips"),
    )


def stats_from_cells(cells: DataFrame) -> DataFrame:
    """Per period: trips, mean passengers, single-passenger trips."""
    return cells.groupBy("period").agg(
        F.sum("trip_count").alias("trips"),
        F.try_divide(F.sum("passenger_sum"), F.sum("passenger_rows")).alias("avg_passengers"),
        F.sum("single_passenger_trips").alias("single_passenger_trips"),
    )


def comparison_from_stats(stats: DataFrame) -> DataFrame:
    """One row: trip counts of both periods, percent drop and single-passenger shares."""

    def pick(col: str, period: str):
        return F.coalesce(F.max(F.when(F.col("period") == period, F.col(col))), F.lit(0)).cast("bigint")

    s = stats.agg(
        pick("trips", "before").alias("trips_before"),
        pick("trips", "after").alias("trips_after"),
        pick("single_passenger_trips", "before").alias("single_before"),
        pick("single_passenger_trips", "after").alias("single_after"),
    )

    def pct(a: str, b: str):
        return F.try_divide(F.col(a).cast("double") * 100.0, F.col(b).cast("double"))

    return s.select(
        "trips_before",
        "trips_after",
        F.try_divide(
            (F.col("trips_before") - F.col("trips_after")).cast("double") * 100.0, F.col("trips_before").cast("double")
        ).alias("trip_change_pct"),
        pct("single_before", "trips_before").alias("single_pct_before"),
        pct("single_after", "trips_after").alias("single_pct_after"),
    )


def demand_from_cells(cells: DataFrame) -> DataFrame:
    """Share of each period's trips per weekday-hour cell (null pickups ignored)."""
    c = cells.filter(F.col("day_of_week").isNotNull()).select("period", "day_of_week", "hour_of_day", "trip_count")
    return share_of_total(c, "trip_count", ["period"], "relative_demand")


def displacement_from_demand(demand: DataFrame) -> DataFrame:
    """Align both periods per cell; displacement = after share - before share.

    A conditional aggregate over the (at most 2 x 168) cell rows gives the
    same result as a full outer join of the two periods, with one pass over
    the cells instead of two: a cell missing from a period stays null there.
    """
    keys = ["day_of_week", "hour_of_day"]

    def side(col: str, period: str):
        return F.max(F.when(F.col("period") == period, F.col(col)))

    j = demand.groupBy(*keys).agg(
        side("trip_count", "before").alias("count_before"),
        side("trip_count", "after").alias("count_after"),
        side("relative_demand", "before").alias("relative_demand_before"),
        side("relative_demand", "after").alias("relative_demand_after"),
    )
    return j.withColumn("displacement", F.col("relative_demand_after") - F.col("relative_demand_before"))


def period_stats(spark: SparkSession, root: str) -> DataFrame:
    """Trips, mean passengers and single-passenger trips of spring 2019 and spring 2020 files."""
    return stats_from_cells(period_cells(yellow(spark, root, spring_months())))


def period_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Percent drop in trips from spring 2019 to spring 2020 and single-passenger shares."""
    return comparison_from_stats(period_stats(spark, root))


def relative_demand(spark: SparkSession, root: str) -> DataFrame:
    """Share of each spring period's trips in each weekday-hour cell."""
    return demand_from_cells(period_cells(yellow(spark, root, spring_months())))


def missing_months(trips: DataFrame, months: Sequence[str]) -> DataFrame:
    """The requested source months that hold no rows (absent files), one row each."""
    wanted = trips.sparkSession.createDataFrame([(m,) for m in months], "m STRING").select(
        F.col("m").cast("date").alias("source_month")
    )
    present = trips.filter(F.col("source_month").isin(*_dates(months))).select("source_month").distinct()
    return wanted.join(present, "source_month", "left_anti")


def demand_displacement(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per weekday-hour cell, spring-2020 share of yellow trips minus spring-2019 share.

    With ``out``, the cell table is written once and the displacement, the
    period statistics, the comparison and the list of absent month files are
    all derived from it and written as CSV reports; absent months are reported
    and skipped, any other read error fails the job.
    """
    trips = yellow(spark, root, spring_months())
    cells = period_cells(trips)
    if out is not None:
        base = out.rstrip("/")
        cells.write.mode("overwrite").parquet(f"{base}/cells")
        cells = spark.read.parquet(f"{base}/cells")
        stats = stats_from_cells(cells)
        write_report_csv(stats, f"{base}/period_stats", sort_by=["period"])
        write_report_csv(comparison_from_stats(stats), f"{base}/period_comparison")
        write_report_csv(
            missing_months(trips, list(BEFORE_MONTHS) + list(AFTER_MONTHS)), f"{base}/missing_months"
        )
    result = displacement_from_demand(demand_from_cells(cells))
    if out is not None:
        write_report_csv(result, f"{out.rstrip('/')}/displacement", sort_by=["day_of_week", "hour_of_day"])
    return result


def displacement_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Weekday-by-hour matrix (columns ``0``..``23``) of the demand displacement."""
    d = demand_displacement(spark, root)
    return pivot_fixed(d, ["day_of_week"], "hour_of_day", range(24), "displacement")


# ---------------------------------------------------------------- fares against case counts


def monthly_avg_total(spark: SparkSession, root: str) -> DataFrame:
    """Mean ``total_amount`` per source file and pickup month, named ``avg_fare``."""
    t = yellow(spark, root).filter(F.col("pickup_datetime").isNotNull())
    return t.groupBy(
        "source_month", F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month")
    ).agg(F.avg("total_amount").alias("avg_fare"))


def cases_by_month(cases: DataFrame) -> DataFrame:
    """Parse ``MM/dd/yyyy`` dates (trimmed; unparsable rows ignored) and total cases per month."""
    d = cases.select(
        F.try_to_date(F.trim(F.col("date_of_interest")), "MM/dd/yyyy").alias("d"), "CASE_COUNT"
    ).filter(F.col("d").isNotNull())
    return d.groupBy(F.year("d").alias("year"), F.month("d").alias("month")).agg(
        F.sum("CASE_COUNT").alias("monthly_cases"), F.count(F.lit(1)).alias("days")
    )


def monthly_cases(spark: SparkSession, root: str) -> DataFrame:
    """Reported cases per calendar month, with the number of days reported."""
    return cases_by_month(read_daily_cases(spark, root))


def fares_with_cases(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean totals joined to monthly case totals by calendar month (many files to one month)."""
    cases = bounded_broadcast(monthly_cases(spark, root).select("year", "month", "monthly_cases"))
    return monthly_avg_total(spark, root).join(cases, ["year", "month"], "inner").select(
        "source_month", "year", "month", "avg_fare", "monthly_cases"
    )


def pearson(x: str, y: str):
    """Pearson correlation that is null (not an error) for fewer than two rows or a constant column."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def fare_case_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of monthly mean total and monthly cases, with the row count used."""
    j = fares_with_cases(spark, root)
    return j.agg(
        F.regr_count("monthly_cases", "avg_fare").alias("n"), pearson("avg_fare", "monthly_cases").alias("correlation")
    )


def fare_month_year_matrix(spark: SparkSession, root: str, years: Sequence[int] = (2020, 2021, 2022, 2023)) -> DataFrame:
    """Month-by-year matrix of mean ``avg_fare``, only for months with case data."""
    return pivot_fixed(fares_with_cases(spark, root), ["month"], "year", list(years), "avg_fare", agg="avg")


# ---------------------------------------------------------------- reference SQL (DuckDB)

YEARLY_AVG_FARE_SQL = """
SELECT CAST(year(source_month) AS INTEGER) AS year,
       avg(CASE WHEN year(tpep_pickup_datetime) = year(source_month) THEN fare_amount END) AS avg_fare
FROM yellow_trips GROUP BY 1"""

YEARLY_AVG_TIP_SQL = """
SELECT CAST(year(source_month) AS INTEGER) AS year,
       avg(CASE WHEN year(tpep_pickup_datetime) = year(source_month) THEN tip_amount END) AS avg_tip
FROM yellow_trips GROUP BY 1"""

MONTHLY_TRIPS_BY_YEAR_SQL = """
SELECT CAST(year(source_month) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
       count(*) AS trip_count
FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2"""

FARE_BY_HOUR_WEEKDAY_SQL = """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS day_of_week,
       avg(fare_amount) AS avg_fare
FROM yellow_trips WHERE source_month = DATE '2021-04-01' AND tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2"""

FARE_MATRIX_SQL = (
    "WITH f AS ("
    + FARE_BY_HOUR_WEEKDAY_SQL
    + ")\nSELECT hour, "
    + ", ".join(f'max(CASE WHEN day_of_week = {d} THEN avg_fare END) AS "{d}"' for d in range(1, 8))
    + "\nFROM f GROUP BY hour"
)

TRIPS_BEFORE_AFTER_SQL = """
SELECT TIMESTAMP '2020-03-01 00:00:00' AS cutoff,
       count(*) FILTER (WHERE tpep_pickup_datetime < TIMESTAMP '2020-03-01 00:00:00') AS trips_before,
       count(*) FILTER (WHERE tpep_pickup_datetime >= TIMESTAMP '2020-03-01 00:00:00') AS trips_after
FROM yellow_trips"""

REVENUE_BEFORE_AFTER_SQL = """
SELECT TIMESTAMP '2020-03-01 00:00:00' AS cutoff,
       sum(total_amount) FILTER (WHERE tpep_pickup_datetime < TIMESTAMP '2020-03-01 00:00:00') AS revenue_before,
       sum(total_amount) FILTER (WHERE tpep_pickup_datetime >= TIMESTAMP '2020-03-01 00:00:00') AS revenue_after
FROM yellow_trips"""

PERIODS_CTE = """
WITH p AS (
    SELECT CASE WHEN source_month IN (DATE '2019-03-01', DATE '2019-04-01', DATE '2019-05-01') THEN 'before'
                ELSE 'after' END AS period, *
    FROM yellow_trips
    WHERE source_month IN (DATE '2019-03-01', DATE '2019-04-01', DATE '2019-05-01',
                           DATE '2020-03-01', DATE '2020-04-01', DATE '2020-05-01')
),
ps AS (
    SELECT period, count(*) AS trips, avg(passenger_count) AS avg_passengers,
           count(*) FILTER (WHERE passenger_count = 1) AS single_passenger_trips
    FROM p GROUP BY period
),
rd AS (
    SELECT period, CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS day_of_week,
           CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day, count(*) AS trip_count
    FROM p WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2, 3
),
rds AS (
    SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY period) AS relative_demand FROM rd
),
dd AS (
    SELECT coalesce(b.day_of_week, a.day_of_week) AS day_of_week, coalesce(b.hour_of_day, a.hour_of_day) AS hour_of_day,
           b.trip_count AS count_before, a.trip_count AS count_after,
           b.relative_demand AS relative_demand_before, a.relative_demand AS relative_demand_after,
           a.relative_demand - b.relative_demand AS displacement
    FROM (SELECT * FROM rds WHERE period = 'before') b
    FULL OUTER JOIN (SELECT * FROM rds WHERE period = 'after') a
      ON a.day_of_week = b.day_of_week AND a.hour_of_day = b.hour_of_day
)"""

PERIOD_STATS_SQL = PERIODS_CTE + "\nSELECT * FROM ps"

PERIOD_COMPARISON_SQL = (
    PERIODS_CTE
    + """,
w AS (
    SELECT coalesce(max(trips) FILTER (WHERE period = 'before'), 0) AS tb,
           coalesce(max(trips) FILTER (WHERE period = 'after'), 0) AS ta,
           coalesce(max(single_passenger_trips) FILTER (WHERE period = 'before'), 0) AS sb,
           coalesce(max(single_passenger_trips) FILTER (WHERE period = 'after'), 0) AS sa
    FROM ps
)
SELECT tb AS trips_before, ta AS trips_after,
       CASE WHEN tb <> 0 THEN (tb - ta) * 100.0 / tb END AS trip_change_pct,
       CASE WHEN tb <> 0 THEN sb * 100.0 / tb END AS single_pct_before,
       CASE WHEN ta <> 0 THEN sa * 100.0 / ta END AS single_pct_after
FROM w"""
)

RELATIVE_DEMAND_SQL = PERIODS_CTE + "\nSELECT period, day_of_week, hour_of_day, trip_count, relative_demand FROM rds"

DEMAND_DISPLACEMENT_SQL = PERIODS_CTE + "\nSELECT * FROM dd"

DISPLACEMENT_MATRIX_SQL = (
    PERIODS_CTE
    + "\nSELECT day_of_week, "
    + ", ".join(f'max(CASE WHEN hour_of_day = {h} THEN displacement END) AS "{h}"' for h in range(24))
    + "\nFROM dd GROUP BY day_of_week"
)

MONTHLY_AVG_TOTAL_SQL = """
SELECT source_month, CAST(year(tpep_pickup_datetime) AS INTEGER) AS year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS month, avg(total_amount) AS avg_fare
FROM yellow_trips WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1, 2, 3"""

CASES_CTE = """
mc AS (
    SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
           CAST(sum(CASE_COUNT) AS BIGINT) AS monthly_cases, count(*) AS days
    FROM (SELECT CAST(try_strptime(trim(date_of_interest), '%m/%d/%Y') AS DATE) AS d, CASE_COUNT FROM daily_cases)
    WHERE d IS NOT NULL GROUP BY 1, 2
)"""

MONTHLY_CASES_SQL = "WITH" + CASES_CTE + "\nSELECT * FROM mc"

FARES_CASES_CTE = (
    "WITH"
    + CASES_CTE
    + """,
mat AS ("""
    + MONTHLY_AVG_TOTAL_SQL
    + """),
fc AS (
    SELECT m.source_month, m.year, m.month, m.avg_fare, c.monthly_cases
    FROM mat m JOIN mc c ON c.year = m.year AND c.month = m.month
)"""
)

FARES_WITH_CASES_SQL = FARES_CASES_CTE + "\nSELECT * FROM fc"

FARE_CASE_CORRELATION_SQL = (
    FARES_CASES_CTE
    + """
SELECT regr_count(monthly_cases, avg_fare) AS n,
       CASE WHEN regr_sxx(monthly_cases, avg_fare) > 0 AND regr_syy(monthly_cases, avg_fare) > 0
            THEN regr_sxy(monthly_cases, avg_fare) / sqrt(regr_sxx(monthly_cases, avg_fare) * regr_syy(monthly_cases, avg_fare))
       END AS correlation
FROM fc"""
)

FARE_MONTH_YEAR_MATRIX_SQL = (
    FARES_CASES_CTE
    + "\nSELECT month, "
    + ", ".join(f'avg(CASE WHEN year = {y} THEN avg_fare END) AS "{y}"' for y in (2020, 2021, 2022, 2023))
    + "\nFROM fc GROUP BY month"
)
