"""Statistics over the cab reports: metric correlations, kernel density
curves and approximate fare quantiles.

Densities take aggregated inputs: a few monthly values, or over raw trips the
counts of narrow bins. Each contributes to every grid point through
``explode``, so the work does not grow with the trips, which are scanned once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators.cleaning import clean_cab_trips
from farebox.plans.cab import MONTHLY_BY_SOURCE_CTE, cab_monthly_metrics_by_source, combine_monthly
from farebox.plans.pandemic import pearson
from farebox.sources.cab import read_cab_trips

# Monthly cab measures compared pairwise.
MONTHLY_MEASURES = [
    "avg_total_amount",
    "avg_fare_amount",
    "avg_tip_amount",
    "total_passenger_count",
    "avg_time_diff",
    "avg_speed",
]

# Monthly amounts whose distribution curves are drawn.
DENSITY_MEASURES = ["avg_tip_amount", "avg_total_amount", "avg_fare_amount"]


def correlation_matrix(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns`` within each ``by`` group, in long form.

    Each unordered pair is computed once, all in one aggregate, and the wide
    result is turned long (both orders) with ``inline``. Null for fewer than
    two rows or a constant column.
    """
    order = {c: i for i, c in enumerate(columns)}
    unordered = [(x, y) for x in columns for y in columns if order[x] <= order[y]]
    agg = df.groupBy(*by).agg(*[pearson(x, y).alias(f"{x}__{y}") for x, y in unordered])

    def cell(x: str, y: str) -> str:
        # the correlation is symmetric: each unordered pair is computed once
        return f"{x}__{y}" if order[x] <= order[y] else f"{y}__{x}"

    cells = F.array(
        *[
            F.struct(F.lit(x).alias("metric_x"), F.lit(y).alias("metric_y"), F.col(cell(x, y)).alias("correlation"))
            for x in columns
            for y in columns
        ]
    )
    return agg.select(*by, F.inline(cells))


def cab_metric_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise Pearson correlation of the six monthly cab measures, per service."""
    monthly = combine_monthly(cab_monthly_metrics_by_source(spark, root))
    return correlation_matrix(monthly, ["service"], MONTHLY_MEASURES)


def _long_values(df: DataFrame, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures])
    return df.select(*by, F.inline(cells)).filter(F.col("v").isNotNull())


def weighted_kernel_density(
    points_in: DataFrame,
    keys: Sequence[str],
    points: int = 200,
    cut: float = 3.0,
    fixed_range: tuple[float, float] | None = None,
) -> DataFrame:
    """Gaussian kernel density per ``keys`` group from weighted points, in one pass.

    ``points_in`` has ``v`` (a value, or the centroid of a bin of values), ``c``
    (how many values it stands for) and ``within`` (their sum of squared
    deviations from ``v``, 0 for single values). Per group, a window over these
    rows gives ``n``, the sample standard deviation ``s`` and the bandwidth
    ``s * n^(-1/5)``; groups with ``n < 2`` or ``s = 0`` give no rows. The grid
    has ``points`` evenly spaced points, from ``min - cut*bw`` to ``max + cut*bw``
    or over ``fixed_range``. Each row explodes into all grid points, so every term is summed.

    The window holds the rows of one group in one task, so callers pass
    aggregated inputs whose size per group is bounded (monthly values, or
    fixed-width bins of a bounded range).
    """
    w = Window.partitionBy(*keys)
    n = F.sum("c").over(w)
    mean = F.sum(F.col("c") * F.col("v")).over(w) / n
    a = points_in.select(*keys, "v", "c", "within", n.alias("n"), mean.alias("mean"),
                         F.min("v").over(w).alias("lo"), F.max("v").over(w).alias("hi"))
    m2 = F.sum(F.col("c") * (F.col("v") - F.col("mean")) * (F.col("v") - F.col("mean")) + F.col("within")).over(w)
    b = a.withColumn("s", F.sqrt(F.try_divide(m2, (F.col("n") - 1).cast("double")))).filter(
        (F.col("n") >= 2) & (F.col("s") > 0)
    )
    b = b.withColumn("bw", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    if fixed_range is None:
        b = b.withColumn("x0", F.col("lo") - F.lit(cut) * F.col("bw")).withColumn(
            "step", (F.col("hi") - F.col("lo") + F.lit(2 * cut) * F.col("bw")) / F.lit(points - 1)
        )
    else:
        b = b.withColumn("x0", F.lit(float(fixed_range[0]))).withColumn(
            "step", F.lit((fixed_range[1] - fixed_range[0]) / (points - 1))
        )
    near = b.select(*keys, "v", "c", "n", "bw", "x0", "step", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("x0") + F.col("point") * F.col("step")
    z = (x - F.col("v")) / F.col("bw")
    # x0, step, n and bw are fixed within a group, so grouping by them keeps the
    # groups and carries them along without a per-row pick.
    k = near.groupBy(*keys, "x0", "step", "n", "bw", "point").agg(
        F.sum(F.col("c") * F.exp(F.lit(-0.5) * z * z)).alias("k")
    )
    return k.select(
        *keys,
        F.col("point").cast("int").alias("point"),
        (F.col("x0") + F.col("point") * F.col("step")).alias("x"),
        (F.col("k") / (F.col("n") * F.col("bw") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
    )


def kernel_density(values: DataFrame, keys: Sequence[str], points: int = 200, cut: float = 3.0) -> DataFrame:
    """Gaussian kernel density of the values ``v`` per ``keys`` group (see :func:`weighted_kernel_density`)."""
    pts = values.select(*keys, "v", F.lit(1).cast("bigint").alias("c"), F.lit(0.0).alias("within"))
    return weighted_kernel_density(pts, keys, points, cut)


def cab_amount_density(spark: SparkSession, root: str) -> DataFrame:
    """Kernel density curves of monthly mean tip, total and fare per cab service."""
    monthly = combine_monthly(cab_monthly_metrics_by_source(spark, root))
    values = _long_values(monthly, ["service"], DENSITY_MEASURES)
    return kernel_density(values, ["service", "measure"]).select("service", "measure", "point", "x", "density")


def binned_kernel_density(
    values: DataFrame, keys: Sequence[str], lo: float, hi: float, points: int = 200, bin_width: float = 0.01
) -> DataFrame:
    """Approximate kernel density of ``v`` in ``(lo, hi]`` per group, for any number of values.

    Values are first counted in bins ``bin_width`` wide (partial counts on
    every task); each bin carries its count, centroid and the squared spread of
    its values, so ``n`` and the standard deviation are exact and the kernel
    at a bin centroid differs from the sum over its values only by a term of
    order ``(bin_width / bandwidth)^2``. The number of bins is at most
    ``(hi - lo) / bin_width`` per group, whatever the number of values.
    """
    b = values.groupBy(*keys, F.floor(F.col("v") / F.lit(bin_width)).alias("bin")).agg(
        F.count(F.lit(1)).alias("c"), F.sum("v").alias("sv"), F.sum(F.col("v") * F.col("v")).alias("svv")
    )
    centroid = F.col("sv") / F.col("c")
    pts = b.select(
        *keys,
        centroid.alias("v"),
        "c",
        F.greatest(F.lit(0.0), F.col("svv") - F.col("c") * centroid * centroid).alias("within"),
    )
    return weighted_kernel_density(pts, keys, points, fixed_range=(lo, hi))


def approx_amount_density_raw(spark: SparkSession, root: str) -> DataFrame:
    """Approximate kernel density of per-trip total amount (0 < total <= 200) over clean cab trips."""
    clean = clean_cab_trips(read_cab_trips(spark, root))
    values = clean.filter((F.col("total_amount") > 0) & (F.col("total_amount") <= 200)).select(
        "service", F.col("total_amount").alias("v")
    )
    return binned_kernel_density(values, ["service"], 0.0, 200.0).select("service", "point", "x", "density")


def approx_cab_fare_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate fare quantiles (50th, 90th, 99th) per cab service and file year, over raw trips."""
    t = read_cab_trips(spark, root).filter(F.col("fare_amount").isNotNull())
    g = t.groupBy("service", F.year("source_month").alias("year")).agg(
        F.count(F.lit(1)).alias("trips"), F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return g.select("service", "year", "trips", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


# ---------------------------------------------------------------- reference SQL (DuckDB)

CAB_METRIC_CORRELATIONS_SQL = (
    MONTHLY_BY_SOURCE_CTE
    + """,
long AS (
    SELECT service, month_year, m, v FROM monthly
    UNPIVOT (v FOR m IN (avg_total_amount, avg_fare_amount, avg_tip_amount, total_passenger_count, avg_time_diff, avg_speed))
),
names AS (
    SELECT * FROM (VALUES ('avg_total_amount'), ('avg_fare_amount'), ('avg_tip_amount'), ('total_passenger_count'),
                          ('avg_time_diff'), ('avg_speed')) t(m)
),
pairs AS (
    SELECT s.service, a.m AS metric_x, b.m AS metric_y
    FROM (SELECT DISTINCT service FROM monthly) s CROSS JOIN names a CROSS JOIN names b
)
SELECT p.service, p.metric_x, p.metric_y,
       CASE WHEN regr_sxx(y.v, x.v) > 0 AND regr_syy(y.v, x.v) > 0
            THEN regr_sxy(y.v, x.v) / sqrt(regr_sxx(y.v, x.v) * regr_syy(y.v, x.v)) END AS correlation
FROM pairs p
LEFT JOIN long x ON x.service = p.service AND x.m = p.metric_x
LEFT JOIN long y ON y.service = p.service AND y.m = p.metric_y AND y.month_year = x.month_year
GROUP BY 1, 2, 3"""
)

CAB_AMOUNT_DENSITY_SQL = (
    MONTHLY_BY_SOURCE_CTE
    + """,
vals AS (
    SELECT service, measure, v FROM monthly
    UNPIVOT (v FOR measure IN (avg_tip_amount, avg_total_amount, avg_fare_amount))
),
st AS (
    SELECT service, measure, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS bw, min(v) AS lo, max(v) AS hi
    FROM vals GROUP BY 1, 2 HAVING count(*) >= 2 AND stddev_samp(v) > 0
),
grid AS (
    SELECT service, measure, n, bw, CAST(i.range AS INTEGER) AS point,
           lo - 3 * bw + i.range * (hi - lo + 6 * bw) / 199 AS x
    FROM st CROSS JOIN range(0, 200) i
)
SELECT g.service, g.measure, g.point, g.x,
       sum(exp(-0.5 * ((g.x - v.v) / g.bw) * ((g.x - v.v) / g.bw))) / (g.n * g.bw * sqrt(2 * pi())) AS density
FROM grid g JOIN vals v ON v.service = g.service AND v.measure = g.measure
GROUP BY g.service, g.measure, g.point, g.x, g.n, g.bw"""
)
