"""Regression of the monthly mean cab total on monthly features.

The monthly cab report rows (one per service and pickup month) are split by
date into training months (2017-2019) and test months (2020-2023). Four
features are scaled by their training standard deviation, without centring,
and a random forest is fitted per service on the training months only.

The monthly table is small (one row per month) but derived from every trip;
it is checkpointed once, so the many passes of fitting never rescan trips.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.calendar import month_start_from_label
from farebox.operators.reshape import report_order
from farebox.plans.cab import MONTHLY_BY_SOURCE_CTE, cab_monthly_metrics_by_source, combine_monthly
from farebox.sources.cab import CAB_SERVICES
from farebox.sources.sinks import write_report_csv
from farebox.streaming.state import checkpointed

# Monthly report columns used as features, and their output names.
FEATURES = [
    ("avg_time_diff", "f_time_diff"),
    ("avg_tip_amount", "f_tip"),
    ("total_passenger_count", "f_passengers"),
    ("avg_speed", "f_speed"),
]

TRAIN = ("2017-01-01", "2019-12-31")
TEST = ("2020-01-01", "2023-12-31")
SEED = 42


def split_months(monthly: DataFrame, train: tuple[str, str] = TRAIN, test: tuple[str, str] = TEST) -> DataFrame:
    """Add ``month_start`` and ``split`` (``train``/``test``, inclusive date ranges); other months drop."""
    ms = month_start_from_label("month_year")
    split = F.when(ms.between(F.lit(train[0]).cast("date"), F.lit(train[1]).cast("date")), F.lit("train")).when(
        ms.between(F.lit(test[0]).cast("date"), F.lit(test[1]).cast("date")), F.lit("test")
    )
    return monthly.withColumn("month_start", ms).withColumn("split", split).filter(F.col("split").isNotNull())


def model_input(spark: SparkSession, root: str) -> DataFrame:
    """Monthly report rows with split, single-precision label and raw single-precision features."""
    monthly = split_months(combine_monthly(cab_monthly_metrics_by_source(spark, root)))
    return monthly.select(
        "service",
        "month_year",
        "month_start",
        "split",
        F.col("avg_total_amount").cast("float").cast("double").alias("label"),
        *[F.col(src).cast("float").cast("double").alias(src) for src, _ in FEATURES],
    )


def scale_by_train_spread(rows: DataFrame) -> DataFrame:
    """Divide each feature by its sample standard deviation over the service's train rows.

    No centring; a feature with zero or undefined spread scales to 0. The
    spread is a window over each service's monthly rows (one per month).
    """
    per_service = Window.partitionBy("service")
    train = F.col("split") == "train"
    scaled = []
    for src, out in FEATURES:
        sd = F.stddev_samp(F.when(train, F.col(src))).over(per_service)
        scaled.append(F.when(sd > 0, F.col(src) / sd).otherwise(F.lit(0.0)).alias(out))
    return rows.select("service", "month_year", "month_start", "split", "label", *scaled)


def cab_model_features(spark: SparkSession, root: str) -> DataFrame:
    """Model input table: monthly rows split into train and test with features scaled by training spread."""
    return scale_by_train_spread(model_input(spark, root))


def amount_pipeline(seed: int = SEED) -> Pipeline:
    """Assemble features, scale by standard deviation (no centring) and fit a 20-tree forest."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=[src for src, _ in FEATURES], outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True),
            RandomForestRegressor(
                featuresCol="features", labelCol="label", numTrees=20, maxDepth=5, maxBins=32,
                impurity="variance", seed=seed,
            ),
        ]
    )


def fit_amount_models(rows: DataFrame, seed: int = SEED) -> dict[str, PipelineModel]:
    """One fitted pipeline per cab service, trained on that service's train months only.

    The training rows are put in one month-ordered partition so the forest's
    row sampling, and thus the model, repeats exactly for a given seed. They
    are one row per month, so their number is bounded by the calendar. The
    services' fits are independent, so they are submitted from separate
    threads and their Spark jobs run side by side.
    """

    def fit(service: str) -> PipelineModel | None:
        train = (
            rows.filter((F.col("service") == service) & (F.col("split") == "train"))
            .repartition(1)
            .sortWithinPartitions("month_start")
        )
        if train.limit(1).count() == 0:
            return None
        return amount_pipeline(seed).fit(train)

    with ThreadPoolExecutor(len(CAB_SERVICES)) as pool:
        fitted = dict(zip(CAB_SERVICES, pool.map(fit, CAB_SERVICES)))
    return {service: m for service, m in fitted.items() if m is not None}


def cab_amount_model(spark: SparkSession, root: str, seed: int = SEED, out: str | None = None) -> DataFrame:
    """Fit the per-service forest on train months and predict every train and test month.

    With ``out``, the predictions are saved as one headed CSV per service and split.
    """
    rows = checkpointed(model_input(spark, root))
    models = fit_amount_models(rows, seed)
    frames = [
        m.transform(rows.filter(F.col("service") == s)).select(
            "service", "month_year", "month_start", "split", F.col("label").alias("avg_total_amount"), "prediction"
        )
        for s, m in models.items()
    ]
    if not frames:
        return rows.select(
            "service", "month_year", "split", F.col("label").alias("avg_total_amount"), F.lit(None).cast("double").alias("prediction")
        ).limit(0)
    preds = frames[0]
    for f in frames[1:]:
        preds = preds.unionByName(f)
    if out is not None:
        write_report_csv(preds.drop("month_start"), out, sort_by=["month_year"], partition_by=["service", "split"])
    return report_order(preds, "service", "month_start").drop("month_start")


def model_error(preds: DataFrame) -> DataFrame:
    """Per service and split: months, root-mean-square error, and the error of predicting the train mean."""
    mu = F.avg(F.when(F.col("split") == "train", F.col("avg_total_amount"))).over(Window.partitionBy("service"))
    j = preds.withColumn("mu", mu)
    return j.groupBy("service", "split").agg(
        F.count(F.lit(1)).alias("months"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("avg_total_amount"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("mu") - F.col("avg_total_amount"), 2))).alias("baseline_rmse"),
    )


def cab_amount_model_error(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Train and test RMSE of the monthly total-amount forest, with the mean-predictor baseline."""
    return model_error(cab_amount_model(spark, root, seed))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CAB_MODEL_FEATURES_SQL = (
    MONTHLY_BY_SOURCE_CTE
    + """,
mi AS (
    SELECT service, month_year, CAST(strptime(month_year, '%m-%Y') AS DATE) AS month_start,
           CAST(CAST(avg_total_amount AS FLOAT) AS DOUBLE) AS label,
           CAST(CAST(avg_time_diff AS FLOAT) AS DOUBLE) AS td, CAST(CAST(avg_tip_amount AS FLOAT) AS DOUBLE) AS tip,
           CAST(CAST(total_passenger_count AS FLOAT) AS DOUBLE) AS pc, CAST(CAST(avg_speed AS FLOAT) AS DOUBLE) AS sp
    FROM monthly
),
ms AS (
    SELECT *, CASE WHEN month_start BETWEEN DATE '2017-01-01' AND DATE '2019-12-31' THEN 'train'
                   WHEN month_start BETWEEN DATE '2020-01-01' AND DATE '2023-12-31' THEN 'test' END AS split
    FROM mi
),
sd AS (
    SELECT service, stddev_samp(td) AS s_td, stddev_samp(tip) AS s_tip, stddev_samp(pc) AS s_pc, stddev_samp(sp) AS s_sp
    FROM ms WHERE split = 'train' GROUP BY service
)
SELECT ms.service, month_year, month_start, split, label,
       CASE WHEN s_td > 0 THEN td / s_td ELSE 0.0 END AS f_time_diff,
       CASE WHEN s_tip > 0 THEN tip / s_tip ELSE 0.0 END AS f_tip,
       CASE WHEN s_pc > 0 THEN pc / s_pc ELSE 0.0 END AS f_passengers,
       CASE WHEN s_sp > 0 THEN sp / s_sp ELSE 0.0 END AS f_speed
FROM ms LEFT JOIN sd ON sd.service = ms.service
WHERE split IS NOT NULL"""
)
