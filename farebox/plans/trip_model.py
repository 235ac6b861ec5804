"""Regression of a single cab trip's total amount on what is known without its money columns.

One linear model per fleet learns from every clean trip before 2020. Spark solves
it from sums over the trips, so training reads them once, however many there are. The
model's own first step derives the features, so a saved model scores new trips as
delivered by :func:`farebox.sources.cab.read_cab_trips`.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.cleaning import clean_cab_trips, ts
from farebox.operators.sets import union_by_name
from farebox.sources.cab import CAB_SERVICES, read_cab_trips
from farebox.sources.sinks import check_row_counts, write_partitioned

# Trips from this pickup time on are for testing.
TEST_FROM = "2020-01-01 00:00:00"

# Features of a trip. Distance and duration are bounded, since a forgotten meter says little about the price;
# rate codes 2 to 5 are the airport, county and negotiated fares; zones 132, 138 and 1 are the airports.
SECONDS = "(unix_timestamp(dropoff_datetime) - unix_timestamp(pickup_datetime))"
FEATURES = {
    "miles": "least(greatest(trip_distance, 0), 60)",
    "long_miles": "greatest(least(trip_distance, 60) - 10, 0)",
    "minutes": f"least(greatest({SECONDS}, 0), 7200) / 60",
    "unfinished": f"double({SECONDS} > 14400)",
    "evening": "double(hour(pickup_datetime) BETWEEN 16 AND 19)",
    "night": "double(hour(pickup_datetime) >= 20 OR hour(pickup_datetime) < 6)",
    "weekend": "double(dayofweek(pickup_datetime) IN (1, 7))",
    "passengers": "least(passenger_count, 6)",
    "card": "double(coalesce(payment_type, 0) = 1)",
    **{f"rate_{code}": f"double(RatecodeID = {code})" for code in (2, 3, 4, 5)},
    "from_airport": "double(PULocationID IN (1, 132, 138))",
    "to_airport": "double(DOLocationID IN (1, 132, 138))",
}


def trip_amount_pipeline() -> Pipeline:
    """Features by SQL, then a linear regression of ``total_amount`` solved in one pass over the trips."""
    derived = ", ".join(f"double({value}) AS f_{name}" for name, value in FEATURES.items())
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {derived} FROM __THIS__"),
            VectorAssembler(inputCols=[f"f_{name}" for name in FEATURES], outputCol="features"),
            LinearRegression(labelCol="total_amount", solver="normal", regParam=1e-6),
        ]
    )


def predict_amounts(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """``trips`` with the model's ``prediction`` of their total amount. They need no ``total_amount``."""
    return model.transform(trips).select(*trips.columns, "prediction")


def trip_amount_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Error of the per-trip amount model on its training trips (before 2020) and on all later ones, per fleet.

    ``baseline_rmse`` is the error of always predicting the fleet's mean training amount. With
    ``out``, each fitted model is saved to ``out/model/<fleet>`` and the prediction of every
    later trip to ``out/predictions``, partitioned by fleet and source month. A fleet
    without training trips has no model and no rows.
    """
    split = F.when(F.col("pickup_datetime") < ts(TEST_FROM), "train").otherwise("test")
    scored = []
    for service in CAB_SERVICES:
        trips = clean_cab_trips(read_cab_trips(spark, root, [service])).drop("time_diff", "speed").withColumn("split", split)
        train = trips.filter("split = 'train'")
        mean = train.agg(F.avg("total_amount")).first()[0]
        if mean is None:
            continue
        model = trip_amount_pipeline().fit(train)
        if out is not None:
            model.write().overwrite().save(f"{out.rstrip('/')}/model/{service}")
        scored.append(predict_amounts(model, trips).withColumn("mean", F.lit(mean)))
    if not scored:
        return spark.createDataFrame([], "service string, split string, trips bigint, rmse double, baseline_rmse double")
    predicted = union_by_name(scored)
    if out is not None:
        later, path = predicted.filter("split = 'test'").drop("split", "mean"), f"{out.rstrip('/')}/predictions"
        write_partitioned(later, path, ["service", "source_month"], replace_all=True)
        check_row_counts(later, spark.read.schema(later.schema).parquet(path), ["service", "source_month"])

    def error(guess: str) -> F.Column:
        return F.sqrt(F.avg(F.pow(F.col(guess) - F.col("total_amount"), 2)))

    return predicted.groupBy("service", "split").agg(
        F.count(F.lit(1)).alias("trips"), error("prediction").alias("rmse"), error("mean").alias("baseline_rmse")
    )
