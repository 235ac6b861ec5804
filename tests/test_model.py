"""The monthly amount forest has no fixed output; its laws are checked instead."""

from __future__ import annotations

from pyspark.sql import functions as F

from farebox.plans import model


def test_predictions_are_repeatable_bounded_and_beat_the_mean(spark, medium):
    a = model.cab_amount_model(spark, medium).orderBy("service", "month_year").collect()
    b = model.cab_amount_model(spark, medium).orderBy("service", "month_year").collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
    feats = model.cab_model_features(spark, medium)
    ranges = {
        r["service"]: (r["lo"], r["hi"])
        for r in feats.filter(F.col("split") == "train").groupBy("service").agg(F.min("label").alias("lo"), F.max("label").alias("hi")).collect()
    }
    for r in a:
        lo, hi = ranges[r["service"]]
        assert lo - 1e-9 <= r["prediction"] <= hi + 1e-9
    err = {(r["service"], r["split"]): r for r in model.cab_amount_model_error(spark, medium).collect()}
    for service in ranges:
        tr = err[(service, "train")]
        assert 0 <= tr["rmse"] < tr["baseline_rmse"]
        assert tr["months"] == feats.filter((F.col("split") == "train") & (F.col("service") == service)).count()


def test_features_scale_train_rows_to_unit_spread(spark, medium):
    f = model.cab_model_features(spark, medium).filter(F.col("split") == "train")
    for r in f.groupBy("service").agg(*[F.stddev_samp(c).alias(c) for c in ("f_time_diff", "f_tip", "f_passengers", "f_speed")]).collect():
        for c in ("f_time_diff", "f_tip", "f_passengers", "f_speed"):
            assert abs(r[c] - 1.0) < 1e-9 or r[c] == 0.0
