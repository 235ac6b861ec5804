"""The resampled band has no fixed output; check its laws."""

from __future__ import annotations

from farebox.plans import ride_hail


def test_band_contains_the_mean_and_repeats(spark, small):
    a = ride_hail.vendor_comparison_bootstrap(spark, small, resamples=200)
    rows = a.collect()
    assert rows
    for r in rows:
        assert r["ci_low"] <= r["mean_pickups"] + 1e-9 and r["mean_pickups"] <= r["ci_high"] + 1e-9 or r["zones"] < 3
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        b = ride_hail.vendor_comparison_bootstrap(spark, small, resamples=200).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, b))
