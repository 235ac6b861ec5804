"""Monthly files named by month, with drifting column types, and the per-company store."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from farebox.operators.sets import union_all, union_by_name
from farebox.plans import etl
from farebox.sources.files import month_range, read_vendor_store, scan_monthly_files


def _write_monthly(src: str, folder: str, n_months: int) -> list[dt.date]:
    t = pq.read_table(src).to_pandas()
    months = sorted(t.source_month.unique())[:n_months]
    for i, m in enumerate(months):
        part = t[t.source_month == m].drop(columns=["source_month"])
        if i % 2:
            # alternate files store passenger_count as integers, as some monthly files do
            part = part.assign(passenger_count=part.passenger_count.fillna(0).astype("int64"))
        pq.write_table(pa.Table.from_pandas(part, preserve_index=False), f"{folder}/yellow_tripdata_{m:%Y-%m}.parquet")
    return months


def test_scan_monthly_files_drift_and_absent_months(spark, small):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    months = _write_monthly(os.path.join(small, "yellow_trips.parquet"), folder, 6)
    wanted = months + [dt.date(2030, 1, 1)]
    trips, missing = scan_monthly_files(spark, folder, "yellow", wanted)
    assert missing == [dt.date(2030, 1, 1)]
    assert dict(trips.dtypes)["passenger_count"] == "double"
    got = {r["source_month"]: r["n"] for r in trips.groupBy("source_month").agg(F.count(F.lit(1)).alias("n")).collect()}
    src = spark.read.parquet(os.path.join(small, "yellow_trips.parquet"))
    want = {r["source_month"]: r["n"] for r in src.filter(F.col("source_month").isin(*months)).groupBy("source_month").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == want


def test_month_range_is_inclusive():
    assert month_range("2019-11", "2020-02") == [dt.date(2019, 11, 1), dt.date(2019, 12, 1), dt.date(2020, 1, 1), dt.date(2020, 2, 1)]


def test_vendor_store_prunes_by_company_and_year(spark, small):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    etl.ride_hail_vendor_split(spark, small, out=store)
    df = read_vendor_store(spark, store, companies=["uber"], years=[2020])
    assert "PartitionFilters: [isnotnull(company" in df._jdf.queryExecution().executedPlan().toString()
    want = etl.ride_hail_vendor_split(spark, small).filter("company = 'uber' AND year(source_month) = 2020").count()
    assert df.count() == want


def test_unions(spark):
    schema = StructType([StructField("k", StringType()), StructField("n", LongType())])
    assert union_all(spark, [], schema).count() == 0
    a = spark.createDataFrame([("x", 1)], "a STRING, b INT")
    b = spark.createDataFrame([("x", 1)], "c STRING, d INT")
    u = union_all(spark, [a, b], schema)
    assert u.columns == ["k", "n"] and u.count() == 2 and dict(u.dtypes)["n"] == "bigint"
    c = spark.createDataFrame([(1, "y")], "n INT, k STRING")
    assert sorted(tuple(r) for r in union_by_name([a.toDF("k", "n"), c]).collect()) == [("x", 1), ("y", 1)]
