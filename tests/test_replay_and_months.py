"""Resumed replays, monthly files of different layouts, and trips under way, on made-up trips."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from cabline.operators.reports import peak_under_way
from cabline.sources.tables import RAW_TRIP_TYPES, read_monthly_trips


def test_monthly_files_of_any_layout(spark, scratch):
    spark.range(2).select(F.col("id").alias("vendorid"), F.lit(1.5).alias("Airport_fee")).write.parquet(f"{scratch}/a")
    spark.range(1).select(F.lit(float("nan")).alias("airport_fee"), F.lit("x").alias("other"),
                          F.lit(7).alias("VendorID")).write.parquet(f"{scratch}/b")
    got = read_monthly_trips(spark, [f"{scratch}/a", f"{scratch}/b"])
    assert got.dtypes == [("file_no", "int"), *RAW_TRIP_TYPES.items()]
    assert sorted(map(str, got.select("file_no", "VendorID", "airport_fee", "fare_amount").collect())) == [
        "Row(file_no=1, VendorID=0, airport_fee=1.5, fare_amount=None)",
        "Row(file_no=1, VendorID=1, airport_fee=1.5, fare_amount=None)",
        "Row(file_no=2, VendorID=7, airport_fee=nan, fare_amount=None)"]


def test_trips_under_way_equal_a_count_at_every_moment(spark):
    rng = random.Random(6)
    day, second = dt.datetime(2025, 1, 31, 22), dt.timedelta(seconds=1)
    trips = []
    for _ in range(60):
        start = day + rng.randrange(0, 9000, 300) * second + rng.choice([0, 0.5]) * second
        trips.append((start, start + rng.choice([300, 900, 3600, 9000]) * second))
    trips += [(dt.datetime(2094, 1, 1, 23), dt.datetime(2094, 1, 2))] * 2
    frame = spark.createDataFrame(trips, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    want, hour = [], dt.timedelta(hours=1)
    for start in {a.replace(minute=0, second=0, microsecond=0) + i * hour for a, _ in trips for i in range(5)}:
        moments = {start, *(a for a, _ in trips if start <= a < start + hour)}
        peak, at = max((sum(a <= m < b for a, b in trips), -m.timestamp()) for m in moments)
        if peak:
            want.append((start, peak, dt.datetime.fromtimestamp(-at)))
    assert sorted(map(tuple, peak_under_way(frame).collect())) == sorted(want)
