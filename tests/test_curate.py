"""Decoding, validity rules, zone joins and the layer plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cabline.functions.times import parse_trip_time
from cabline.operators import curate
from cabline.plans import layers
from cabline.schema import GOLD_COLUMNS, SILVER_COLUMNS


def envelopes(spark, values):
    rows = [(b"1", v.encode() if isinstance(v, str) else v, "t", 0, i, dt.datetime(2025, 2, 3))
            for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, "
              "timestamp timestamp")


def test_empty_payloads_drop_but_blank_and_malformed_stay(spark):
    bronze = curate.to_bronze(envelopes(spark, [None, "", " ", "{bad"]))
    assert sorted(r.raw_json for r in bronze.collect()) == [" ", "{bad"]


def test_decode_drops_blank_and_non_objects(spark):
    payloads = [" ", "{bad", "{}", "[]", "null", '"str"', "12", '{"PULocationID": 142.0, "VendorID": 2}']
    parsed = curate.decode_trips(curate.to_bronze(envelopes(spark, payloads)))
    rows = parsed.orderBy("source_offset").collect()
    assert [r.source_offset for r in rows] == [1, 2, 7]
    assert rows[2].PULocationID is None and rows[2].VendorID == 2
    assert all(r.tpep_pickup_datetime is None for r in rows)


def test_payload_hash_is_of_bytes_as_received(spark):
    # Made-up payload for the test: "a" followed by a byte that is not valid UTF-8.
    raw = b"\x61\xff"
    row = curate.to_bronze(envelopes(spark, [raw])).first()
    import hashlib
    assert row.raw_json_sha256 == hashlib.sha256(raw).hexdigest()
    assert row.raw_json == "a�"


def test_time_parsing_accepts_t_or_space_only(spark):
    df = spark.createDataFrame([("2023-01-01T00:32:10",), ("2023-01-01 00:32:10",), ("junk",),
                                ("01/05/2025 08:12",), ("2025-01-05",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_trip_time(F.col("s"))).collect()]
    want = dt.datetime(2023, 1, 1, 0, 32, 10)
    assert got == [want, want, None, None, None, None]


def _valid_trip(**changes):
    base = {"pickup_datetime": dt.datetime(2025, 1, 5, 8, 0, 0),
            "dropoff_datetime": dt.datetime(2025, 1, 5, 8, 10, 0),
            "trip_distance": 2.0, "fare_amount": 10.0, "PULocationID": 1, "DOLocationID": 2,
            "passenger_count": 1.0}
    base.update(changes)
    return base


def _kept(spark, trips):
    schema = ("pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
              "trip_distance double, fare_amount double, PULocationID int, DOLocationID int, "
              "passenger_count double")
    cols = [c.split()[0] for c in schema.split(", ")]
    df = spark.createDataFrame([tuple(t[c] for c in cols) for t in trips], schema)
    df = df.withColumn("trip_duration_minutes", F.round(
        (F.unix_timestamp("dropoff_datetime") - F.unix_timestamp("pickup_datetime")) / 60.0, 2))
    df = df.withColumn("__i", F.monotonically_increasing_id())
    return curate.filter_valid(df).count()


def test_distance_bounds(spark):
    vals = [0.0, 0.01, 100.0, 100.01, None, float("nan")]
    assert [_kept(spark, [_valid_trip(trip_distance=v)]) for v in vals] == [0, 1, 1, 0, 0, 0]


def test_fare_bounds(spark):
    vals = [-5.0, 0.0, 0.01, 500.0, 500.01]
    assert [_kept(spark, [_valid_trip(fare_amount=v)]) for v in vals] == [0, 0, 1, 1, 0]


def test_duration_bounds(spark):
    start = dt.datetime(2025, 1, 5, 8, 0, 0)
    secs = [-60, 0, 1, 14400, 14401]
    got = [_kept(spark, [_valid_trip(dropoff_datetime=start + dt.timedelta(seconds=s))])
           for s in secs]
    assert got == [0, 0, 1, 1, 0]


def test_passenger_bounds(spark):
    vals = [None, -1.0, 0.0, 8.0, 9.0, float("nan")]
    assert [_kept(spark, [_valid_trip(passenger_count=v)]) for v in vals] == [1, 0, 1, 1, 0, 0]


def test_missing_location_drops(spark):
    assert _kept(spark, [_valid_trip(PULocationID=None)]) == 0


def test_zone_typing_trims_spaces_only(spark):
    raw = spark.createDataFrame([(" 31", " Eastmoor ", "\tTab Zone ", None), ("x", "B", "", "Core")],
                                "LocationID string, Borough string, Zone string, service_zone string")
    rows = curate.type_zones(raw).collect()
    assert (rows[0].LocationID, rows[0].borough, rows[0].zone, rows[0].service_zone) == (
        31, "Eastmoor", "\tTab Zone", None)
    assert rows[1].LocationID is None and rows[1].zone == ""


def test_unmatched_zone_and_null_cell_become_unknown(spark):
    zones = spark.createDataFrame([(1, "A", "North AIRPORT", None)],
                                  "LocationID int, borough string, zone string, service_zone string")
    trips = spark.createDataFrame([(1, 999)], "PULocationID int, DOLocationID int")
    row = curate.attach_zones(trips, zones).first()
    assert row.pickup_borough == "A" and row.pickup_service_zone == "Unknown"
    assert row.dropoff_borough == "Unknown" and row.dropoff_zone == "Unknown"


def test_silver_schema_counts_and_gold(spark, tables):
    silver = layers.silver_rows(spark, tables)
    assert silver.columns == SILVER_COLUMNS
    counts = curate.layer_counts(layers.bronze_rows(spark, tables)).first()
    assert counts.bronze_rows >= counts.parsed_rows >= counts.silver_rows
    assert silver.count() == counts.silver_rows
    gold = layers.gold_rows(spark, tables)
    assert gold.columns == GOLD_COLUMNS
    assert gold.count() == counts.silver_rows


def test_silver_plan_parses_once_and_broadcasts_zones(spark, tables):
    plan = layers.silver_rows(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_odd_tables_curate(spark, odd_tables):
    silver = layers.silver_rows(spark, odd_tables)
    counts = curate.layer_counts(layers.bronze_rows(spark, odd_tables)).first()
    assert silver.count() == counts.silver_rows
    assert silver.where(F.col("pickup_borough").isNull()).count() == 0


def test_leaky_columns():
    assert "tip_amount" in curate.leaky_columns("fare_amount")
    assert "trip_duration_minutes" in curate.leaky_columns("fare_amount")
    assert curate.leaky_columns("trip_duration_minutes") == [
        "trip_duration_minutes", "tpep_dropoff_datetime", "dropoff_datetime"]


def test_raw_profiles(spark, tables):
    from cabline.sources.tables import read_trips, table_path
    raw = read_trips(spark, table_path(tables, "trip_records"))
    feats = curate.prepare_raw(raw, "features")
    assert "label" in feats.columns and "fare_amount" not in feats.columns
    assert feats.where("pickup_borough != 'Unknown' or dropoff_zone != 'Unknown'").count() == 0
    train = curate.prepare_raw(raw, "training")
    assert train.count() >= feats.count() == curate.prepare_raw(raw, "eda").count()
    report = curate.prepare_raw(raw, "report")
    assert report.agg(F.max("label" if "label" in report.columns else "fare_amount")).first()[0] <= 200
