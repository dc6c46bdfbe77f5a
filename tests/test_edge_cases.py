"""Malformed payloads, empty layers, missing categories and files without rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from cabline.operators.curate import decode_trips, to_bronze
from cabline.operators.messages import object_keys
from cabline.operators.models import PRESETS, build_encoding
from cabline.operators.reports import flag_rates, headline
from cabline.plans.exploration import hourly_trip_counts
from cabline.plans.layers import feature_rows, messages_table, silver_rows
from cabline.sources.tables import dataset_inventory, query_layers

# Made-up payloads: one object, objects with bare tokens, and malformed text.
PAYLOADS = {
    '{"VendorID": 1, "fare_amount": 7.5}': ["VendorID", "fare_amount"],
    '{"fare_amount": NaN, "note": "a, NaN, b", "x": -Infinity}': ["fare_amount", "note", "x"],
    '{"VendorID": 1} and more': None,
    '{"VendorID": 1}, {"VendorID": 2}': None,
    "{'VendorID': 1}": None,
    '["VendorID"]': None,
    "{}": [],
}


def test_object_keys(spark):
    rows = spark.createDataFrame([(p,) for p in PAYLOADS], "p string")
    assert {r[0]: r[1] for r in rows.select("p", object_keys(F.col("p"))).collect()} == PAYLOADS


def test_malformed_objects_give_null_fields(spark, small_tables):
    one = messages_table(spark, small_tables).where("value is not null").limit(1)
    rows = one.drop("value").withColumn("value", F.explode(F.array(*map(F.lit, PAYLOADS)))).withColumn(
        "value", F.encode("value", "utf-8"))
    found = decode_trips(to_bronze(rows.select(*one.columns))).select("VendorID", "fare_amount").collect()
    assert sorted((r[0] or 0, str(r[1])) for r in found) == [
        (0, "None"), (0, "None"), (0, "None"), (0, "None"), (0, "nan"), (1, "7.5")]


def test_reports_of_no_trips(spark, small_tables):
    rates = flag_rates(feature_rows(spark, small_tables).limit(0)).first()
    assert tuple(rates) == (0, None, None)
    assert headline(silver_rows(spark, small_tables).limit(0)).first()["trips"] == 0


def test_missing_category_is_coded_zero(spark):
    fs = PRESETS["engineered"]
    row = {c: 1.0 for c in fs.numeric} | {c: "b" for c in fs.label_coded}
    schema = ", ".join(f"{c} {'string' if c in fs.label_coded else 'double'}" for c in row)
    rows = spark.createDataFrame([tuple(row.values()),
                                  tuple(None if c == "distance_bin" else v for c, v in row.items())], schema)
    encoding = build_encoding(fs, {c: ["a", "b"] for c in fs.label_coded})
    for stage in encoding.stages:
        rows = stage.transform(rows)
    at = encoding.names.index("distance_bin")
    assert sorted(r["features"].toArray()[at] for r in rows.collect()) == [0.0, 1.0]


def test_inventory_counts_files_without_rows(spark, scratch):
    spark.range(10).coalesce(1).write.parquet(f"{scratch}/t")
    spark.range(10).limit(0).coalesce(1).write.mode("append").parquet(f"{scratch}/t")
    row = dataset_inventory(spark, {"t": f"{scratch}/t"}).first()
    assert (row["row_count"], row["data_files"]) == (10, 2)


def test_queries_leave_the_sessions_views_alone(spark):
    spark.range(3).createOrReplaceTempView("silver")
    assert query_layers(spark, "SELECT count(*) FROM {silver}", {"silver": spark.range(5)}).first()[0] == 5
    assert spark.table("silver").count() == 3


def test_reports_skip_hashes_and_zones_they_do_not_use(spark, small_tables):
    plan = hourly_trip_counts(spark, small_tables)._jdf.queryExecution().optimizedPlan().toString()
    assert "sha2" not in plan and "Join" not in plan
