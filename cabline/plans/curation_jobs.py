"""Jobs that build, store and read the curated layers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabline.functions.features import engineer_features as add_features
from cabline.operators.curate import leaky_columns, prepare_raw
from cabline.operators.reports import BOROUGH_FLOWS_SQL, late_arrivals, zone_pair_stats
from cabline.plans.layers import (
    SILVER_PARTITIONS, LayerPaths, curate_silver as rebuild_silver, gold_rows,
    ingest_topic, read_silver, recover_silver, refresh_layers as run_refresh, silver_rows, trip_rows, zones_table,
)
from cabline.schema import CALENDAR_COLUMNS, GOLD_COLUMNS
from cabline.session import new_run_dir
from cabline.sources.tables import (
    export_features, query_layers, read_layer, read_trips, table_path, write_layer,
)

log = logging.getLogger("cabline")


def curate_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingests the topic into Bronze, rebuilds Silver in full from it, reports
    the row counts of each stage and returns the stored Silver."""
    paths = LayerPaths(new_run_dir(spark, "layers"))
    ingest_topic(spark, table_path(tables_dir, "trip_messages"), paths.bronze,
                 paths.bronze_checkpoint)
    report = rebuild_silver(spark, paths.bronze, table_path(tables_dir, "taxi_zones"), paths.silver)
    log.info("curate: %s", report)
    return read_silver(spark, paths.silver)


def store_silver(spark: SparkSession, tables_dir: str) -> str:
    """Writes Silver derived from the tables to a new location; returns it."""
    path = f"{new_run_dir(spark, 'layers')}/silver"
    write_layer(silver_rows(spark, tables_dir), path, partition_by=SILVER_PARTITIONS)
    return path


def _stored_gold(spark: SparkSession, tables_dir: str, target: str, name: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'layers')}/{name}"
    write_layer(gold_rows(spark, tables_dir, target), path)
    return read_layer(spark, path).select(*GOLD_COLUMNS)


def build_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrites a Gold fare table built from Silver and returns it."""
    return _stored_gold(spark, tables_dir, "fare_amount", "gold")


def build_duration_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrites a Gold table whose label is the trip duration in minutes."""
    return _stored_gold(spark, tables_dir, "trip_duration_minutes", "gold_duration")


def refresh_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic to Bronze to Silver to Gold in order; returns the new Gold."""
    paths = LayerPaths(new_run_dir(spark, "layers"))
    run_refresh(spark, table_path(tables_dir, "trip_messages"),
                table_path(tables_dir, "taxi_zones"), paths)
    return read_layer(spark, paths.gold).select(*GOLD_COLUMNS)


def engineer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold plus six engineered columns, exported as Parquet and read back."""
    path = f"{new_run_dir(spark, 'layers')}/features"
    rows, cols = export_features(add_features(gold_rows(spark, tables_dir)), path)
    log.info("features exported: %d rows, %d columns", rows, cols)
    return spark.read.parquet(path)


def borough_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup and dropoff borough, one SQL statement over stored Silver."""
    silver = read_layer(spark, store_silver(spark, tables_dir))
    return query_layers(spark, BOROUGH_FLOWS_SQL, {"silver": silver})


def zone_pair_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, mean fare and median duration per pickup and dropoff zone pair
    over Silver, with the zone names of both ends.  The trips are aggregated
    before any zone join, so names are looked up once per pair, not per trip."""
    trips = trip_rows(spark, tables_dir)
    return zone_pair_stats(trips, zones_table(spark, tables_dir))


def late_trip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver trips per pickup month and broker day: which deliveries land in
    months that have already ended."""
    return late_arrivals(trip_rows(spark, tables_dir))


def load_zone_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed zone lookup."""
    return zones_table(spark, tables_dir)


RAW_COLUMNS_EDA = ["trip_duration_minutes"] + CALENDAR_COLUMNS
RAW_COLUMNS_REPORT = ["trip_duration_minutes", "pickup_date", "pickup_hour",
                      "pickup_day_of_week"]


def prepare_raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw file cleaned for exploration when no Silver exists."""
    raw = read_trips(spark, table_path(tables_dir, "trip_records"))
    return prepare_raw(raw, "eda").select(*raw.columns, *RAW_COLUMNS_EDA)


def prepare_raw_report_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw file cleaned with the fare report's looser rule."""
    raw = read_trips(spark, table_path(tables_dir, "trip_records"))
    return prepare_raw(raw, "report").select(*raw.columns, *RAW_COLUMNS_REPORT)


def leak_free_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per prediction target, the Silver columns allowed as features."""
    cols = silver_rows(spark, tables_dir).columns
    rows = []
    for target, pre_trip in (("fare_amount", True), ("trip_duration_minutes", True)):
        barred = set(leaky_columns(target, pre_trip))
        rows += [(target, c) for c in cols if c not in barred]
    return spark.createDataFrame(rows, "target string, column_name string")



def recover_legacy_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that a rebuild of Silver gains by reading older producers' messages in full."""
    paths = LayerPaths(new_run_dir(spark, "layers"))
    ingest_topic(spark, table_path(tables_dir, "trip_messages"), paths.bronze, paths.bronze_checkpoint)
    gained = recover_silver(spark, paths.bronze, table_path(tables_dir, "taxi_zones"), paths.silver)
    return gained.select(F.col("source_topic").alias("topic"), F.col("source_partition").alias("partition"),
                         F.col("source_offset").alias("offset"), "change", "VendorID", "passenger_count",
                         "PULocationID", "DOLocationID", "payment_type", "airport_fee")
