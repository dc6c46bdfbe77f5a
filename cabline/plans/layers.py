"""The curation jobs: topic to Bronze to Silver to Gold.

Two routes build the same rows.  The stored route streams the topic into a
Bronze location, then rebuilds Silver and Gold in full from what is stored.
The lazy route (``*_rows``) derives each layer as a plan straight over the
source tables, which is what exploration and modelling read when no stored
layer is wanted.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cabline.functions.features import engineer_features
from cabline.operators.curate import (
    attach_zones, decode_trips, derive_times, filter_valid, to_bronze, to_gold, to_silver, valid_trips,
)
from cabline.operators.legacy import recovered_trips
from cabline.schema import SILVER_COLUMNS
from cabline.sources.tables import read_layer, read_zones, table_path, write_layer
from cabline.session import spread
from cabline.streaming.ingest import IngestResult, ingest, read_messages

log = logging.getLogger("cabline")

SILVER_PARTITIONS = ("pickup_year", "pickup_month")
LINEAGE_KEYS = ("source_partition", "source_offset")


# ---------------------------------------------------------------- lazy route

def messages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip topic's envelopes as a batch table, spread over the cores."""
    return spread(spark.read.parquet(table_path(tables_dir, "trip_messages")))


def zones_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed zone lookup."""
    return read_zones(spark, table_path(tables_dir, "taxi_zones"))


def bronze_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze as the ingest would store it, derived in batch from the topic."""
    return to_bronze(messages_table(spark, tables_dir))


def trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver's trips without their zone columns, for reports that need none."""
    return valid_trips(bronze_rows(spark, tables_dir))


def silver_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver derived from the topic and the zone lookup."""
    return to_silver(bronze_rows(spark, tables_dir), zones_table(spark, tables_dir))


def gold_rows(spark: SparkSession, tables_dir: str, target: str = "fare_amount",
              lineage: bool = False) -> DataFrame:
    """Gold derived from Silver; ``lineage`` keeps the source partition and offset."""
    return to_gold(silver_rows(spark, tables_dir), target,
                   carry=LINEAGE_KEYS if lineage else ())


def feature_rows(spark: SparkSession, tables_dir: str, lineage: bool = False) -> DataFrame:
    """Gold plus the six engineered columns."""
    return engineer_features(gold_rows(spark, tables_dir, lineage=lineage))


# ---------------------------------------------------------------- stored route

def ingest_topic(spark: SparkSession, topic: str, bronze_path: str, checkpoint: str,
                 fmt: str = "parquet", max_per_trigger: int | None = None) -> IngestResult:
    """Drains the topic into Bronze from the earliest offset, then stops."""
    stream = read_messages(spark, topic, fmt=fmt, max_per_trigger=max_per_trigger)
    return ingest(stream, bronze_path, checkpoint)


@dataclass
class CurateReport:
    """Rows seen at each stage of one Silver rebuild."""
    bronze_rows: int
    parsed_rows: int
    silver_rows: int


def curate_silver(spark: SparkSession, bronze_path: str, zones_path: str, silver_path: str,
                  fmt: str = "parquet") -> CurateReport:
    """Rebuilds Silver in full from stored Bronze, partitioned by pickup year and
    month, and reports the rows at Bronze, decoded and Silver.

    The counts are observed during the single write pass, not by extra scans.
    """
    bronze = read_layer(spark, bronze_path, fmt)
    zones = read_zones(spark, zones_path)
    seen_bronze, seen_parsed, seen_silver = (Observation("bronze"), Observation("parsed"),
                                             Observation("silver"))
    one = F.count(F.lit(1)).alias("n")
    bronze = bronze.observe(seen_bronze, one)
    parsed = decode_trips(bronze).observe(seen_parsed, one)
    trips = filter_valid(derive_times(parsed))
    silver = (attach_zones(trips, zones)
              .withColumn("silver_processed_at", F.current_timestamp())
              .select(*SILVER_COLUMNS)
              .observe(seen_silver, one))
    write_layer(silver, silver_path, fmt, partition_by=SILVER_PARTITIONS)
    report = CurateReport(int(seen_bronze.get["n"]), int(seen_parsed.get["n"]),
                          int(seen_silver.get["n"]))
    log.info("silver rebuilt: bronze=%d parsed=%d silver=%d", report.bronze_rows,
             report.parsed_rows, report.silver_rows)
    return report


def recover_silver(spark: SparkSession, bronze_path: str, zones_path: str, silver_path: str,
                   fmt: str = "parquet") -> DataFrame:
    """Rebuilds Silver in full with the messages of older producers read in full.

    Returns the trips that this recovered or completed, read from Bronze, which
    stays as it is.
    """
    trips = recovered_trips(read_layer(spark, bronze_path, fmt))
    silver = (attach_zones(trips, read_zones(spark, zones_path))
              .withColumn("silver_processed_at", F.current_timestamp()).select(*SILVER_COLUMNS))
    write_layer(silver, silver_path, fmt, partition_by=SILVER_PARTITIONS)
    return trips.where("change is not null")


def read_silver(spark: SparkSession, silver_path: str, fmt: str = "parquet") -> DataFrame:
    """Stored Silver with its columns in layer order (partition columns included)."""
    return read_layer(spark, silver_path, fmt).select(*SILVER_COLUMNS)


def build_gold(spark: SparkSession, silver_path: str, gold_path: str,
               target: str = "fare_amount", fmt: str = "parquet", carry: tuple[str, ...] = ()) -> None:
    """Rebuilds a Gold table in full, unpartitioned, from stored Silver; ``carry``
    names Silver columns to keep beside the features."""
    write_layer(to_gold(read_silver(spark, silver_path, fmt), target, carry), gold_path, fmt)


@dataclass
class LayerPaths:
    """Locations of one pipeline's layers under a common root."""
    root: str

    @property
    def topic(self) -> str:
        return f"{self.root}/topic"

    @property
    def runs(self) -> str:
        return f"{self.root}/runs"

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def bronze_checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def duration_gold(self) -> str:
        return f"{self.root}/gold_duration"

    @property
    def features(self) -> str:
        return f"{self.root}/features"


def refresh_layers(spark: SparkSession, topic: str, zones_path: str, paths: LayerPaths,
                   topic_fmt: str = "parquet", fmt: str = "parquet") -> CurateReport:
    """The scheduled entry point: ingest new messages, then rebuild Silver and
    Gold.  Each stage starts only after the previous one succeeded, so a failed
    stage leaves later layers as they were."""
    ingest_topic(spark, topic, paths.bronze, paths.bronze_checkpoint, fmt=topic_fmt)
    report = curate_silver(spark, paths.bronze, zones_path, paths.silver, fmt)
    build_gold(spark, paths.silver, paths.gold, fmt=fmt)
    return report
