"""Keeps stored Silver up to date by rebuilding only the months that change.

New Bronze rows are read as a stream, whose checkpoint remembers which of them
Silver already holds.  A run reads no Bronze row twice and no month of Silver
that gets no new trip.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabline.operators.curate import to_silver
from cabline.plans.layers import SILVER_PARTITIONS, read_silver
from cabline.session import bounded_broadcast, path_exists
from cabline.sources.tables import read_zones

log = logging.getLogger("cabline")

Months = dict[tuple[int, int], int]


def in_months(months: Months) -> Column:
    """Whether a Silver row lies in one of the months; prunes partitions."""
    year, month = (F.col(c) for c in SILVER_PARTITIONS)
    return reduce(Column.__or__, [(year == y) & (month == m) for y, m in months])


def replace_months(new_bronze: DataFrame, zones_path: str, silver_path: str) -> Months:
    """Adds the trips of new Bronze rows to Silver and returns them per month.

    A touched month is written anew, from its stored rows and the new ones, and
    takes its old files' place once it is complete.  Rows that an interrupted
    run had already added are known by their ingest time and not added twice.
    """
    spark = new_bronze.sparkSession
    fresh = to_silver(new_bronze, read_zones(spark, zones_path)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        months = {(r[0], r[1]): r["count"] for r in fresh.groupBy(*SILVER_PARTITIONS).count().collect()}
        if not months:
            return months
        rows = fresh
        if path_exists(spark, silver_path):
            ingests = bounded_broadcast(new_bronze.select("ingested_at").distinct())
            stored = read_silver(spark, silver_path).where(in_months(months))
            rows = stored.join(ingests, "ingested_at", "left_anti").select(fresh.columns).unionByName(fresh)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*SILVER_PARTITIONS).parquet(silver_path))
        return months
    finally:
        fresh.unpersist()


def refresh_changed_months(spark: SparkSession, bronze_path: str, zones_path: str, silver_path: str,
                           checkpoint: str) -> Months:
    """Brings Silver up to date with Bronze; returns the new trips of each rebuilt month.

    The first run builds all months.  ``checkpoint`` belongs to this Silver alone.
    """
    changed: Months = {}

    def update(new_bronze: DataFrame, _batch: int) -> None:
        for month, trips in replace_months(new_bronze, zones_path, silver_path).items():
            changed[month] = changed.get(month, 0) + trips

    bronze = spark.read.parquet(bronze_path)
    stream = spark.readStream.schema(bronze.schema).option("maxFileAge", "36500d").parquet(bronze_path)
    query = (stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    log.info("silver: rebuilt %d months", len(changed))
    return changed
