"""A live view of demand: trips and fares per pickup borough and hour.

The stream keeps one running total per hour and borough as state, with no
watermark, so a trip counts however late it arrives.  State and view grow with
the number of hours, not of trips.  Each micro-batch stores the totals that it
changed under its own batch number.  After a stop, the checkpoint repeats at
most the last batch, which replaces what it had stored: nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabline.functions.times import hour_start
from cabline.operators.curate import attach_zone, to_bronze, valid_trips
from cabline.schema import UNKNOWN
from cabline.session import bounded_broadcast

VIEW_KEY = ("hour_start", "pickup_borough")
VIEW_SCHEMA = ("hour_start timestamp_ntz, pickup_borough string, trips bigint, total_fare double, "
               "batch bigint")


def borough_demand(envelopes: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and fares per pickup hour and borough, of a stream or a batch of envelopes."""
    trips = attach_zone(valid_trips(to_bronze(envelopes)), bounded_broadcast(zones), "pickup", "PULocationID")
    return (trips.groupBy(hour_start(F.col("pickup_datetime")).alias("hour_start"),
                          F.coalesce("pickup_borough", F.lit(UNKNOWN)).alias("pickup_borough"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("total_fare")))


def update_demand(stream: DataFrame, zones: DataFrame, view_path: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Brings the stored view up to date with the stream.

    With ``available_now`` the call returns once all that was there is counted;
    otherwise the running query is returned.
    """
    def store(changed: DataFrame, batch: int) -> None:
        (changed.withColumn("batch", F.lit(batch)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(view_path))

    writer = (borough_demand(stream, zones).writeStream.outputMode("update").foreachBatch(store)
              .option("checkpointLocation", checkpoint))
    if not available_now:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def read_demand(spark: SparkSession, view_path: str) -> DataFrame:
    """The view's current totals: the latest stored ones of each hour and borough."""
    stored = spark.read.schema(VIEW_SCHEMA).parquet(view_path)
    latest = stored.groupBy(*VIEW_KEY).agg(F.max_by(F.struct("trips", "total_fare"), "batch").alias("now"))
    return latest.select(*VIEW_KEY, "now.trips", "now.total_fare")
