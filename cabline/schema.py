"""Fixed schemas and column lists shared by the curation layers."""

from __future__ import annotations

from pyspark.sql import types as T

# The twenty fields of one trip message, in wire order.  Times travel as text.
TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.StringType()),
    ("tpep_dropoff_datetime", T.StringType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.IntegerType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
    ("cbd_congestion_fee", T.DoubleType()),
]

TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_FIELDS])
TRIP_COLUMNS = [n for n, _ in TRIP_FIELDS]

# Envelope columns of a message topic, as a Kafka source delivers them.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
])

BRONZE_COLUMNS = [
    "message_key", "raw_json", "topic", "partition", "offset",
    "kafka_timestamp", "ingested_at", "raw_json_sha256",
]

LINEAGE_COLUMNS = [
    "source_topic", "source_partition", "source_offset",
    "kafka_timestamp", "ingested_at", "raw_json_sha256",
]

CALENDAR_COLUMNS = [
    "pickup_date", "pickup_hour", "pickup_day_of_week", "pickup_month", "pickup_year",
]

ZONE_ROLES = ("pickup", "dropoff")
ZONE_ATTRIBUTES = ("borough", "zone", "service_zone")

SILVER_COLUMNS = (
    TRIP_COLUMNS
    + LINEAGE_COLUMNS
    + ["pickup_datetime", "dropoff_datetime", "trip_duration_minutes"]
    + CALENDAR_COLUMNS
    + [f"{role}_{attr}" for role in ZONE_ROLES for attr in ZONE_ATTRIBUTES]
    + ["silver_processed_at"]
)

# The ten money columns of a trip; all but the fare would leak the fare.
MONEY_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
    "airport_fee", "cbd_congestion_fee",
]

# Gold features in table order, after the label.
GOLD_FEATURES = [
    "trip_distance", "passenger_count", "pickup_hour", "pickup_day_of_week",
    "PULocationID", "DOLocationID", "RatecodeID", "payment_type",
    "pickup_borough", "dropoff_borough", "pickup_zone", "dropoff_zone",
    "is_airport_trip",
]
GOLD_COLUMNS = ["label"] + GOLD_FEATURES
GOLD_TEXT_COLUMNS = ["pickup_borough", "dropoff_borough", "pickup_zone", "dropoff_zone"]

ENGINEERED_COLUMNS = GOLD_COLUMNS + [
    "fare_per_mile", "is_rush_hour", "is_weekend", "distance_bin",
    "cross_borough", "passenger_group",
]

UNKNOWN = "Unknown"
