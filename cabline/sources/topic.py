"""The trip topic: publishing keyed messages and reading envelopes back.

A Kafka topic is reached through Spark's Kafka connector.  Where no broker is
available the topic is a folder of Parquet files with Kafka's envelope
columns (key, value, topic, partition, offset, timestamp); both routes feed
the same streaming ingest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cabline.operators.messages import lenient_json, object_keys
from cabline.schema import ENVELOPE_SCHEMA

# Producer settings of the replay job: every replica acknowledges, five
# retries, 50 ms linger and gzip batches.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.linger.ms": "50",
    "kafka.compression.type": "gzip",
}


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str,
                     options: dict[str, str] | None = None) -> int:
    """Writes ``(key, value)`` messages to a Kafka topic and returns the count.

    Any failed send fails the write, which aborts the run.
    """
    obs = Observation("published")
    counted = messages.select("key", "value").observe(obs, F.count(F.lit(1)).alias("n"))
    (counted.write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .options(**KAFKA_PRODUCER_OPTIONS)
     .options(**(options or {}))
     .save())
    return int(obs.get["n"])


def as_envelopes(messages: DataFrame, topic: str, partitions: int = 8,
                 timestamp: Column | None = None) -> DataFrame:
    """``(key, value)`` text messages as envelope rows of a folder topic.

    The partition is a hash of the key, so equal keys share a partition.
    Offsets are unique and increase within each writing task; unlike a
    broker's they need not be dense.
    """
    stamp = timestamp if timestamp is not None else F.current_timestamp()
    return messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64(F.col("key")), F.lit(partitions)).cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        stamp.alias("timestamp"),
    )


def publish_to_directory(envelopes: DataFrame, path: str,
                         max_records_per_file: int | None = None) -> int:
    """Appends envelope rows to a folder topic and returns how many were written.

    Each append adds new files, which a file stream picks up as new messages.
    ``max_records_per_file`` bounds every file, so a stream reading a fixed
    number of files per micro-batch also bounds the messages per batch.
    """
    obs = Observation("published")
    counted = envelopes.select(*ENVELOPE_SCHEMA.fieldNames()).observe(
        obs, F.count(F.lit(1)).alias("n"))
    w = counted.write.mode("append")
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.parquet(path)
    return int(obs.get["n"])


def nth_smallest_key(envelopes: DataFrame, n: int, order: tuple[str, ...] = ("partition", "offset")):
    """The n-th smallest distinct ordering key, or None when there are fewer.

    Exact without a full shuffle: take the k smallest rows (a per-task top-k),
    and double k until those rows hold n distinct keys.
    """
    keys = envelopes.select(*order)
    k = max(n, 1)
    while True:
        rows = keys.orderBy(*order).limit(k).collect()
        distinct = sorted({tuple(r) for r in rows})
        if len(distinct) >= n:
            return distinct[n - 1]
        if len(rows) < k:
            return distinct[-1] if distinct else None
        k *= 4


def peek_messages(envelopes: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` distinct messages by (partition, offset), with their key,
    top-level field count and a few payload fields as raw JSON text."""
    last = nth_smallest_key(envelopes, n)
    if last is None:
        first = envelopes.limit(0)
    else:
        p, o = last
        first = envelopes.where((F.col("partition") < p)
                                | ((F.col("partition") == p) & (F.col("offset") <= o)))
    first = first.dropDuplicates(["topic", "partition", "offset"])
    text = F.make_valid_utf8(F.col("value").cast("string"))
    keys = object_keys(text)
    fields = F.json_tuple(F.when(keys.isNotNull(), lenient_json(text)), "tpep_pickup_datetime", "PULocationID", "DOLocationID",
                          "total_amount")
    return (first
            .select("partition", "offset",
                    F.make_valid_utf8(F.col("key").cast("string")).alias("message_key"),
                    F.when(keys.isNotNull(), F.size(keys)).cast("int").alias("field_count"),
                    fields)
            .withColumnsRenamed({"c0": "pickup_time", "c1": "pu_location",
                                 "c2": "do_location", "c3": "total_amount"})
            .orderBy("partition", "offset"))
