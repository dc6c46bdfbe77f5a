"""Streaming ingest: stream equals batch, restarts add only new input, caps hold."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from cabline.operators.curate import to_bronze
from cabline.plans.layers import ingest_topic, messages_table
from cabline.schema import BRONZE_COLUMNS
from cabline.sources.topic import publish_to_directory

COMPARED = [c for c in BRONZE_COLUMNS if c != "ingested_at"]


def test_stream_equals_batch_and_restart_adds_nothing(spark, small_tables, scratch):
    msgs = messages_table(spark, small_tables)
    topic, bronze, ck = f"{scratch}/topic", f"{scratch}/bronze", f"{scratch}/ck"
    cut = msgs.agg(F.percentile_approx("offset", 0.5)).first()[0]
    publish_to_directory(msgs.where(F.col("offset") <= cut), topic)
    first = ingest_topic(spark, topic, bronze, ck)
    publish_to_directory(msgs.where(F.col("offset") > cut), topic)
    second = ingest_topic(spark, topic, bronze, ck)
    third = ingest_topic(spark, topic, bronze, ck)
    assert first.rows > 0 and second.rows > 0 and third.rows == 0
    stored = spark.read.parquet(bronze).select(*COMPARED)
    batch = to_bronze(msgs).select(*COMPARED)
    assert stored.count() == batch.count()
    assert stored.exceptAll(batch).count() == 0 and batch.exceptAll(stored).count() == 0


def test_rate_limit_bounds_every_micro_batch(spark, small_tables, scratch):
    msgs = messages_table(spark, small_tables)
    topic = f"{scratch}/topic"
    publish_to_directory(msgs, topic, max_records_per_file=100)
    result = ingest_topic(spark, topic, f"{scratch}/bronze", f"{scratch}/ck", max_per_trigger=2)
    assert len(result.batch_rows) > 1 and max(result.batch_rows) <= 200
    assert result.rows == msgs.count()


def test_single_file_topic_streams(spark, small_tables, scratch):
    from cabline.sources.tables import table_path
    res = ingest_topic(spark, table_path(small_tables, "trip_messages"), f"{scratch}/b",
                       f"{scratch}/c")
    assert res.rows == messages_table(spark, small_tables).count()


def test_new_file_of_an_old_date_is_ingested(spark, small_tables, scratch):
    msgs = messages_table(spark, small_tables)
    topic, bronze, ck = f"{scratch}/topic", f"{scratch}/bronze", f"{scratch}/ck"
    publish_to_directory(msgs, topic)
    first = ingest_topic(spark, topic, bronze, ck)
    before = set(glob.glob(f"{topic}/*.parquet"))
    publish_to_directory(msgs.limit(40), topic)
    for path in set(glob.glob(f"{topic}/*.parquet")) - before:
        month_ago = os.path.getmtime(path) - 30 * 86_400
        os.utime(path, (month_ago, month_ago))
    assert ingest_topic(spark, topic, bronze, ck).rows == 40
    assert spark.read.parquet(bronze).count() == to_bronze(msgs).count() + to_bronze(msgs.limit(40)).count()
    assert first.rows == msgs.count()


def test_every_batch_is_reported(spark, small_tables, scratch):
    msgs = messages_table(spark, small_tables).limit(300)
    publish_to_directory(msgs, f"{scratch}/topic", max_records_per_file=40)
    key = "spark.sql.streaming.numRecentProgressUpdates"
    kept = spark.conf.get(key)
    spark.conf.set(key, 2)
    try:
        result = ingest_topic(spark, f"{scratch}/topic", f"{scratch}/bronze", f"{scratch}/ck", max_per_trigger=1)
        assert spark.conf.get(key) == "2"
    finally:
        spark.conf.set(key, kept)
    assert len(result.batch_rows) > 3 and result.rows == 300
