"""Encoding trips as messages, dry runs, checks and previews."""

from __future__ import annotations

import datetime as dt
import decimal
import json

from cabline.functions.codecs import normalize_for_json
from cabline.operators.messages import (
    check_required_fields, encode_rows, payload_profile,
)
from cabline.sources.topic import peek_messages


def test_normalize_nan_decimal_bytes_and_times(spark):
    # Made-up values for the test; the bytes are deliberately invalid UTF-8.
    df = spark.createDataFrame(
        [(float("nan"), decimal.Decimal("1.50"), bytearray(b"a\xff"),
          dt.datetime(2023, 1, 1, 0, 32, 10), dt.datetime(2023, 1, 1, 0, 0, 0, 500000))],
        "x double, d decimal(5,2), b binary, t timestamp_ntz, u timestamp_ntz")
    row = normalize_for_json(df).first()
    assert row.x is None and row.d == 1.5 and row.b == "a�"
    assert row.t == "2023-01-01T00:32:10" and row.u == "2023-01-01T00:00:00.500000"


def test_routing_key(spark):
    df = spark.createDataFrame([(161,), (None,)], "PULocationID int")
    assert [r.key for r in encode_rows(df).collect()] == ["161", "unknown"]
    other = spark.createDataFrame([(1,)], "x int")
    assert encode_rows(other, "PULocationID").first().key == "unknown"


def _bronze(spark, payloads):
    rows = [(None, p, "t", 0, i, dt.datetime(2025, 2, 3)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "message_key string, raw_json string, topic string, "
                                       "partition int, offset bigint, kafka_timestamp timestamp")


def test_required_fields(spark):
    bronze = _bronze(spark, ['{"trip_distance": null, "fare_amount": 1}', "[]", "{bad",
                             '{"trip_distance": NaN}'])
    got = {r.field: r.missing for r in check_required_fields(bronze).collect()}
    assert got["trip_distance"] == 2 and got["fare_amount"] == 3 and got["_ingested_at"] == 4


def test_payload_profile(spark):
    bronze = _bronze(spark, ['{"a": 1, "b": 2}', "[]", '{"a": NaN}'])
    row = payload_profile(bronze).first()
    assert (row.messages, row.objects, row.min_fields, row.max_fields) == (3, 2, 1, 2)
    assert row.min_bytes == 2


def test_peek_counts_repeated_envelopes_once(spark):
    rows = [(b"7", b'{"PULocationID": 7, "total_amount": 9.5}', "t", 0, 0, dt.datetime(2025, 2, 3))] * 3
    rows += [(b"8", b"[]", "t", 0, 1, dt.datetime(2025, 2, 3)),
             (b"9", b'{"tpep_pickup_datetime": "2025-01-05T08:12:00"}', "t", 1, 0,
              dt.datetime(2025, 2, 3))]
    env = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                      "offset bigint, timestamp timestamp")
    out = peek_messages(env, 2).collect()
    assert [(r.partition, r.offset) for r in out] == [(0, 0), (0, 1)]
    assert out[0].field_count == 2 and out[0].pu_location == "7" and out[0].total_amount == "9.5"
    assert out[1].field_count is None


def test_optional_ingest_stamp(spark):
    from cabline.functions.codecs import encode_messages
    df = spark.createDataFrame([(1,)], "PULocationID int")
    plain = json.loads(encode_messages(df).first().value)
    stamped = json.loads(encode_messages(df, stamp_field="_ingested_at").first().value)
    assert "_ingested_at" not in plain and stamped["_ingested_at"].startswith("20")
