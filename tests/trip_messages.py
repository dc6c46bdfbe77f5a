"""Made-up trip messages for tests of the topic and the layers."""

from __future__ import annotations

import datetime as dt
import json

from cabline.schema import ENVELOPE_SCHEMA

BROKER_TIME = dt.datetime(2025, 2, 5, 12, tzinfo=dt.timezone.utc)


def trip(pickup: str, fare: float = 10.0, minutes: int = 12, **fields) -> str:
    """A payload of a plausible trip; ``fields`` replace its values."""
    start = dt.datetime.fromisoformat(pickup)
    return json.dumps({
        "VendorID": 1, "tpep_pickup_datetime": start.isoformat(),
        "tpep_dropoff_datetime": (start + dt.timedelta(minutes=minutes)).isoformat(),
        "passenger_count": 1.0, "trip_distance": 2.5, "RatecodeID": 1.0, "PULocationID": 1, "DOLocationID": 2,
        "payment_type": 1, "fare_amount": fare, **fields})


def envelopes(spark, payloads, first_offset: int = 0, partition: int = 0):
    """Topic rows of text payloads (or None) with consecutive offsets."""
    rows = [(b"1", None if p is None else bytearray(p.encode()), "taxi_trips", partition, first_offset + i, BROKER_TIME)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def zones(spark):
    """Two known zones, as the lookup file holds them."""
    return spark.createDataFrame([("1", "North ", "Mill", "Core"), (" 2", "South", "Old Airport", None)],
                                 "LocationID string, Borough string, Zone string, service_zone string")
