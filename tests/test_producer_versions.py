"""Messages of older producers: which fields they carry, and the trips they hold.

All payloads here are made up for the tests, malformed ones included.
"""

from __future__ import annotations

import json
from collections import Counter

import pytest

from cabline.operators.curate import to_bronze, to_silver, type_zones, valid_trips
from cabline.operators.legacy import recovered_trips
from cabline.plans.layers import read_silver, recover_silver
from cabline.schema import SILVER_COLUMNS
from trip_messages import envelopes, trip, zones


class Number(str):
    """A number as written."""


def type_of(value) -> str:
    if isinstance(value, Number):
        return "nan" if value == "NaN" else "integer" if value.lstrip("-").isdigit() else "decimal"
    names = {type(None): "null", bool: "boolean", str: "string", list: "array", dict: "object"}
    return names[type(value)]


def inventory_by_python(payloads) -> Counter:
    found = Counter()
    for text in payloads:
        try:
            value = json.loads(text, parse_int=Number, parse_float=Number, parse_constant=Number)
        except ValueError:
            continue
        if isinstance(value, dict):
            found.update((name, type_of(v)) for name, v in value.items())
    return found


def counted(frame) -> dict:
    return {(r.field, r.json_type): r.messages for r in frame.collect()}


def test_older_messages_are_read_in_full(spark):
    at = "2025-01-05T08:12:00"
    nan = float("nan")
    payloads = [
        trip(at),                                                   # 0: nothing to gain
        trip(at, PULocationID=142.0),                               # 1: recovered
        trip(at, passenger_count=nan, VendorID=2.0),                # 2: recovered, NaN fails the strict rules
        trip(at, Airport_fee=1.75),                                 # 3: completed
        trip(at, Airport_fee=1.75, airport_fee=0.5),                # 4: the current spelling wins
        trip(at, Airport_fee=1.75, airport_fee=nan),                # 5: completed
        trip(at, extra=nan),                                        # 6: completed, NaN becomes null
        trip(at, payment_type=1.5, VendorID="2"),                   # 7: still ill-typed
        trip(at, PULocationID=3e9),                                 # 8: no 32-bit integer
        trip(at, PULocationID=142.0) + " x",                        # 9: malformed
        trip(at, 900.0, PULocationID=142.0),                        # 10: implausible
        "{}", "[]", None,
    ]
    got = {r.source_offset: r for r in recovered_trips(to_bronze(envelopes(spark, payloads))).collect()}
    assert {k: r.change for k, r in got.items()} == {
        0: None, 1: "recovered", 2: "recovered", 3: "completed", 4: None, 5: "completed", 6: "completed", 7: None}
    assert (got[1].PULocationID, got[2].VendorID, got[2].passenger_count) == (142, 2, None)
    assert [got[i].airport_fee for i in (3, 4, 5)] == [1.75, 0.5, 1.75]
    assert got[6].extra is None and got[7].payment_type is None and got[7].VendorID is None


def test_rebuilt_silver_loses_nothing(spark, small_tables, scratch):
    bronze = to_bronze(spark.read.parquet(f"{small_tables}/trip_messages.parquet"))
    bronze.write.parquet(f"{scratch}/bronze")
    gained = recover_silver(spark, f"{scratch}/bronze", f"{small_tables}/taxi_zones.parquet", f"{scratch}/silver")
    changes = dict(map(tuple, gained.groupBy("change").count().collect()))
    assert set(changes) == {"recovered", "completed"}
    strict, silver = valid_trips(bronze), read_silver(spark, f"{scratch}/silver")
    assert strict.count() + changes["recovered"] == silver.count()
    place = ["source_topic", "source_partition", "source_offset"]
    assert strict.select(place).exceptAll(silver.select(place)).count() == 0
    # Trips without a gain are those of the strict reading, value for value.
    same = [c for c in SILVER_COLUMNS if c not in ("ingested_at", "silver_processed_at")]
    before = to_silver(bronze, type_zones(spark.read.parquet(f"{small_tables}/taxi_zones.parquet")))
    kept = [rows.join(gained.select(place).distinct(), place, "left_anti").select(same) for rows in (before, silver)]
    assert kept[0].count() > 0 and kept[0].exceptAll(kept[1]).count() == kept[1].exceptAll(kept[0]).count() == 0
