"""Live demand, changed months, offset gaps and rejected messages, on made-up trips."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from cabline.operators import offsets
from cabline.operators.curate import to_bronze, to_silver, type_zones, valid_trips
from cabline.operators.rejections import rejected_messages
from cabline.plans.incremental import refresh_changed_months, replace_months
from cabline.plans.layers import ingest_topic, read_silver
from cabline.schema import SILVER_COLUMNS
from cabline.sources.topic import publish_to_directory
from cabline.streaming import demand
from cabline.streaming.ingest import read_messages
from trip_messages import envelopes, trip, zones

# The third delivery brings trips of the first hours again, after one from a far-off year.
DELIVERIES = [
    [trip("2025-01-05T08:12:00"), trip("2025-01-05T08:59:59.5", 20.25), "{}", None],
    [trip("2094-03-01T00:00:00", 7.0), trip("2025-01-05T09:00:00", PULocationID=999)],
    [trip("2025-01-05T08:30:00", 5.5), trip("2025-01-05T08:12:00"), trip("2025-01-06T00:00:01", PULocationID=2)],
]


def demand_rows(frame):
    return sorted((r.hour_start, r.pickup_borough, r.trips, r.total_fare) for r in frame.collect())


@pytest.mark.parametrize("cuts", [(3,), (1, 2, 3)])
def test_live_demand_survives_stops_and_late_trips(spark, scratch, cuts):
    lookup = type_zones(zones(spark))
    done = 0
    for cut in cuts:
        for i in range(done, cut):
            publish_to_directory(envelopes(spark, DELIVERIES[i], 10 * i), f"{scratch}/topic")
        done = cut
        for _ in range(2):  # the second run finds nothing new
            demand.update_demand(read_messages(spark, f"{scratch}/topic", max_per_trigger=1), lookup,
                                 f"{scratch}/view", f"{scratch}/ck")
    at = dt.datetime
    assert demand_rows(demand.read_demand(spark, f"{scratch}/view")) == [
        (at(2025, 1, 5, 8), "North", 4, 45.75), (at(2025, 1, 5, 9), "Unknown", 1, 10.0),
        (at(2025, 1, 6), "South", 1, 10.0), (at(2094, 3, 1), "North", 1, 7.0)]


def test_live_demand_equals_a_batch(spark, small_tables, scratch):
    topic = f"{small_tables}/trip_messages.parquet"
    lookup = type_zones(spark.read.parquet(f"{small_tables}/taxi_zones.parquet"))
    demand.update_demand(read_messages(spark, topic), lookup, f"{scratch}/view", f"{scratch}/ck")
    got = demand.read_demand(spark, f"{scratch}/view")
    silver = to_silver(to_bronze(spark.read.parquet(topic)), lookup)
    assert got.agg(F.sum("trips")).first()[0] == silver.count()
    hours = silver.groupBy("pickup_date", "pickup_hour", "pickup_borough").agg(F.count("*"), F.sum("fare_amount"))
    want = sorted((dt.datetime.combine(r[0], dt.time(r[1])), *r[2:]) for r in hours.collect())
    for a, b in zip(demand_rows(got), want, strict=True):
        assert a[:3] == b[:3] and a[3] == pytest.approx(b[3])


def comparable(silver):
    cols = [c for c in SILVER_COLUMNS if c not in ("ingested_at", "silver_processed_at")]
    return sorted(map(str, silver.select(cols).collect()))


def files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/pickup_year=*/*/*.parquet")}


def test_only_changed_months_are_replaced(spark, scratch):
    topic, bronze, silver = f"{scratch}/topic", f"{scratch}/bronze", f"{scratch}/silver"
    zones(spark).write.parquet(f"{scratch}/zones")

    def deliver(payloads, offset):
        publish_to_directory(envelopes(spark, payloads, offset), topic)
        ingest_topic(spark, topic, bronze, f"{scratch}/ck1")
        return refresh_changed_months(spark, bronze, f"{scratch}/zones", silver, f"{scratch}/ck2")

    twice = trip("2025-01-31T23:50:00")
    assert deliver([twice, twice, trip("2025-02-01T00:10:00"), trip("2024-12-31T20:00:00")], 0) == {
        (2025, 1): 2, (2025, 2): 1, (2024, 12): 1}
    before = files(silver)
    assert deliver([twice, trip("2094-01-01T00:00:00"), "[]", "{"], 10) == {(2025, 1): 1, (2094, 1): 1}
    after = files(silver)
    kept = {f: t for f, t in before.items() if "pickup_year=2025/pickup_month=1/" not in f}
    assert len(kept) == len(before) - len([f for f in before if "pickup_month=1/" in f]) and kept.items() <= after.items()

    assert deliver(["null", trip("2025-01-01T00:00:00", fare=-1)], 20) == {}
    assert refresh_changed_months(spark, bronze, f"{scratch}/zones", silver, f"{scratch}/ck2") == {}
    assert files(silver) == after
    stored = read_silver(spark, silver)
    full = to_silver(spark.read.parquet(bronze), type_zones(zones(spark)))
    assert comparable(stored) == comparable(full) and stored.count() == 6

    # A run that stopped after its write adds the same rows again: nothing doubles.
    last = spark.read.parquet(bronze).where("offset between 10 and 19")
    replace_months(last, f"{scratch}/zones", silver)
    assert comparable(read_silver(spark, silver)) == comparable(full)


def gaps_one_by_one(sent, kept):
    """Gaps of one partition, offset by offset."""
    out, run = [], []
    for o in [*range(min(sent), max(sent) + 1), None]:
        if o is not None and o not in kept:
            run.append(o)
        elif run:
            empty = sum(x in sent for x in run)
            out.append((run[0], run[-1], len(run), empty, len(run) - empty))
            run = []
    return out


@pytest.mark.parametrize("bits", [1, 3, 20])
def test_offset_gaps_equal_a_plain_search(spark, monkeypatch, bits):
    monkeypatch.setattr(offsets, "BLOCK_BITS", bits)
    rng = random.Random(bits)
    sent, kept = {}, {}
    for p in range(4):
        sent[p] = {rng.randrange(200) for _ in range(20 + 60 * p)}
        kept[p] = {o for o in sent[p] if rng.random() < 0.7} if p else set()
    def place(by_partition, copies):
        return spark.createDataFrame([("t", p, o) for p, os_ in by_partition.items() for o in os_ for _ in range(copies)],
                                     "topic string, partition int, offset long").repartition(3)
    got = offsets.offset_gaps(place(sent, 1), place(kept, 2))
    want = [("t", p, *gap) for p in sent for gap in gaps_one_by_one(sent[p], kept[p])]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_a_huge_gap_is_one_row(spark):
    def place(*at):
        return spark.createDataFrame([("t", 0, o) for o in at], "topic string, partition int, offset long")
    got = offsets.offset_gaps(place(5, 6, 7_000_000_000, 7_000_000_001), place(5, 7_000_000_001))
    assert list(map(tuple, got.collect())) == [("t", 0, 6, 7_000_000_000, 6_999_999_995, 2, 6_999_999_993)]
    assert offsets.offset_gaps(place(5, 6), place(5, 6)).count() == 0


REJECTED = {
    # Deliberately malformed or implausible payloads, made up for this test.
    '{"fare_amount": 5}] x': ["payload"],
    '{"fare_amount": 5}} x': ["payload"],
    "[]": ["payload"], "null": ["payload"], " ": ["payload"], '"text"': ["payload"], '{"a": 1': ["payload"],
    "{'fare_amount': 5}": ["payload"],
    "{}": ["pickup_time", "dropoff_time", "time_order", "distance", "fare", "duration", "pickup_location",
           "dropoff_location"],
    trip("2025-01-05T08:00:00", minutes=-5): ["time_order", "duration"],
    trip("2025-01-05T08:00:00", minutes=241, fare=500.01): ["fare", "duration"],
    trip("2025-01-05T08:00:00", trip_distance=0, passenger_count=9): ["distance", "passengers"],
    trip("2025-01-05T08:00:00", passenger_count=float("nan")): ["passengers"],
    trip("2025-01-05T08:00:00", tpep_dropoff_datetime="soon"): ["dropoff_time", "time_order", "duration"],
    trip("2025-01-05T08:00:00", DOLocationID=None, PULocationID="x"): ["pickup_location", "dropoff_location"],
}


def test_every_rejected_message_has_its_reasons(spark):
    good = [trip("2025-01-05T08:00:00", passenger_count=None), trip("2025-01-05T08:00:00", note="a ] in a text")]
    bronze = to_bronze(envelopes(spark, [*REJECTED, *good, "{}"]))
    got = rejected_messages(bronze).collect()
    assert {r.raw_json: r.reasons for r in got} == REJECTED
    assert len(got) == len(REJECTED) + 1
    assert valid_trips(bronze).count() == len(good)


def test_rejected_and_silver_make_up_bronze(spark, odd_tables):
    bronze = to_bronze(spark.read.parquet(f"{odd_tables}/trip_messages.parquet"))
    rejected = rejected_messages(bronze)
    assert rejected.where(F.size("reasons") == 0).count() == 0
    assert rejected.count() + valid_trips(bronze).count() == bronze.count()
