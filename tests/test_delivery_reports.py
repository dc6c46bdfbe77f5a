"""Zone pair statistics, late deliveries and repeated messages on small rows,
checked against brute-force answers."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from cabline.operators.messages import repeated_messages
from cabline.operators.reports import late_arrivals, utc_date, zone_pair_stats

UTC = dt.timezone.utc


def test_zone_pair_stats_matches_pandas(spark):
    rows = [
        (1, 2, 10.0, 5.0), (1, 2, 20.0, 7.0), (1, 2, 30.0, 7.0), (1, 2, 40.0, 9.0),
        (1, 3, 12.5, 3.25), (2, 1, 8.0, 1.5), (2, 1, 8.0, 1.5), (2, 1, 9.0, 2.5),
        (None, 2, 50.0, 1.0), (3, None, 50.0, 1.0), (3, 3, None, 4.0), (3, 3, 6.0, 6.0),
    ]
    df = spark.createDataFrame(
        rows, "PULocationID int, DOLocationID int, fare_amount double, trip_duration_minutes double")
    got = {(r.PULocationID, r.DOLocationID): r for r in zone_pair_stats(df).collect()}
    pdf = pd.DataFrame(rows, columns=["pu", "do", "fare", "dur"]).dropna(subset=["pu", "do"])
    want = pdf.groupby(["pu", "do"]).agg(trips=("dur", "size"), mean_fare=("fare", "mean"),
                                         median=("dur", "median"))
    assert set(got) == {(int(a), int(b)) for a, b in want.index}
    for (a, b), w in want.iterrows():
        r = got[(int(a), int(b))]
        assert r.trips == w.trips
        assert r.mean_fare == pytest.approx(w.mean_fare)
        assert r.median_duration_minutes == pytest.approx(w["median"])


def test_zone_pair_stats_names_both_ends(spark):
    df = spark.createDataFrame([(1, 999, 10.0, 5.0)],
                               "PULocationID int, DOLocationID int, fare_amount double, "
                               "trip_duration_minutes double")
    zones = spark.createDataFrame([(1, "North", "Harbor", "Core")],
                                  "LocationID int, borough string, zone string, service_zone string")
    r = zone_pair_stats(df, zones).collect()[0]
    assert (r.pickup_borough, r.pickup_zone) == ("North", "Harbor")
    assert (r.dropoff_borough, r.dropoff_zone) == ("Unknown", "Unknown")


def test_utc_date_ignores_session_time_zone(spark):
    ts = dt.datetime(2025, 2, 3, 23, 30, tzinfo=UTC)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date(df.t)).first()[0] == dt.date(2025, 2, 3)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_late_arrivals_running_share(spark):
    def at(day, hour=12):
        return dt.datetime(2025, 2, day, hour, tzinfo=UTC)
    rows = [(2025, 1, at(3)), (2025, 1, at(3)), (2025, 1, at(4)), (2025, 1, at(9)),
            (2024, 12, at(3)), (2024, 12, None), (None, None, at(3)),
            (2025, 2, at(3)), (2025, 2, at(3, 23))]
    df = spark.createDataFrame(rows, "pickup_year int, pickup_month int, kafka_timestamp timestamp")
    got = {(r.pickup_year, r.pickup_month, r.broker_date): r for r in late_arrivals(df).collect()}
    assert set(got) == {(2025, 1, dt.date(2025, 2, 3)), (2025, 1, dt.date(2025, 2, 4)),
                        (2025, 1, dt.date(2025, 2, 9)), (2024, 12, dt.date(2025, 2, 3)),
                        (2025, 2, dt.date(2025, 2, 3))}
    jan = [got[(2025, 1, dt.date(2025, 2, d))] for d in (3, 4, 9)]
    assert [r.trips for r in jan] == [2, 1, 1]
    assert [r.month_trips_so_far for r in jan] == [2, 3, 4]
    assert [r.month_share_pct for r in jan] == pytest.approx([50.0, 75.0, 100.0])
    assert [r.days_after_month_end for r in jan] == [3, 4, 9]
    assert all(r.after_month_end for r in jan)
    dec = got[(2024, 12, dt.date(2025, 2, 3))]
    assert (dec.trips, dec.days_after_month_end) == (1, 34)
    feb = got[(2025, 2, dt.date(2025, 2, 3))]
    assert (feb.trips, feb.after_month_end, feb.days_after_month_end) == (2, False, -25)


def test_repeated_messages_counts_republished_and_repeated(spark):
    t0 = dt.datetime(2025, 2, 5, 6, 0, tzinfo=UTC)
    later = t0 + dt.timedelta(seconds=90)
    rows = [
        ("142", "h1", 0, 10, t0), ("142", "h1", 3, 77, later),   # sent again
        ("7", "h2", 1, 5, t0), ("7", "h2", 1, 5, t0),            # same envelope twice
        ("9", "h3", 2, 1, t0), ("9", "h3", 2, 1, t0), ("9", "h3", 4, 8, later),
        (None, "h4", 0, 11, t0), (None, "h4", 0, 12, t0),        # null keys compare equal
        ("142", "h5", 0, 13, t0), ("143", "h1", 0, 14, t0),      # seen once each
    ]
    df = spark.createDataFrame(
        rows, "message_key string, raw_json_sha256 string, partition int, offset bigint, "
              "kafka_timestamp timestamp")
    got = {(r.message_key, r.raw_json_sha256): r for r in repeated_messages(df).collect()}
    pdf = pd.DataFrame(rows, columns=["k", "h", "p", "o", "t"]).fillna({"k": "<null>"})
    brute = {}
    for (k, h), g in pdf.groupby(["k", "h"]):
        if len(g) > 1:
            envelopes = len(set(zip(g.p, g.o)))
            brute[(None if k == "<null>" else k, h)] = (len(g), envelopes, envelopes - 1,
                                                        len(g) - envelopes)
    assert {k: (r.copies, r.envelopes, r.republished, r.exact_repeats)
            for k, r in got.items()} == brute
    assert got[("142", "h1")].spread_seconds == 90.0
    assert got[("7", "h2")].spread_seconds == 0.0
