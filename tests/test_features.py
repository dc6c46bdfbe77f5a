"""Boundary cases of the derived trip features."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cabline.functions import features as ft


def col_values(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {ddl}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_airport_flag_any_case_and_null(spark):
    df = spark.createDataFrame([("North AIRPORT", "Harbour"), ("Harbour", "Harbour"),
                                (None, None), ("Bayline airport/Cargo", None)], "a string, b string")
    got = [r[0] for r in df.select(ft.is_airport_trip("a", "b")).collect()]
    assert got == [1, 0, 0, 1]


def test_fare_per_mile_floor_round_and_cap(spark):
    df = spark.createDataFrame([(3.0, 0.05), (10.0, 0.1), (1.0, 8.0), (None, 1.0), (5.0, None)],
                               "f double, d double")
    got = [r[0] for r in df.select(ft.fare_per_mile("f", "d")).collect()]
    assert got == [30.0, 50.0, 0.12, None, None]


def test_rush_hour_edges(spark):
    got = col_values(spark, [6, 7, 9, 10, 15, 16, 19, 20], "int", ft.is_rush_hour)
    assert got == [0, 1, 1, 0, 0, 1, 1, 0]


def test_weekend_is_sunday_and_saturday(spark):
    assert col_values(spark, [1, 2, 6, 7, None], "int", ft.is_weekend) == [1, 0, 0, 1, 0]


def test_distance_bins_are_right_closed(spark):
    got = col_values(spark, [0.0, 1.0, 1.01, 7.0, 15.0, 100.0, 100.5, None], "double",
                     ft.distance_bin)
    assert got == [None, "cok_kisa", "kisa", "orta", "uzun", "cok_uzun", None, None]


def test_distance_bands(spark):
    got = col_values(spark, [0.5, 1.0, 2.0, 7.0, 50.0, 0.0], "double", ft.distance_band)
    assert got == ["<1 mil", "<1 mil", "1-3 mil", "3-7 mil", "7+ mil", None]


def test_cross_borough(spark):
    df = spark.createDataFrame([("A", "B"), ("A", "A"), ("A", "Unknown"), (None, "A")],
                               "p string, d string")
    assert [r[0] for r in df.select(ft.cross_borough("p", "d")).collect()] == [1, 0, 0, 0]


def test_passenger_groups(spark):
    got = col_values(spark, [None, 0.0, 1.0, 2.0, 3.0, 4.0], "double", ft.passenger_group)
    assert got == ["tek", "tek", "tek", "kucuk_grup", "kucuk_grup", "buyuk_grup"]


def test_payment_and_weekday_labels(spark):
    assert col_values(spark, [1, 2, 6, 0, 9, None], "int", ft.payment_label) == [
        "credit_card", "cash", "void", "other", "other", "other"]
    assert col_values(spark, [1, 4, 7], "int", ft.weekday_label) == ["Sun", "Wed", "Sat"]


@pytest.mark.parametrize("lo,hi,expected", [(None, 5.0, [1.0, 5.0, 5.0, None]),
                                             (2.0, None, [2.0, 5.0, 9.0, None])])
def test_clip_keeps_rows_and_nulls(spark, lo, hi, expected):
    got = col_values(spark, [1.0, 5.0, 9.0, None], "double", lambda c: ft.clip(c, lo, hi))
    assert got == expected
