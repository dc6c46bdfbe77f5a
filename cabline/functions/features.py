"""Derived trip features as native Column expressions.  Flags are int 0/1."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabline.schema import UNKNOWN

# Right-closed distance bins (miles) of the feature set: very short to very long.
DISTANCE_BINS = [(0.0, 1.0, "cok_kisa"), (1.0, 3.0, "kisa"), (3.0, 7.0, "orta"),
                 (7.0, 15.0, "uzun"), (15.0, 100.0, "cok_uzun")]

# Right-closed coarse distance bands of the fare report.
DISTANCE_BANDS = [(0.0, 1.0, "<1 mil"), (1.0, 3.0, "1-3 mil"), (3.0, 7.0, "3-7 mil"),
                  (7.0, 100.0, "7+ mil")]

# Payment type codes and their names; any other code is "other".
PAYMENT_NAMES = {1: "credit_card", 2: "cash", 3: "no_charge", 4: "dispute",
                 5: "unknown", 6: "void"}

# Day of week 1 = Sunday to 7 = Saturday, short names.
WEEKDAY_NAMES = {1: "Sun", 2: "Mon", 3: "Tue", 4: "Wed", 5: "Thu", 6: "Fri", 7: "Sat"}

RUSH_HOURS = [(7, 9), (16, 19)]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _contains_airport(zone: Column) -> Column:
    return F.coalesce(F.lower(zone).contains("airport"), F.lit(False))


def is_airport_trip(pickup_zone: Column | str, dropoff_zone: Column | str) -> Column:
    """1 if either zone name contains "airport" in any letter case; null never matches."""
    hit = _contains_airport(_col(pickup_zone)) | _contains_airport(_col(dropoff_zone))
    return F.when(hit, 1).otherwise(0).cast("int")


def with_airport_flag(df: DataFrame) -> DataFrame:
    """Adds ``is_airport_trip`` from whichever zone columns exist; keeps an existing one."""
    if "is_airport_trip" in df.columns:
        return df
    pz = F.col("pickup_zone") if "pickup_zone" in df.columns else F.lit(None).cast("string")
    dz = F.col("dropoff_zone") if "dropoff_zone" in df.columns else F.lit(None).cast("string")
    return df.withColumn("is_airport_trip", is_airport_trip(pz, dz))


def round_half_even(x: Column, digits: int = 2) -> Column:
    """Round to ``digits`` places the way binary floating point does: rint(x * 10^d) / 10^d."""
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def fare_per_mile(fare: Column | str, distance: Column | str,
                  floor_miles: float = 0.1, cap: float = 50.0) -> Column:
    """Fare over max(distance, 0.1), rounded to 2 places, capped at 50; null in, null out."""
    f, d = _col(fare), _col(distance)
    ratio = round_half_even(f / F.greatest(d, F.lit(floor_miles)), 2)
    return F.when(f.isNull() | d.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(ratio, F.lit(cap)))


def is_rush_hour(hour: Column | str, windows: list[tuple[int, int]] = RUSH_HOURS) -> Column:
    """1 for pickup hours 7-9 and 16-19, both ends included."""
    h = _col(hour)
    cond = F.lit(False)
    for lo, hi in windows:
        cond = cond | h.between(lo, hi)
    return F.when(cond, 1).otherwise(0).cast("int")


def is_weekend(weekday: Column | str) -> Column:
    """1 for Sunday (1) or Saturday (7)."""
    return F.when(_col(weekday).isin(1, 7), 1).otherwise(0).cast("int")


def right_closed_bins(x: Column | str, bins: list[tuple[float, float, str]]) -> Column:
    """Label of the (lo, hi] range holding ``x``; null outside every range."""
    v = _col(x)
    expr = None
    for lo, hi, label in bins:
        cond = (v > lo) & (v <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit(None).cast("string"))


def distance_bin(distance: Column | str) -> Column:
    """Right-closed bins (0,1] ... (15,100], labelled very short to very long."""
    return right_closed_bins(distance, DISTANCE_BINS)


def distance_band(distance: Column | str) -> Column:
    """The fare report's coarser right-closed bands with edges 0, 1, 3, 7, 100."""
    return right_closed_bins(distance, DISTANCE_BANDS)


def cross_borough(pickup: Column | str, dropoff: Column | str) -> Column:
    """1 if the boroughs differ (exact text) and neither is Unknown; null counts as no."""
    p, d = _col(pickup), _col(dropoff)
    cond = (p != d) & (p != F.lit(UNKNOWN)) & (d != F.lit(UNKNOWN))
    return F.when(F.coalesce(cond, F.lit(False)), 1).otherwise(0).cast("int")


def passenger_group(n: Column | str) -> Column:
    """Null or at most 1: single; at most 3: small group; otherwise large group."""
    c = _col(n)
    return (F.when(c.isNull() | (c <= 1), "tek")
            .when(c <= 3, "kucuk_grup")
            .otherwise("buyuk_grup"))


def _lookup(code: Column, names: dict[int, str]) -> Column:
    pairs = []
    for k, v in names.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), code)


def payment_label(code: Column | str, other: str = "other") -> Column:
    """Payment code to its name; any other code, and null, to ``other``."""
    return F.coalesce(_lookup(_col(code).cast("int"), PAYMENT_NAMES), F.lit(other))


def weekday_label(weekday: Column | str) -> Column:
    """Day of week 1 = Sunday to 7 = Saturday as a short name."""
    return _lookup(_col(weekday).cast("int"), WEEKDAY_NAMES)


def clip(x: Column | str, lower: float | None = None, upper: float | None = None) -> Column:
    """Cap values into [lower, upper] and keep the row; null stays null."""
    c = _col(x)
    expr = c
    if lower is not None:
        expr = F.when(c < lower, F.lit(lower)).otherwise(expr)
    if upper is not None:
        expr = F.when(c > upper, F.lit(upper)).otherwise(expr)
    return expr


def engineer_features(gold: DataFrame) -> DataFrame:
    """Gold plus fare per mile, rush hour, weekend, distance bin, cross-borough
    and passenger group."""
    return gold.withColumns({
        "fare_per_mile": fare_per_mile("label", "trip_distance"),
        "is_rush_hour": is_rush_hour("pickup_hour"),
        "is_weekend": is_weekend("pickup_day_of_week"),
        "distance_bin": distance_bin("trip_distance"),
        "cross_borough": cross_borough("pickup_borough", "dropoff_borough"),
        "passenger_group": passenger_group("passenger_count"),
    })
