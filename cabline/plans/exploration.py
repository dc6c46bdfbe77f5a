"""Exploration and report jobs over Silver and the engineered features.

Each job takes a session and the folder holding the source tables, derives
the layer it reads as a lazy plan, and returns the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabline.functions.features import DISTANCE_BANDS, distance_band, weekday_label
from cabline.operators import correlation, distributions, profile, reports, sampling
from cabline.plans.layers import feature_rows, gold_rows, silver_rows, trip_rows

# Main trip measures, in the order reports list them.
TRIP_MEASURES = ["fare_amount", "trip_distance", "trip_duration_minutes", "passenger_count",
                 "tip_amount", "pickup_hour", "pickup_day_of_week"]
DESCRIBED = ["fare_amount", "trip_distance", "trip_duration_minutes", "passenger_count",
             "tip_amount", "total_amount"]
# Display ranges of the value histograms, both ends kept.
DISPLAY_RANGES = [("fare_amount", (0.0, 100.0)), ("trip_distance", (0.0, 30.0)),
                  ("trip_duration_minutes", (0.0, 120.0)), ("tip_amount", (0.0, 30.0))]
TARGET_FEATURES = ["is_airport_trip", "fare_per_mile", "is_rush_hour", "is_weekend",
                   "distance_bin", "cross_borough", "trip_distance"]
BOX_HOURS = [0, 6, 8, 12, 17, 18, 22]


def fare_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and exact median fare and trips per pickup hour."""
    return reports.target_trend(trip_rows(spark, tables_dir), "pickup_hour").select(
        "pickup_hour", "mean_fare", "median_fare", "trips")


def fare_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fare and trips per day of week, with the day's short name."""
    t = reports.target_trend(trip_rows(spark, tables_dir), "pickup_day_of_week", median=False)
    return t.select("pickup_day_of_week", weekday_label("pickup_day_of_week").alias("day_name"),
                    "mean_fare", "trips")


def value_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifty-bin histograms of fare, distance, duration and tip in their display ranges."""
    specs = [distributions.HistogramSpec(c, 50, keep=r) for c, r in DISPLAY_RANGES]
    return distributions.histograms(trip_rows(spark, tables_dir), specs)


def capped_fare_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixty-bin histogram of the fare label capped at 80."""
    h = distributions.histogram(feature_rows(spark, tables_dir), "label", bins=60, cap=80.0)
    return h.withColumnsRenamed({"kept_mean": "capped_mean", "kept_median": "capped_median"})


def fare_per_mile_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixty-bin histogram of fare per mile capped at 20."""
    return distributions.histogram(feature_rows(spark, tables_dir), "fare_per_mile", bins=60,
                                   cap=20.0, stats=False).select("bin", "lower", "upper", "count")


def distance_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty-bin histogram of Gold distance with a kernel density curve."""
    return distributions.density(gold_rows(spark, tables_dir), "trip_distance", bins=30)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise Pearson correlation of the main trip measures."""
    return correlation.correlation_matrix(trip_rows(spark, tables_dir), TRIP_MEASURES)


def top_correlated_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most positively correlated measure pairs."""
    return correlation.top_correlations(correlation_matrix(spark, tables_dir), TRIP_MEASURES, 5)


def target_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of each engineered feature and distance with the fare label."""
    feats = feature_rows(spark, tables_dir)
    codes = {"distance_bin": correlation.code_by_text(feats, "distance_bin")}
    return correlation.target_correlations(feats, "label", TARGET_FEATURES, codes)


def fare_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare quartiles, whiskers and outliers for selected pickup hours."""
    return distributions.box_stats(feature_rows(spark, tables_dir), "pickup_hour", "label",
                                   BOX_HOURS)


def describe_trip_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes, exact quartiles and cv% of trip columns."""
    return profile.describe(trip_rows(spark, tables_dir), DESCRIBED)


def approx_describe_trip_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same summary with sketch quartiles, for very many distinct values."""
    return profile.describe(trip_rows(spark, tables_dir), DESCRIBED, approx=True)


def missing_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per Silver column, only columns that have any."""
    return profile.missing_profile(silver_rows(spark, tables_dir))


def gold_null_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values of every Gold column and whether the table is clean."""
    return profile.missing_profile(gold_rows(spark, tables_dir), only_missing=False)


def daily_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup date."""
    return reports.daily_counts(trip_rows(spark, tables_dir))


def hourly_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per pickup hour."""
    return reports.hourly_counts(trip_rows(spark, tables_dir))


def weekday_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per day of week with its name."""
    return reports.weekday_counts(trip_rows(spark, tables_dir))


def pickup_borough_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, share and rank per pickup borough."""
    return reports.value_shares(silver_rows(spark, tables_dir), "pickup_borough")


def passenger_count_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, share and rank per recorded passenger count."""
    return reports.value_shares(trip_rows(spark, tables_dir), "passenger_count")


def payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and share per payment name."""
    return reports.payment_mix(trip_rows(spark, tables_dir))


def headline_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row headline of Silver."""
    return reports.headline(silver_rows(spark, tables_dir))


def flag_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of rush-hour and of airport trips."""
    return reports.flag_rates(feature_rows(spark, tables_dir))


def fare_by_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fare and trips per flag value, with the weekend median."""
    return reports.target_by_flag(feature_rows(spark, tables_dir),
                                  ["is_rush_hour", "is_weekend", "cross_borough",
                                   "is_airport_trip"])


def distance_bin_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, mean fare and share per distance bin."""
    return reports.bin_stats(feature_rows(spark, tables_dir)).select(
        "distance_bin", "trips", "mean_label", "share_pct")


def passenger_group_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, share and rank per passenger group."""
    return reports.value_shares(feature_rows(spark, tables_dir), "passenger_group")


def distance_band_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, share and rank per coarse distance band."""
    banded = feature_rows(spark, tables_dir).select(
        distance_band("trip_distance").alias("distance_band"))
    order = F.create_map(*[x for i, (_, _, lab) in enumerate(DISTANCE_BANDS)
                           for x in (F.lit(lab), F.lit(i))])
    return reports.value_shares(banded, "distance_band", tie_order=order[F.col("distance_band")])


def weekday_hour_fare_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean fare as a weekday by hour grid."""
    return reports.weekday_hour_pivot(feature_rows(spark, tables_dir))


def sample_trips(spark: SparkSession, tables_dir: str, n: int = 50_000, seed: int = 42) -> DataFrame:
    """A repeatable sample of ``n`` Silver trips keyed by their source message."""
    keys = ["source_partition", "source_offset"]
    return sampling.sample_rows(trip_rows(spark, tables_dir), n, seed, keys).select(
        *keys, "fare_amount", "trip_distance", "pickup_datetime")


def peak_trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxis needed at once: the most trips under way at one moment of each hour."""
    return reports.peak_under_way(trip_rows(spark, tables_dir))
