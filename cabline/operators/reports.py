"""Counts, shares, trends and flag statistics over trips.

Every report is one or two aggregations.  Windows only ever run over an
already aggregated result (one row per group), never over trips.  Null group
keys are left out, as a per-value report has no bucket for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabline.functions.features import payment_label, weekday_label
from cabline.functions.times import hour_start
from cabline.operators.curate import attach_zones


def count_by(df: DataFrame, keys: Sequence[str], name: str = "trips") -> DataFrame:
    """Row count per non-null key combination."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def busiest(df: DataFrame, col: str) -> object:
    """The most frequent non-null value of ``col``, the smallest on a tie.

    Counts per value are a distributed aggregate; only the winner comes back.
    """
    row = (count_by(df, [col], "__n").orderBy(F.col("__n").desc(), F.col(col).asc())
           .limit(1).collect())
    return row[0][0] if row else None


def daily_counts(df: DataFrame) -> DataFrame:
    """Trips per pickup date."""
    return count_by(df, ["pickup_date"])


def hourly_counts(df: DataFrame) -> DataFrame:
    """Trips per hour of day."""
    return count_by(df, ["pickup_hour"])


def weekday_counts(df: DataFrame) -> DataFrame:
    """Trips per day of week with the day's short name."""
    return count_by(df, ["pickup_day_of_week"]).select(
        "pickup_day_of_week", weekday_label("pickup_day_of_week").alias("day_name"), "trips")


def _with_share(grouped: DataFrame, count: str, total: Column | None = None) -> DataFrame:
    whole = total if total is not None else F.sum(count).over(Window.partitionBy())
    return grouped.withColumn("pct", F.lit(100.0) * F.col(count) / whole)


def value_shares(df: DataFrame, col: str, tie_order: Column | None = None,
                 name: str = "trips") -> DataFrame:
    """Count, percentage and rank per non-null value, most frequent first.

    Rows with a null value are left out of the groups and of the total.  Ties
    rank by ``tie_order`` (default: the value itself, ascending).
    """
    grouped = count_by(df, [col], name)
    shared = _with_share(grouped, name)
    order = tie_order if tie_order is not None else F.col(col).asc()
    rank = F.row_number().over(Window.orderBy(F.col(name).desc(), order))
    return shared.withColumn("rank", rank.cast("int")).select(col, name, "pct", "rank")


def payment_mix(df: DataFrame, code: str = "payment_type") -> DataFrame:
    """Trips and share per payment name; unmapped codes and null merge into other."""
    named = df.select(payment_label(code).alias("payment"))
    return _with_share(named.groupBy("payment").agg(F.count(F.lit(1)).alias("trips")), "trips")


def target_trend(df: DataFrame, by: str, target: str = "fare_amount",
                 median: bool = True, prefix: str = "fare") -> DataFrame:
    """Mean (and exact median) of the target and trip count per key value.

    Rows are first counted per (key, target value), a distributed aggregate
    with map-side combining; mean, median and count then come from that
    table of distinct values, weighted by their counts.
    """
    counts = (df.where(F.col(by).isNotNull())
              .groupBy(by, F.col(target).alias("__v")).agg(F.count(F.lit(1)).alias("__c")))
    return counts.groupBy(by).agg(*_weighted_stats(F.col("__v"), F.col("__c"), prefix, median))


def _weighted_stats(v: Column, c: Column, prefix: str, median: bool) -> list[Column]:
    present = F.when(v.isNotNull(), c)
    aggs = [(F.sum(v * c) / F.sum(present)).alias(f"mean_{prefix}")]
    if median:
        aggs.append(F.percentile(v, 0.5, c).alias(f"median_{prefix}"))
    aggs.append(F.sum(c).cast("bigint").alias("trips"))
    return aggs


def flag_rates(df: DataFrame, flags: Sequence[tuple[str, str]] = (
        ("is_rush_hour", "rush_hour_pct"), ("is_airport_trip", "airport_pct"))) -> DataFrame:
    """Trips and the percentage of rows with each flag set to 1; null without trips."""
    return df.agg(F.count(F.lit(1)).alias("trips"),
                  *[F.try_divide(F.lit(100.0) * F.count_if(F.col(f) == 1), F.count(F.lit(1))).alias(name)
                    for f, name in flags])


def target_by_flag(df: DataFrame, flags: Sequence[str], target: str = "label",
                   median_flags: Sequence[str] = ("is_weekend",)) -> DataFrame:
    """Mean target and trips per flag and flag value; exact median for some flags.

    The flags are unpivoted to (flag, value) pairs, counted per target value
    with map-side combining, and summarized from those counts.
    """
    long = df.select(F.col(target).alias("__y"), *flags).unpivot(
        ["__y"], list(flags), "flag", "value")
    counts = (long.where(F.col("value").isNotNull())
              .groupBy("flag", F.col("value").cast("int").alias("value"), "__y")
              .agg(F.count(F.lit(1)).alias("__c")))
    y, c = F.col("__y"), F.col("__c")
    med = F.percentile(F.when(F.col("flag").isin(list(median_flags)), y), 0.5, c)
    return counts.groupBy("flag", "value").agg(
        (F.sum(y * c) / F.sum(F.when(y.isNotNull(), c))).alias("mean_label"),
        F.sum(c).cast("bigint").alias("trips"),
        med.alias("median_label"))


def bin_stats(df: DataFrame, col: str = "distance_bin", target: str = "label") -> DataFrame:
    """Trips, mean target and share of all rows per non-null bin; rows without a
    bin count in the denominator."""
    grouped = df.groupBy(col).agg(F.count(F.lit(1)).alias("trips"),
                                  F.avg(target).alias("mean_label"))
    total = F.sum("trips").over(Window.partitionBy())
    return (grouped.withColumn("share_pct", F.lit(100.0) * F.col("trips") / total)
            .where(F.col(col).isNotNull()))


def weekday_hour_pivot(df: DataFrame, target: str = "label", hours: int = 24) -> DataFrame:
    """Mean target with weekdays as rows and ``h0`` ... ``h23`` as columns."""
    piv = (df.where(F.col("pickup_day_of_week").isNotNull())
           .groupBy("pickup_day_of_week")
           .pivot("pickup_hour", list(range(hours)))
           .agg(F.avg(target)))
    return piv.select("pickup_day_of_week",
                      *[F.col(str(h)).cast("double").alias(f"h{h}") for h in range(hours)])


def headline(df: DataFrame) -> DataFrame:
    """One row: trips, mean and exact median fare, mean distance and duration,
    and the busiest pickup hour and borough (smallest value on a tie).

    One pass over the trips groups them three ways at once (by fare value, by
    hour, by borough) with map-side combining; the headline is then a single
    aggregate over those few grouped rows.
    """
    grouped = (df.groupingSets([["fare_amount"], ["pickup_hour"], ["pickup_borough"]],
                               "fare_amount", "pickup_hour", "pickup_borough")
        .agg(F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("c"),
             F.sum("trip_distance").alias("sd"), F.count("trip_distance").alias("nd"),
             F.sum("trip_duration_minutes").alias("st"),
             F.count("trip_duration_minutes").alias("nt")))
    # grouping_id sets a bit for every grouping column left out of the set.
    by_fare, by_hour, by_borough = F.col("gid") == 3, F.col("gid") == 5, F.col("gid") == 6
    fare, c = F.col("fare_amount"), F.col("c")
    return grouped.agg(
        F.coalesce(F.sum(F.when(by_fare, c)), F.lit(0)).cast("bigint").alias("trips"),
        (F.sum(F.when(by_fare, fare * c)) / F.sum(F.when(by_fare & fare.isNotNull(), c)))
        .alias("mean_fare"),
        F.percentile(F.when(by_fare, fare), 0.5, c).alias("median_fare"),
        (F.sum(F.when(by_fare, F.col("sd"))) / F.sum(F.when(by_fare, F.col("nd"))))
        .alias("mean_distance"),
        (F.sum(F.when(by_fare, F.col("st"))) / F.sum(F.when(by_fare, F.col("nt"))))
        .alias("mean_duration"),
        F.min_by(F.when(by_hour, F.col("pickup_hour")),
                 F.when(by_hour & F.col("pickup_hour").isNotNull(),
                        F.struct((-c).alias("n"), F.col("pickup_hour").alias("v"))))
        .alias("busiest_hour"),
        F.min_by(F.when(by_borough, F.col("pickup_borough")),
                 F.when(by_borough & F.col("pickup_borough").isNotNull(),
                        F.struct((-c).alias("n"), F.col("pickup_borough").alias("v"))))
        .alias("busiest_borough"),
    )


# The project's SQL spot check: trips per pickup and dropoff borough pair.
BOROUGH_FLOWS_SQL = """
SELECT pickup_borough, dropoff_borough, count(*) AS trips
FROM {silver}
GROUP BY pickup_borough, dropoff_borough
"""


def zone_pair_stats(df: DataFrame, zones: DataFrame | None = None) -> DataFrame:
    """Trips, mean fare and exact median duration per pickup and dropoff zone.

    Trips are first counted per (pickup, dropoff, duration value) with
    map-side combining, carrying fare sums, so a hot pickup zone reaches the
    reducers as at most one row per pair and duration value from each task.
    Each pair is then summarized from its distinct durations, weighted by
    their counts.  Zone names come from a size-checked broadcast of the lookup
    after aggregation, so no text travels through the shuffles.
    """
    pair = ["PULocationID", "DOLocationID"]
    counts = (df.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
              .groupBy(*pair, F.col("trip_duration_minutes").alias("__d"))
              .agg(F.count(F.lit(1)).alias("__c"),
                   F.sum("fare_amount").alias("__fare_sum"),
                   F.count("fare_amount").alias("__fare_n")))
    stats = counts.groupBy(*pair).agg(
        F.sum("__c").cast("bigint").alias("trips"),
        (F.sum("__fare_sum") / F.sum("__fare_n")).alias("mean_fare"),
        F.percentile(F.col("__d"), 0.5, F.col("__c")).alias("median_duration_minutes"))
    if zones is None:
        return stats
    named = attach_zones(stats, zones)
    return named.select(*pair, "pickup_borough", "pickup_zone", "dropoff_borough",
                        "dropoff_zone", "trips", "mean_fare", "median_duration_minutes")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def late_arrivals(df: DataFrame, broker_time: str = "kafka_timestamp") -> DataFrame:
    """Trips per pickup month and UTC broker day, and how a month fills up.

    A Silver rebuild overwrites whole pickup months, so trips delivered after
    their month ended change months that were already reported.  Per (pickup
    year, month, broker day): the trips, the days between the month's last
    day and the broker day, whether the day lies after the month, and the
    month's running total and share up to that day.  The windows run over the
    aggregated rows (one per month and delivery day), never over trips.
    Rows without a pickup month or broker time are left out.
    """
    month = ["pickup_year", "pickup_month"]
    counts = (df.where(F.col("pickup_year").isNotNull() & F.col("pickup_month").isNotNull()
                       & F.col(broker_time).isNotNull())
              .groupBy(*month, utc_date(F.col(broker_time)).alias("broker_date"))
              .agg(F.count(F.lit(1)).alias("trips")))
    month_end = F.last_day(F.make_date(F.col("pickup_year"), F.col("pickup_month"), F.lit(1)))
    so_far = Window.partitionBy(*month).orderBy("broker_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*month)
    days_after = F.datediff(F.col("broker_date"), month_end)
    running = F.sum("trips").over(so_far)
    return counts.select(
        *month, "broker_date", "trips",
        days_after.alias("days_after_month_end"),
        (days_after > 0).alias("after_month_end"),
        running.cast("bigint").alias("month_trips_so_far"),
        (F.lit(100.0) * running / F.sum("trips").over(whole)).alias("month_share_pct"))


def peak_under_way(trips: DataFrame) -> DataFrame:
    """Per clock hour the most trips under way at one moment, and the first such moment.

    A trip counts from its pickup up to, but without, its dropoff, in every
    hour that it touches.  Starts and ends are first netted per moment, so an
    hour is put in order by its distinct moments, not by its trips.
    """
    hour = F.expr("interval 1 hour")
    last = hour_start(F.col("dropoff_datetime") - F.expr("interval 1 microsecond"))
    hours = trips.select("pickup_datetime", "dropoff_datetime", F.explode(F.sequence(
        hour_start(F.col("pickup_datetime")), last, hour)).alias("hour_start"))
    start = F.struct(F.greatest("pickup_datetime", "hour_start").alias("at"), F.lit(1).alias("change"))
    end = F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change"))
    moments = (hours.select("hour_start", F.inline(F.array(start, end)))
               .where(F.col("at") < F.col("hour_start") + hour)
               .groupBy("hour_start", "at").agg(F.sum("change").alias("change")))
    so_far = Window.partitionBy("hour_start").orderBy("at")
    running = moments.select("hour_start", "at", F.sum("change").over(so_far).alias("under_way"))
    return running.groupBy("hour_start").agg(
        F.max("under_way").alias("peak_trips"),
        F.min_by("at", F.struct(-F.col("under_way"), F.col("at"))).alias("peak_at"))
