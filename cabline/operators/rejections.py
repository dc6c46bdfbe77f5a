"""Why ingested messages did not become trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabline.operators.curate import all_rules, derive_times, is_trip_record, parsed_trip, silver_rules
from cabline.operators.messages import object_keys

# Each reason to reject a trip, with the Silver rules that it stands for.
REASONS = {
    "pickup_time": ("pickup_present",),
    "dropoff_time": ("dropoff_present",),
    "time_order": ("dropoff_after_pickup",),
    "distance": ("distance_positive", "distance_plausible"),
    "fare": ("fare_positive", "fare_plausible"),
    "duration": ("duration_positive", "duration_plausible"),
    "pickup_location": ("pickup_location_present",),
    "dropoff_location": ("dropoff_location_present",),
    "passengers": ("passengers_plausible",),
}


def rejected_messages(bronze: DataFrame) -> DataFrame:
    """Bronze rows that Silver leaves out, each with all the reasons.

    A payload that is not one well-formed JSON object has the only reason
    ``payload``.  Payloads are decoded once; only rejected ones are looked at
    again to tell malformed text from an implausible trip.
    """
    rules = silver_rules()
    parsed = bronze.select("topic", "partition", "offset", "raw_json", parsed_trip(F.col("raw_json")))
    rejected = derive_times(parsed).where(~(all_rules(rules) & is_trip_record(F.col("raw_json"))))
    broken = F.filter(F.array(*[
        F.when(~all_rules({r: rules[r] for r in names}), F.lit(reason)) for reason, names in REASONS.items()]),
        lambda reason: reason.isNotNull())
    reasons = F.when(object_keys(F.col("raw_json")).isNull(), F.array(F.lit("payload"))).otherwise(broken)
    return rejected.select("topic", "partition", "offset", "raw_json", reasons.alias("reasons"))
