"""Reads trip messages of older producer versions in full.

Older producers spell the airport fee ``Airport_fee``, write whole numbers as
``142.0`` and missing ones as NaN.  Read strictly, such values are lost, and
trips without location IDs with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabline.operators.curate import all_rules, derive_times, is_trip_record, parsed_trip, silver_rules
from cabline.operators.messages import closes_early
from cabline.schema import LINEAGE_COLUMNS, TRIP_COLUMNS, TRIP_FIELDS

OLD_AIRPORT_FEE = "Airport_fee"
# As the trip schema, but with room for whole numbers that are written with a point.
_WRITTEN = T.ArrayType(T.StructType(
    [T.StructField(name, T.DoubleType() if isinstance(kind, T.IntegerType) else kind) for name, kind in TRIP_FIELDS]
    + [T.StructField(OLD_AIRPORT_FEE, T.DoubleType())]))


def written_fields(payload: Column) -> Column:
    """Generates ``w0``, ``w1``, ...: the trip fields as written, then the old airport fee.

    They go by number, since two of the names differ in letter case only.
    """
    whole = F.when(~closes_early(payload), F.concat(F.lit("["), payload, F.lit("]")))
    listed = F.from_json(whole, _WRITTEN, {"allowSingleQuotes": "false"})
    one = F.transform(F.array(listed), lambda x: F.when(F.size(x) == 1, F.get(x, F.lit(0))))
    return F.inline(one).alias(*[f"w{i}" for i in range(len(TRIP_FIELDS) + 1)])


def current_fields() -> list[Column]:
    """The trip fields as today's producer would have written them."""
    fields = []
    for i, (name, kind) in enumerate(TRIP_FIELDS):
        value = F.col(f"w{i}")
        if not isinstance(kind, T.StringType):
            value = F.when(~F.isnan(value), value)
        if name == "airport_fee":
            old = F.col(f"w{len(TRIP_FIELDS)}")
            value = F.coalesce(value, F.when(~F.isnan(old), old))
        if isinstance(kind, T.IntegerType):
            value = F.when((value == F.floor(value)) & value.between(-2**31, 2**31 - 1), value.cast("int"))
        fields.append(value.alias(name))
    return fields


def recovered_trips(bronze: DataFrame) -> DataFrame:
    """All valid trips of Bronze with every producer's fields read in full.

    ``change`` tells what this gains over the strict reading: ``recovered`` for a
    trip that it leaves out, ``completed`` for one of which it misses a field (NaN
    counts as missing), null for the others.  No trip of the strict reading is lost.
    """
    strict = derive_times(bronze.where(is_trip_record(F.col("raw_json"))).select(
        "raw_json", F.col("topic").alias("source_topic"), F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"), "kafka_timestamp", "ingested_at", "raw_json_sha256",
        parsed_trip(F.col("raw_json"))))
    rules = all_rules(silver_rules())
    before = strict.select("raw_json", *LINEAGE_COLUMNS, rules.alias("_valid"), F.struct(*TRIP_COLUMNS).alias("_strict"))
    written = before.select(*LINEAGE_COLUMNS, "_valid", "_strict", written_fields(F.col("raw_json")))
    fields = current_fields()
    change = F.when(~F.col("_valid"), "recovered").when(~F.struct(*fields).eqNullSafe(F.col("_strict")), "completed")
    # A generator keeps the optimizer from copying these expressions into every
    # later rule and join, which takes it very long.
    read = written.select(*LINEAGE_COLUMNS, F.inline(F.array(F.struct(*fields, change.alias("change")))))
    return derive_times(read).where(rules)
