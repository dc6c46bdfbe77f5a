"""Bronze, Silver and Gold: the curation layers of the trip pipeline.

Bronze keeps every non-empty message as received, with lineage and a payload
hash.  Silver decodes the payload against the fixed trip schema, derives
times, duration and calendar parts, keeps plausible trips and attaches pickup
and dropoff zones.  Gold is the fare-prediction table.  Each step is a pure
DataFrame transform, so the same code runs on a stream and on a batch.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cabline.functions.codecs import fingerprint, utf8_text
from cabline.functions.features import is_airport_trip
from cabline.functions.times import add_calendar, parse_trip_time, trip_duration_minutes
from cabline.operators.messages import closes_early
from cabline.schema import (
    GOLD_FEATURES, MONEY_COLUMNS, SILVER_COLUMNS, TRIP_COLUMNS, TRIP_SCHEMA, UNKNOWN,
    ZONE_ATTRIBUTES, ZONE_ROLES,
)
from cabline.session import bounded_broadcast

log = logging.getLogger("cabline")

# JSON's own white space: space, tab, line feed and carriage return.
_BLANK = r"^[ \t\n\r]*$"
_OBJECT_START = r"^[ \t\n\r]*\{"


# ---------------------------------------------------------------- Bronze

def drop_empty_payloads(envelopes: DataFrame, value: str = "value") -> DataFrame:
    """Drops null and zero-length payloads; blank and malformed ones stay."""
    return envelopes.where(F.col(value).isNotNull() & (F.octet_length(value) > 0))


def to_bronze(envelopes: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Envelopes to Bronze rows: decoded key and payload, broker coordinates,
    ingest time and the SHA-256 of the payload bytes as received."""
    stamp = ingested_at if ingested_at is not None else F.current_timestamp()
    return drop_empty_payloads(envelopes).select(
        utf8_text("key").alias("message_key"),
        utf8_text("value").alias("raw_json"),
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("kafka_timestamp"),
        stamp.alias("ingested_at"),
        fingerprint("value").alias("raw_json_sha256"),
    )


# ---------------------------------------------------------------- decoding

def is_trip_record(payload: Column) -> Column:
    """True when a payload decodes to a trip record.

    Blank text and well-formed JSON that is not an object (array, string,
    number, boolean, null) do not.  Malformed text does, with all fields null.
    Only payloads that do not start with ``{`` need the extra parse.
    """
    blank = payload.rlike(_BLANK)
    not_object = (~payload.rlike(_OBJECT_START)) & F.try_parse_json(payload).isNotNull()
    return ~(blank | not_object)


def decode_trips(bronze: DataFrame, payload: str = "raw_json") -> DataFrame:
    """Parses each payload against the 20-field trip schema and flattens it.

    Keys are case-sensitive, unknown keys are ignored, and absent keys, nulls
    and ill-typed values give null.  Lineage columns are carried as
    ``source_*``, beside the parsed fields, so that unused ones are never made.
    """
    return (bronze
            .where(is_trip_record(F.col(payload)))
            .select(parsed_trip(F.col(payload)),
                    F.col("topic").alias("source_topic"),
                    F.col("partition").alias("source_partition"),
                    F.col("offset").alias("source_offset"),
                    "kafka_timestamp", "ingested_at", "raw_json_sha256"))


def parsed_trip(payload: Column) -> Column:
    """Generates the trip fields of a payload, all null if it is malformed.

    The JSON is parsed once per row: a generator keeps the optimizer from
    copying the parser into every later predicate.  The payload is read as the
    only element of a list, so text after the object makes it malformed.
    """
    whole = F.when(~closes_early(payload), F.concat(F.lit("["), payload, F.lit("]")))
    listed = F.from_json(whole, ArrayType(TRIP_SCHEMA), {"allowSingleQuotes": "false"})
    return F.inline(F.transform(F.array(listed), lambda x: F.when(F.size(x) == 1, F.get(x, F.lit(0)))))


def derive_times(parsed: DataFrame) -> DataFrame:
    """Parsed pickup and dropoff times, duration in minutes and calendar parts."""
    # The parsed times come out of a generator so that later predicates read
    # them instead of repeating the parse.
    times = F.struct(parse_trip_time(F.col("tpep_pickup_datetime")).alias("pickup_datetime"),
                     parse_trip_time(F.col("tpep_dropoff_datetime")).alias("dropoff_datetime"))
    df = parsed.select("*", F.inline(F.array(times)))
    df = df.withColumn("trip_duration_minutes",
                       trip_duration_minutes(F.col("pickup_datetime"), F.col("dropoff_datetime")))
    return add_calendar(df, "pickup_datetime")


# ---------------------------------------------------------------- validity rules

def silver_rules(max_distance: float = 100.0, max_fare: float = 500.0,
                 max_minutes: float = 240.0, max_passengers: float = 8.0) -> dict[str, Column]:
    """The named conjuncts a Silver trip must satisfy.  NaN fails every range."""
    c = F.col
    return {
        "pickup_present": c("pickup_datetime").isNotNull(),
        "dropoff_present": c("dropoff_datetime").isNotNull(),
        "dropoff_after_pickup": c("dropoff_datetime") > c("pickup_datetime"),
        "distance_positive": c("trip_distance") > 0,
        "distance_plausible": c("trip_distance") <= max_distance,
        "fare_positive": c("fare_amount") > 0,
        "fare_plausible": c("fare_amount") <= max_fare,
        "duration_positive": c("trip_duration_minutes") > 0,
        "duration_plausible": c("trip_duration_minutes") <= max_minutes,
        "pickup_location_present": c("PULocationID").isNotNull(),
        "dropoff_location_present": c("DOLocationID").isNotNull(),
        "passengers_plausible": c("passenger_count").isNull()
        | c("passenger_count").between(0, max_passengers),
    }


def all_rules(rules: Mapping[str, Column]) -> Column:
    """Conjunction of rules; an unknown (null) result counts as a failure."""
    cond = F.lit(True)
    for rule in rules.values():
        cond = cond & F.coalesce(rule, F.lit(False))
    return cond


def filter_valid(df: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Keeps rows that satisfy every rule."""
    return df.where(all_rules(rules if rules is not None else silver_rules()))


# ---------------------------------------------------------------- zones

def type_zones(raw: DataFrame) -> DataFrame:
    """Types a zone lookup read as text: integer ``LocationID`` (surrounding
    white space ignored, null if not an integer) and ``borough``, ``zone``,
    ``service_zone`` with surrounding spaces (U+0020 only) removed."""
    return raw.select(
        F.trim(F.col("LocationID").cast("string"), F.lit(" \t\n\r")).try_cast("int").alias("LocationID"),
        F.trim(F.col("Borough")).alias("borough"),
        F.trim(F.col("Zone")).alias("zone"),
        F.trim(F.col("service_zone")).alias("service_zone"),
    )


def attach_zone(trips: DataFrame, zones: DataFrame, role: str, key: str) -> DataFrame:
    """Left equi-join of one zone role: adds ``{role}_borough``, ``{role}_zone``
    and ``{role}_service_zone``.  Lookup keys must be unique."""
    key_alias = f"__{role}_zone_id"
    side = zones.select(
        F.col("LocationID").alias(key_alias),
        *[F.col(a).alias(f"{role}_{a}") for a in ZONE_ATTRIBUTES])
    return (trips.join(side, trips[key] == side[key_alias], "left").drop(key_alias))


def attach_zones(trips: DataFrame, zones: DataFrame, default: str = UNKNOWN,
                 broadcast_rows: int | None = None) -> DataFrame:
    """Pickup and dropoff zones, both joins against a size-checked broadcast of
    the lookup; unmatched keys and null lookup cells become ``default``."""
    small = bounded_broadcast(zones) if broadcast_rows is None else bounded_broadcast(zones, broadcast_rows)
    df = attach_zone(trips, small, "pickup", "PULocationID")
    df = attach_zone(df, small, "dropoff", "DOLocationID")
    filled = [f"{r}_{a}" for r in ZONE_ROLES for a in ZONE_ATTRIBUTES]
    return df.fillna(default, subset=filled)


# ---------------------------------------------------------------- Silver

def valid_trips(bronze: DataFrame) -> DataFrame:
    """Bronze to the trips Silver keeps, before zones are attached: the same
    rows as Silver, for reports that only need the location IDs."""
    return filter_valid(derive_times(decode_trips(bronze)))


def to_silver(bronze: DataFrame, zones: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Bronze to Silver: decode, derive times, keep valid trips, attach zones."""
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    trips = valid_trips(bronze)
    enriched = attach_zones(trips, zones).withColumn("silver_processed_at", stamp)
    return enriched.select(*SILVER_COLUMNS)


def layer_counts(bronze: DataFrame) -> DataFrame:
    """Rows at Bronze, decoded and Silver, in one pass over Bronze.

    Silver rows are the decoded rows that pass the validity rules: the zone
    joins are left joins on unique keys and never change the count.
    """
    parsed = is_trip_record(F.col("raw_json"))
    flagged = bronze.select(parsed.alias("__parsed"), parsed_trip(F.col("raw_json")))
    valid = all_rules(silver_rules())
    checked = derive_times(flagged).select(
        "__parsed", (F.col("__parsed") & valid).alias("__silver"))
    return checked.agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(F.col("__parsed")).alias("parsed_rows"),
        F.count_if(F.col("__silver")).alias("silver_rows"),
    )


# ---------------------------------------------------------------- Gold

GOLD_DEFAULTS = {"passenger_count": 1.0, "RatecodeID": 1.0, "payment_type": 1,
                 "pickup_borough": UNKNOWN, "dropoff_borough": UNKNOWN,
                 "pickup_zone": UNKNOWN, "dropoff_zone": UNKNOWN}


def fill_defaults(df: DataFrame, defaults: Mapping[str, object] = GOLD_DEFAULTS) -> DataFrame:
    """Fills nulls column by column with the given defaults."""
    present = {k: v for k, v in defaults.items() if k in df.columns}
    return df.fillna(present)


def to_gold(silver: DataFrame, target: str = "fare_amount",
            carry: tuple[str, ...] = ()) -> DataFrame:
    """Silver to a prediction table: ``label`` from ``target``, the twelve copied
    features, the airport flag, then default values for gaps.  ``carry`` names
    extra columns, such as lineage, to keep after the features."""
    df = silver.select(
        F.col(target).cast("double").alias("label"),
        *[F.col(c) for c in GOLD_FEATURES if c != "is_airport_trip"],
        is_airport_trip(F.col("pickup_zone"), F.col("dropoff_zone")).alias("is_airport_trip"),
        *[F.col(c) for c in carry],
    )
    return fill_defaults(df)


def leaky_columns(target: str, pre_trip: bool = True) -> list[str]:
    """Columns that would leak ``target`` into its features.

    For the fare: every money column, and the duration when predicting before
    the trip.  For the duration: the target and the dropoff times that define it.
    """
    if target == "fare_amount":
        return MONEY_COLUMNS + (["trip_duration_minutes"] if pre_trip else [])
    if target == "trip_duration_minutes":
        return [target, "tpep_dropoff_datetime", "dropoff_datetime"]
    return [target]


def drop_leaky(df: DataFrame, target: str, pre_trip: bool = True) -> DataFrame:
    """Drops the columns that would leak ``target``."""
    return df.drop(*[c for c in leaky_columns(target, pre_trip) if c in df.columns])


def select_present(df: DataFrame, candidates: list[str]) -> DataFrame:
    """Keeps the candidate columns that exist, in the given order."""
    return df.select(*[c for c in candidates if c in df.columns])


def target_column(df: DataFrame) -> str:
    """``label`` if present, else ``fare_amount``."""
    return "label" if "label" in df.columns else "fare_amount"


def restrict(df: DataFrame, col: str, bounds: tuple[float, float] | None = None,
             values: list | None = None) -> DataFrame:
    """Drops nulls (and NaN) of ``col``, then keeps a closed range or a list of values."""
    c = F.col(col)
    cond = c.isNotNull() & ~F.isnan(c) if _is_float(df, col) else c.isNotNull()
    if bounds is not None:
        cond = cond & c.between(bounds[0], bounds[1])
    if values is not None:
        cond = cond & c.isin(list(values))
    return df.where(cond)


def _is_float(df: DataFrame, col: str) -> bool:
    return df.schema[col].dataType.typeName() in ("double", "float")


# ---------------------------------------------------------------- raw file route

_FULL_CALENDAR = ("date", "hour", "day_of_week", "month", "year")

RAW_PROFILES = {
    # Exploration of the raw file when no Silver exists.
    "eda": {"distance": (0.0, 100.0), "fare": (0.0, 500.0), "minutes": (0.0, 240.0),
            "calendar": _FULL_CALENDAR},
    # Feature work without Silver: the exploration bounds, unknown zones and
    # the fare as the label.
    "features": {"distance": (0.0, 100.0), "fare": (0.0, 500.0), "minutes": (0.0, 240.0),
                 "calendar": _FULL_CALENDAR, "zones": True, "label": True},
    # Training without Gold: distance and fare bounds, the fare as the label.
    "training": {"distance": (0.0, 100.0), "fare": (0.0, 500.0), "minutes": None,
                 "calendar": _FULL_CALENDAR, "label": True},
    # The fare report's looser rule; durations are not filtered.
    "report": {"distance": (0.0, 50.0), "fare": (0.0, 200.0), "minutes": None,
               "calendar": ("date", "hour", "day_of_week")},
}


def _as_trip_time(df: DataFrame, col: str) -> Column:
    t = df.schema[col].dataType.typeName()
    if t == "string":
        return parse_trip_time(F.col(col))
    return F.col(col).cast("timestamp_ntz")


def prepare_raw(raw: DataFrame, profile: str = "eda") -> DataFrame:
    """Cleans raw trip records directly, by a named profile.

    Adds the unrounded duration in minutes and calendar parts of the pickup,
    then keeps distance and fare in their (0, hi] ranges, and the duration too
    when the profile bounds it.  Null or NaN fails a bound.  The ``features``
    profile adds boroughs and zones as Unknown; ``features`` and ``training``
    rename the fare to ``label``.
    """
    spec = RAW_PROFILES[profile]
    df = raw.withColumns({
        "tpep_pickup_datetime": _as_trip_time(raw, "tpep_pickup_datetime"),
        "tpep_dropoff_datetime": _as_trip_time(raw, "tpep_dropoff_datetime"),
    })
    df = df.withColumn("trip_duration_minutes", trip_duration_minutes(
        F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"), digits=None))
    df = add_calendar(df, "tpep_pickup_datetime", spec["calendar"])
    rules = {
        "distance": (F.col("trip_distance") > spec["distance"][0])
        & (F.col("trip_distance") <= spec["distance"][1]),
        "fare": (F.col("fare_amount") > spec["fare"][0])
        & (F.col("fare_amount") <= spec["fare"][1]),
    }
    if spec["minutes"] is not None:
        rules["minutes"] = (F.col("trip_duration_minutes") > spec["minutes"][0]) & (
            F.col("trip_duration_minutes") <= spec["minutes"][1])
    df = df.where(all_rules(rules))
    if spec.get("zones"):
        df = df.withColumns({f"{r}_{a}": F.lit(UNKNOWN) for r in ZONE_ROLES
                             for a in ("borough", "zone")})
    if spec.get("label"):
        df = df.withColumnRenamed("fare_amount", "label")
    return df


def raw_trip_columns(df: DataFrame) -> list[str]:
    """The trip columns of the raw file that exist, in file order."""
    return [c for c in df.columns if c in TRIP_COLUMNS]
