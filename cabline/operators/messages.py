"""Checks and profiles of trip messages, and the producer's dry run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabline.functions.codecs import (
    encode_payload, normalize_column, normalize_for_json, routing_key,
)
from cabline.session import bounded_broadcast

# Keys every trip message should carry.  A key holding null counts as present.
REQUIRED_FIELDS = [
    "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
    "PULocationID", "DOLocationID", "fare_amount", "total_amount", "_ingested_at",
]

# A bare NaN or Infinity and all that comes before it: whole strings, and
# characters that begin neither a string nor such a token.
_NON_NUMERIC = r"""\G(?<before>(?:[^"NI]++|"(?:[^"\\]++|\\.)*+")*+)(?:NaN|Infinity)"""

# An apostrophe outside of strings, where JSON has no use for it.
_SINGLE_QUOTED = r"""^(?:[^"']++|"(?:[^"\\]++|\\.)*+")*+'"""


def lenient_json(text: Column) -> Column:
    """JSON text with 0 for bare ``NaN`` and ``Infinity`` tokens.

    Producers that write floats the way Python does emit them; a number keeps
    the structure, so strict JSON functions can read such objects.  Strings
    that mention these words stay as they are.
    """
    return F.regexp_replace(text, _NON_NUMERIC, "${before}0")


def closes_early(payload: Column) -> Column:
    """True when a closing bracket follows the text's first JSON value.

    Such a text ends a list that it is put in, so that what follows goes unseen.
    As a member of an object it is malformed.  Few payloads have a bracket at all.
    """
    member = F.concat(F.lit('{"member":'), lenient_json(payload), F.lit("}"))
    return payload.contains("]") & F.json_object_keys(member).isNull()


def object_keys(payload: Column) -> Column:
    """Top-level keys of a JSON object; null if the text is not one object.

    In brackets, an object with other text after it is no valid list.
    """
    lenient = lenient_json(payload)
    alone = ~closes_early(payload) & ~lenient.rlike(_SINGLE_QUOTED) & (F.json_array_length(F.concat(F.lit("["), lenient, F.lit("]"))) == 1)
    return F.when(alone, F.json_object_keys(lenient))


def check_required_fields(bronze: DataFrame, fields: list[str] = REQUIRED_FIELDS,
                          payload: str = "raw_json") -> DataFrame:
    """Per required key: messages lacking it, all messages, and the share.

    A payload that is not a JSON object lacks every key.  One pass: each
    message contributes a 0/1 per field, summed in a single aggregate.
    """
    keys = F.col("__keys")
    wide = bronze.select(object_keys(F.col(payload)).alias("__keys")).agg(
        F.count(F.lit(1)).alias("messages"),
        *[F.count_if(~F.coalesce(F.array_contains(keys, f), F.lit(False))).alias(f"m{i}")
          for i, f in enumerate(fields)])
    rows = F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"m{i}").cast("bigint").alias("missing"))
        for i, f in enumerate(fields)]))
    return (wide.select("messages", rows)
            .select("field", "missing", F.col("messages").cast("bigint").alias("messages"),
                    (F.lit(100.0) * F.col("missing") / F.col("messages")).alias("missing_pct")))


def payload_profile(bronze: DataFrame, value: str = "raw_json",
                    raw_bytes: str | None = None) -> DataFrame:
    """Size in bytes of every payload, and field counts over JSON objects.

    ``raw_bytes`` names a binary column holding the value as received; without
    it the UTF-8 length of the text is used.
    """
    size = F.octet_length(F.col(raw_bytes) if raw_bytes else F.col(value))
    n_fields = F.size(object_keys(F.col(value)))
    is_obj = object_keys(F.col(value)).isNotNull()
    prof = bronze.select(size.alias("b"), F.when(is_obj, n_fields).alias("k"))
    return prof.agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("b").cast("bigint").alias("min_bytes"),
        F.avg("b").alias("avg_bytes"),
        F.max("b").cast("bigint").alias("max_bytes"),
        F.count("k").cast("bigint").alias("objects"),
        F.min("k").cast("int").alias("min_fields"),
        F.avg("k").alias("avg_fields"),
        F.max("k").cast("int").alias("max_fields"),
    )


def with_file_sequence(df: DataFrame, name: str = "seq") -> DataFrame:
    """Numbers rows from 0 in file order: by file path, then row within the file.

    Distributed: each row's number is its file's starting offset plus its row
    index in the file.  Only the per-file row counts (one row per file) are
    ordered together, and joined back as a size-checked broadcast.
    """
    cols = df.columns
    meta = df.select("*", F.col("_metadata.file_path").alias("__file"),
                     F.col("_metadata.row_index").alias("__row"))
    files = meta.groupBy("__file").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("__file", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    return (meta.join(bounded_broadcast(files), "__file")
            .select((F.col("__start") + F.col("__row")).cast("bigint").alias(name), *cols))


def take_rows(df: DataFrame, n: int, order_by: list[str | Column]) -> DataFrame:
    """The first ``n`` rows by ``order_by``; 0 means all rows, negative is an error."""
    if n < 0:
        raise ValueError("row count must be 0 (all) or positive")
    ordered = df.orderBy(*order_by)
    return ordered if n == 0 else ordered.limit(n)


def dry_run(sequenced: DataFrame, key_field: str = "PULocationID", batch_size: int = 500,
            seq: str = "seq", preview_chars: int = 500) -> DataFrame:
    """Encodes rows in publish batches without sending anything.

    ``sequenced`` carries a dense row number ``seq`` from 0.  Batch ``b`` holds
    rows ``b * batch_size`` to ``b * batch_size + batch_size - 1``.  Per batch:
    its size, the first row's key, the rows seen so far and the first
    ``preview_chars`` characters of the first row's message.  Only each
    batch's first row is encoded.
    """
    if batch_size <= 0:
        raise ValueError("batch size must be positive")
    fields = [f for f in sequenced.schema.fields if f.name != seq]
    prepared = sequenced.select(
        F.col(seq),
        F.floor(F.col(seq) / F.lit(batch_size)).cast("bigint").alias("batch"),
        F.struct(*[normalize_column(f) for f in fields]).alias("__row"),
    )
    per_batch = prepared.groupBy("batch").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.min_by("__row", F.col(seq)).alias("__first"),
        (F.max(seq) + 1).cast("bigint").alias("rows_seen"),
    )
    names = [f.name for f in fields]
    key = (F.coalesce(F.col(key_field).cast("string"), F.lit("unknown"))
           if key_field in names else F.lit("unknown"))
    firsts = per_batch.select("batch", "records", "rows_seen", "__first.*")
    payload = encode_payload(firsts.select(*names))
    return firsts.select(
        "batch", "records", key.alias("first_key"), "rows_seen",
        F.substring(payload, 1, preview_chars).alias("preview"))


def encode_rows(df: DataFrame, key_field: str = "PULocationID") -> DataFrame:
    """``(key, value)`` messages of every row, as the replay publishes them."""
    norm = normalize_for_json(df)
    return norm.select(routing_key(norm, key_field).alias("key"), encode_payload(norm).alias("value"))


def repeated_messages(bronze: DataFrame) -> DataFrame:
    """Key and payload pairs (payload compared by its SHA-256) held more than
    once in Bronze, which keeps every delivery.

    ``copies`` counts the Bronze rows of a pair, ``envelopes`` its distinct
    broker positions (partition, offset): ``republished`` is envelopes minus
    one (the producer sent it again) and ``exact_repeats`` copies minus
    envelopes (the same envelope delivered twice).  Null keys compare equal.

    The first aggregation is keyed on the broker position as well, so even a
    payload repeated a huge number of times spreads over all reducers; the
    second combines map-side before its shuffle.
    """
    pair = ["message_key", "raw_json_sha256"]
    per_envelope = bronze.groupBy(*pair, "partition", "offset").agg(
        F.count(F.lit(1)).alias("__n"),
        F.min("kafka_timestamp").alias("__first"),
        F.max("kafka_timestamp").alias("__last"))
    grouped = per_envelope.groupBy(*pair).agg(
        F.sum("__n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("envelopes"),
        F.min("__first").alias("first_broker_time"),
        F.max("__last").alias("last_broker_time"))
    spread = (F.unix_micros("last_broker_time") - F.unix_micros("first_broker_time")) / F.lit(1e6)
    return grouped.where(F.col("copies") > 1).select(
        *pair, "copies", "envelopes",
        (F.col("envelopes") - 1).alias("republished"),
        (F.col("copies") - F.col("envelopes")).alias("exact_repeats"),
        "first_broker_time", "last_broker_time",
        spread.alias("spread_seconds"))


def unsent_messages(messages: DataFrame, sent: DataFrame) -> DataFrame:
    """The ``(key, value)`` messages that ``sent`` lacks, each as often as it lacks it.

    Equal messages are counted on both sides, so a repeated trip is sent
    exactly as often as it is repeated.
    """
    both = messages.select("key", "value", F.lit(1).alias("__n")).union(sent.select("key", "value", F.lit(-1)))
    missing = both.groupBy("key", "value").agg(F.sum("__n").cast("int").alias("__n")).where(F.col("__n") > 0)
    return missing.select("key", "value", F.explode(F.array_repeat(F.lit(0), F.col("__n")))).select("key", "value")
