"""Encoding rows as keyed JSON messages and decoding message envelopes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def utf8_text(col: Column | str) -> Column:
    """Bytes decoded as UTF-8, invalid sequences replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(F.col(col).cast("string") if isinstance(col, str) else col.cast("string"))


def iso_timestamp(col: Column) -> Column:
    """A timestamp as ISO text ``yyyy-MM-ddTHH:mm:ss``, with six fraction digits
    only when the fraction is non-zero."""
    base = F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(col, "SSSSSS")
    return F.when(col.isNull(), F.lit(None)).when(
        frac == "000000", base).otherwise(F.concat(base, F.lit("."), frac))


def normalize_column(field: T.StructField) -> Column:
    """One column made JSON-friendly according to its type (see ``normalize_for_json``)."""
    c = F.col(field.name)
    t = field.dataType
    if isinstance(t, (T.DoubleType, T.FloatType)):
        e = F.when(F.isnan(c), F.lit(None)).otherwise(c.cast("double"))
    elif isinstance(t, T.DecimalType):
        e = c.cast("double")
    elif isinstance(t, (T.TimestampType, T.TimestampNTZType)):
        e = iso_timestamp(c)
    elif isinstance(t, T.DateType):
        e = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(t, T.BinaryType):
        e = utf8_text(c)
    elif isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                        T.BooleanType, T.StringType)):
        e = c
    else:
        e = c.cast("string")
    return e.alias(field.name)


def normalize_for_json(df: DataFrame) -> DataFrame:
    """Make every column JSON-friendly, driven by the schema.

    NaN becomes null; dates and timestamps become ISO text; decimals become
    doubles; bytes become UTF-8 text with replacement; other non-JSON types
    become text.  Numbers, booleans and strings pass unchanged.
    """
    return df.select(*[normalize_column(f) for f in df.schema.fields])


def json_value(col: Column, data_type: T.DataType) -> Column:
    """A normalized column as JSON value text; null as ``null``."""
    if isinstance(data_type, T.StringType):
        text = F.to_json(F.array(col))
        text = F.substring(text, 2, F.length(text) - 2)
    elif isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                                T.BooleanType, T.DoubleType, T.FloatType)):
        text = col.cast("string")
    else:
        text = F.to_json(F.array(col))
        text = F.substring(text, 2, F.length(text) - 2)
    return F.coalesce(text, F.lit("null"))


def encode_payload(df: DataFrame) -> Column:
    """One JSON object per row holding every column, null fields written as null.

    Fields are written in column order with ``", "`` and ``": "`` separators,
    the layout most trip producers use, so encoded messages match theirs
    byte for byte.  Apply ``normalize_for_json`` first.
    """
    parts: list[Column] = []
    for i, f in enumerate(df.schema.fields):
        name = f.name.replace("\\", "\\\\").replace('"', '\\"')
        parts.append(F.lit(("{" if i == 0 else ", ") + f'"{name}": '))
        parts.append(json_value(F.col(f.name), f.dataType))
    parts.append(F.lit("}" if parts else "{}"))
    return F.concat(*parts)


def routing_key(df: DataFrame, key_field: str) -> Column:
    """The key field as decimal text, or ``unknown`` when null or absent."""
    if key_field not in df.columns:
        return F.lit("unknown")
    return F.coalesce(F.col(key_field).cast("string"), F.lit("unknown"))


def stamp(df: DataFrame, name: str, at: Column | None = None) -> DataFrame:
    """Adds a processing-time column (``current_timestamp()`` unless ``at`` is given)."""
    return df.withColumn(name, at if at is not None else F.current_timestamp())


def encode_messages(df: DataFrame, key_field: str = "PULocationID",
                    stamp_field: str | None = None) -> DataFrame:
    """Rows to ``(key, value)`` text messages: routing key and normalized JSON.

    ``stamp_field`` (for example ``_ingested_at``) adds the publish time to
    every payload; by default messages carry only the row's own fields.
    """
    norm = normalize_for_json(stamp(df, stamp_field) if stamp_field else df)
    return norm.select(routing_key(norm, key_field).alias("key"),
                       encode_payload(norm).alias("value"))


def fingerprint(col: Column | str) -> Column:
    """Lowercase hex SHA-256 of the payload bytes, for lineage."""
    return F.sha2(F.col(col) if isinstance(col, str) else col, 256)
