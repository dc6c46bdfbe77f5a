"""Trip time parsing, durations and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ISO date and time separated by T or a space, optional fraction of a second.
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"


def parse_trip_time(text: Column) -> Column:
    """ISO text with ``T`` or a space to a wall-clock ``timestamp_ntz``; else null."""
    return F.when(text.rlike(ISO_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def duration_seconds(start: Column, end: Column) -> Column:
    """Whole wall-clock seconds from ``start`` to ``end``."""
    return F.unix_timestamp(end) - F.unix_timestamp(start)


def trip_duration_minutes(start: Column, end: Column, digits: int | None = 2) -> Column:
    """Duration in minutes; rounded half-up to ``digits`` places unless None."""
    minutes = duration_seconds(start, end) / F.lit(60.0)
    return F.round(minutes, digits) if digits is not None else minutes


def add_calendar(df: DataFrame, ts: str = "pickup_datetime",
                 parts: tuple[str, ...] = ("date", "hour", "day_of_week", "month", "year")
                 ) -> DataFrame:
    """Calendar parts of the pickup time; day of week 1 = Sunday to 7 = Saturday."""
    c = F.col(ts)
    exprs = {
        "date": F.to_date(c),
        "hour": F.hour(c),
        "day_of_week": F.dayofweek(c),
        "month": F.month(c),
        "year": F.year(c),
    }
    return df.withColumns({f"pickup_{p}": exprs[p] for p in parts})


def hour_start(ts: Column) -> Column:
    """The wall-clock time cut to its full hour, without a detour over a time zone."""
    return ts - F.make_dt_interval(mins=F.minute(ts), secs=F.date_part(F.lit("SECOND"), ts))
