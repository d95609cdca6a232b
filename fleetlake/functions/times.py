"""Time functions: event time from message values, multi-format parsing, record time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.json_codec import parse_object

_EVENT_TIME = T.StructType([T.StructField("timestamp", T.TimestampType())])

# Accepted text layouts for login times, tried in order.
LOGIN_FORMATS = ("yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm:ss")


def event_time(value: Column, zone: str = "UTC") -> Column:
    """The ``timestamp`` field of a JSON message value, read as in the raw ingest (UTC wall time)."""
    return parse_object(value.cast("string"), _EVENT_TIME, zone).getField("timestamp")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, microseconds kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def parse_first_format(text: Column, formats=LOGIN_FORMATS) -> Column:
    """The first format (tried in order) that reads the whole text; NULL when none does.

    Formats are Spark datetime patterns read in the session zone (UTC in the jobs).
    """
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in formats])


def parse_timestamps(df: DataFrame, fields: list[str], formats=LOGIN_FORMATS, zone: str = "UTC") -> DataFrame:
    """Replace each text field by a timestamp using ``formats``; times are local to ``zone``."""
    out = {}
    for f in fields:
        ts = parse_first_format(F.col(f), formats)
        out[f] = ts if zone == "UTC" else F.to_utc_timestamp(ts, zone)
    return df.withColumns(out)


RECORD_TIME_MODES = ("field", "broker", "processing", "file")


def assign_record_time(df: DataFrame, value: str = "value", broker_time: str = "timestamp",
                       into: str = "record_time", mode: str = "field", now: Column | None = None) -> DataFrame:
    """Set the record time and say where it came from (``time_source``).

    Modes: ``field`` takes the value's event-time field and falls back to the broker
    time when it is unusable; ``broker`` takes the broker time; ``processing`` the time
    of processing (``now`` replaces the clock, e.g. in tests); ``file`` the modification
    time of the file a row was read from (file sources only).
    """
    if mode not in RECORD_TIME_MODES:
        raise ValueError(f"unknown record-time mode {mode!r}")
    if mode == "broker":
        return df.withColumns({into: F.col(broker_time), "time_source": F.lit("broker")})
    if mode == "processing":
        return df.withColumns({into: now if now is not None else F.current_timestamp(),
                               "time_source": F.lit("processing")})
    if mode == "file":
        return df.withColumns({into: F.col("_metadata.file_modification_time"), "time_source": F.lit("file")})
    ev = event_time(F.col(value))
    return (df.withColumn("_event", ev)
            .withColumn(into, F.coalesce(F.col("_event"), F.col(broker_time)))
            .withColumn("time_source", F.when(F.col("_event").isNotNull(), F.lit("field"))
                        .otherwise(F.lit("broker")))
            .drop("_event"))
