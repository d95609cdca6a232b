"""Helpers for building envelope rows in tests."""

from __future__ import annotations

import datetime as dt

from fleetlake.sources.messages import ENVELOPE

BASE_TIME = dt.datetime(2025, 11, 18, 12, 0, 0)


def envelope(spark, topic_values, start_offset=0):
    """Envelope rows from ``[(topic, value_text_or_bytes_or_None), ...]``."""
    rows = []
    for i, (topic, value) in enumerate(topic_values):
        if isinstance(value, str):
            value = value.encode("utf-8")
        rows.append((None if value is None else bytearray(f"k{i}".encode()),
                     None if value is None else bytearray(value), topic, 0, start_offset + i,
                     BASE_TIME + dt.timedelta(seconds=i), 0, []))
    return spark.createDataFrame(rows, ENVELOPE)
