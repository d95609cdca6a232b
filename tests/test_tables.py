"""Jobs over the small test tables: an independent parser and the pipeline's laws."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from fleetlake.feeds import FEEDS
from fleetlake.plans.common import messages, raw_rows, validated

SCALES = ["sf0.001", "odd"]


def python_raw(value: bytes | None, feed):
    """The raw schema read with Python's json module: the independent version."""
    nulls = tuple([None] * len(feed.raw.fields))
    if value is None:
        return nulls
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return nulls
    if not isinstance(obj, dict):
        return nulls
    out = []
    for f in feed.raw.fields:
        v = obj.get(f.name)
        t = f.dataType.simpleString()
        if v is None:
            out.append(None)
        elif t == "string":
            out.append(v if isinstance(v, str) else json.dumps(v, separators=(",", ":")))
        elif t == "double":
            out.append(float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None)
        elif t == "int":
            ok = isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31
            out.append(v if ok else None)
        elif t == "timestamp":
            try:
                out.append(dt.datetime.fromisoformat(v) if isinstance(v, str) and "T" in v else None)
            except ValueError:
                out.append(None)
        else:
            raise AssertionError(t)
    return tuple(out)


def normalise(row, feed):
    """Location text compares by its numbers (spelling is free)."""
    out = list(row)
    for i, f in enumerate(feed.raw.fields):
        if f.name == "location" and out[i] is not None:
            try:
                out[i] = json.loads(out[i])
            except ValueError:
                pass
        if f.name == "temperature" and out[i] is not None:
            try:
                out[i] = float(out[i])
            except ValueError:
                pass
    return tuple(json.dumps(x, default=str) for x in out)


@pytest.mark.parametrize("scale", SCALES)
def test_raw_lake_equals_independent_parse(spark, tables_root, scale):
    tables = f"{tables_root}/{scale}"
    msgs = messages(spark, tables).select("topic", "value").collect()
    for feed in FEEDS:
        want = Counter(normalise(python_raw(r["value"], feed), feed) for r in msgs if r["topic"] == feed.topic)
        got = Counter(normalise(tuple(r), feed) for r in raw_rows(spark, tables, feed).collect())
        assert got == want, feed.name


def python_reasons(value, feed):
    """Validation reasons computed with Python's json module from the feed's rules."""
    if value is None:
        return ["unparseable"]
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return ["unparseable"]
    if not isinstance(obj, dict):
        return ["unparseable"]

    def num(v):
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None

    def text(v):
        return None if v is None else (v if isinstance(v, str) else json.dumps(v))

    out = []
    if text(obj.get("id")) is None:
        out.append("missing_id")
    if text(obj.get("deviceId")) is None:
        out.append("missing_device")
    ts = obj.get("timestamp")
    try:
        ok_ts = isinstance(ts, str) and "T" in ts and dt.datetime.fromisoformat(ts) is not None
    except ValueError:
        ok_ts = False
    if not ok_ts:
        out.append("bad_timestamp")
    if feed.has_location:
        loc = obj.get("location")
        if not (isinstance(loc, list) and len(loc) == 2 and all(num(x) is not None for x in loc)):
            out.append("bad_location")
    for r in feed.rules:
        v = obj.get(r.field)
        if r.kind == "present":
            ok = text(v) is not None
        elif r.kind == "range":
            if r.field == "humidity":
                v = v if isinstance(v, int) and not isinstance(v, bool) else None
            x = num(v)
            ok = x is not None and r.low <= x <= r.high
        else:
            t = text(v)
            ok = t is not None and (t.strip(" ") if r.trim else t) in r.values
        if not ok:
            out.append(f"bad_{r.field}")
    return sorted(out)


@pytest.mark.parametrize("scale", SCALES)
def test_reasons_equal_independent_rules(spark, tables_root, scale):
    tables = f"{tables_root}/{scale}"
    msgs = messages(spark, tables).select("topic", "partition", "offset", "value").collect()
    for feed in FEEDS:
        v = {(r["partition"], r["offset"]): list(r["reasons"])
             for r in validated(spark, tables, feed).select("partition", "offset", "reasons").collect()}
        want = {(r["partition"], r["offset"]): python_reasons(r["value"], feed) for r in msgs if r["topic"] == feed.topic}
        diff = {k: (v.get(k), want[k]) for k in want if v.get(k) != want[k]}
        assert not diff, (feed.name, list(diff.items())[:5])
