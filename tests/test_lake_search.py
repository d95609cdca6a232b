"""Payloads kept whole, the area index, traced messages and registry differences against plain versions."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F
from fleetlake.functions.json_codec import variant_fields, variant_object
from fleetlake.operators import reconcile
from fleetlake.plans import  registry
from fleetlake.plans.common import curated, messages
from fleetlake.sinks.history import trace_keys, write_history

KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}


def number(text):
    return float(text) + 0.0  # minus zero equals zero


def sent(value):
    """The object that a message holds, or None."""
    try:
        found = json.loads(bytes(value).decode("utf-8"), parse_constant=lambda _: 1 / 0, parse_int=float, parse_float=number)
    except (TypeError, ValueError, ZeroDivisionError):
        return None
    return found if isinstance(found, dict) else None


def test_only_one_whole_object_is_a_payload(spark):
    texts = {'{"a":1,"a":"x"}': {"a": "x"}, ' {"b":null} \n': {"b": None}, "{}": {}, '{"é":{"c":[1.5]}}': {"é": {"c": [1.5]}}}
    bad = ["{} x", "{}{}", "{},{}", "{}],[{}", "{}],1] {}", "[1]", "null", "", None, "{'a':1}", '{"a":1', '{"a":NaN}']
    df = spark.createDataFrame([(t,) for t in [*texts, *bad]], "t string").select("t", variant_object(F.col("t")).alias("v"))
    got = {r["t"]: r["j"] for r in df.select("t", F.to_json("v").alias("j"), variant_fields(F.col("v"))).collect()}
    assert {t: json.loads(got[t]) for t in texts} == texts and not any(got[t] for t in bad)


def test_traced_keys_skip_row_groups(spark, tables_root, scratch):
    rows = messages(spark, f"{tables_root}/sf0.1").select("topic", "partition", "offset", "key", "value")
    write_history(rows, f"{scratch}/history", row_group_bytes=512 * 1024)
    keys = [bytes(r["key"]) for r in rows.where("key is not null and offset % 997 = 3").select("key").limit(3).collect()]
    found = trace_keys(spark, f"{scratch}/history", rows.schema, [*keys, keys[0], b"unknown", None])
    want = rows.where(F.col("key").isin(keys))
    assert sorted(found.select("topic", "partition", "offset").collect()) == sorted(want.select("topic", "partition", "offset").collect())
    leaves = found._jdf.queryExecution().executedPlan().collectLeaves()
    found._jdf.queryExecution().executedPlan().executeCollect()
    read = leaves.head().metrics().apply("numOutputRows").value()
    assert 0 < read < rows.count() / 2
    assert trace_keys(spark, f"{scratch}/history", rows.schema, []).count() == 0


def python_differences(now, then, columns):
    now, then = ({r["device_key"]: r for r in rows} for rows in (now, then))
    for key in now.keys() | then.keys():
        if key not in then or key not in now:
            yield key, "extra" if key in then else "missing", None
        else:
            changed = [c for c in columns if now[key][c] != then[key][c]]
            if changed:
                yield key, "changed", changed


def test_only_differing_ranges_are_compared(spark):
    one = spark.range(-3000, 200_000).selectExpr("id as k", "string(id % 7) as v", "cast(null as string) as w")
    other = one.where("k != 70000").selectExpr("k", "if(k = 5, 'x', v) as v", "if(k = -2999, '', w) as w")
    sides = [reconcile.range_digests(side, "k", ["v", "w"], reconcile.WIDTHS[-1]) for side in (one, other)]
    ranges = reconcile.differing_ranges(*sides)
    assert sorted(r[0] for r in ranges.collect()) == [-3072, 0, 69888]
    got = sorted(tuple(r) for r in reconcile.differences(one, other, ranges, "k", ["v", "w"]).collect())
    assert got == [(-2999, "changed", ["w"]), (5, "changed", ["v"]), (70000, "missing", None)]
    assert reconcile.differing_ranges(sides[0], sides[0]).count() == 0
