"""The star schema for dashboards and the erasure of vehicles, against plain versions."""

from __future__ import annotations

import os

import pytest
from fleetlake.operators.mentions import quoted_ids
from fleetlake.plans.common import curated, read_table


def deregistered(spark, tables):
    """Device ids that rows once had and none has now."""
    rows = {r["device_key"]: r["device_id"] for r in read_table(spark, tables, "devices").collect()}
    ever = set(rows.values())
    for r in sorted(read_table(spark, tables, "device_changes").collect(), key=lambda r: r["lsn"]):
        ever |= {image["device_id"] for image in (r["before"], r["after"]) if image is not None}
        rows[r["device_key"]] = None if r["op"] == "d" or r["after"] is None else r["after"]["device_id"]
    return {x for x in ever - set(rows.values()) if x}


def test_ids_with_quotes_are_found_whole(spark):
    rows = spark.createDataFrame([(1, '"a"b"'), (2, '"a"'), (3, 'a"b'), (4, '"x""')], "k int, t string")
    ids = spark.createDataFrame([('a"b',), ("a",), ("b",)], "i string")
    assert sorted(tuple(r) for r in quoted_ids(rows, ids, "i", "t", ["k"]).collect()) == [(1, "a"), (1, 'a"b'), (1, "b"), (2, "a")]


def test_plain_ids_are_taken_from_the_pieces_as_they_are(spark, capsys):
    # Made-up texts: none, without or with one quote, empty between quotes, repeated, and the id outside quotes.
    texts = [None, "", "a", '"a', 'a"', '""', '"a"', '"a"a"', '"a" "b" "a"', '"b"a"b"', 'a"b"a']
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, t string")
    ids = spark.createDataFrame([("a",), ("b",)], "i string")
    found = quoted_ids(rows, ids, "i", "t", ["k"])
    assert sorted(tuple(r) for r in found.collect()) == [(6, "a"), (7, "a"), (8, "a"), (8, "b"), (9, "a"), (9, "b"), (10, "b")]
    found.explain()
    assert "array_join" not in capsys.readouterr().out
