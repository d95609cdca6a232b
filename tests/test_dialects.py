"""CSV dialects against a reader that goes through the text character by character."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from fleetlake.sources.dialects import Dialect, dialect_records, dialect_rejects

WORKSHOP = Dialect("ISO-8859-1", ";", '"', "\\", skip_lines=1)
FILES = "path string, modification_time timestamp, length bigint, content binary"


def landed(spark, *texts, charset="latin-1"):
    return spark.createDataFrame([(f"/f{i}", dt.datetime(2025, 11, 10), len(t), t.encode(charset))
                                  for i, t in enumerate(texts)], FILES)


def written(value, rnd):
    """A value as a workshop would write it."""
    if value is None:
        return ""
    if value == "" or any(c in value for c in ';"\n') or rnd.random() < 0.3:
        return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'
    return value


def test_records_come_back_as_written(spark):
    rnd = random.Random(8)
    rows = [[rnd.choice([None, "", "".join(rnd.choice('ab;"\\\n \xe9') for _ in range(rnd.randrange(1, 9)))])
             for _ in range(3)] for _ in range(300)]
    text = 'title; "here\nx;y;z\n' + "\n".join(";".join(written(v, rnd) for v in row) for row in rows) + "\n"
    got = dialect_records(landed(spark, text), ["z", "x", "y", "missing"], WORKSHOP).orderBy("record").collect()
    assert [[r.x, r.y, r.z] for r in got] == rows
    assert {r.missing for r in got} == {None}


@pytest.mark.parametrize("text, kept, rejected", [
    ("", [], []), ("title", [], []), ("title\n", [], []), ("title\na;b", [], []),
    ("title\na;b\n1;2\n3\n\n4;5;6\n7;8", [("1", "2"), ("7", "8")], [(2, "3"), (3, ""), (4, "4;5;6")]),
    ('title\na;b\n"c:\\new";"x"y\n"cut;1\n', [('c:\\new', '"x"y'), ('"cut', "1")], []),
])
def test_odd_files(spark, text, kept, rejected):
    files = landed(spark, text)
    assert [tuple(r) for r in dialect_records(files, ["a", "b"], WORKSHOP).orderBy("record").select("a", "b").collect()] == kept
    assert [tuple(r)[1:] for r in dialect_rejects(files, WORKSHOP).orderBy("record").collect()] == rejected


def test_long_quoted_fields_and_doubled_quotes(spark):
    value = 'say "no", please\n' * 20_000
    text = 'a,b\n1,"' + value.replace('"', '""') + '"\n'
    got = dialect_records(landed(spark, text), ["a", "b"], Dialect()).collect()
    assert [(r.a, r.b) for r in got] == [("1", value)]
