"""Landed files: CSV, JSON Lines, text lines, access logs and selection, on made-up files."""

from __future__ import annotations

import csv
import datetime as dt
import gzip
import json

import pytest
from fleetlake.sources.files import file_lines, ingest_access_logs, select_files

T = dt.datetime(2025, 11, 19, 12, 0)


def files(spark, items):
    return spark.createDataFrame([(p, T, len(c), bytearray(c)) for p, c in items],
                                 "path string, modification_time timestamp, length bigint, content binary")


def test_text_lines_plain_and_gzip(spark):
    body = b"#Version: 1.0\nline two\n\nlast\n"
    got = file_lines(files(spark, [("/landing/logs/a.log", body), ("/landing/logs/b.log.gz", gzip.compress(body))]))
    rows = sorted((r["file"], r["line"], r["text"]) for r in got.collect())
    want = [(f, i + 1, t) for f in ("/landing/logs/a.log", "/landing/logs/b.log.gz")
            for i, t in enumerate(["#Version: 1.0", "line two", "", "last"])]
    assert rows == want


def test_access_logs_follow_each_fields_directive(spark):
    log = ("#Software: gw\n#Fields: date time c-ip sc-status sc-bytes\n"
           "2025-11-11 18:59:15 10.0.0.1 200 512\n"
           "2025-11-11 18:59:16 10.0.0.2 abc -\n"
           "2025-11-11 18:59:17 10.0.0.3 200\n"
           "#Fields: date time cs-method sc-status cs(User-Agent) time-taken\n"
           "2025-11-11 19:00:00 GET 404 agent/1.0 0.25\n")
    rows = {r["line"]: r for r in ingest_access_logs(files(spark, [("/landing/logs/gw.log", log.encode())])).collect()}
    assert set(rows) == {3, 4, 7}
    assert rows[3]["status"] == 200 and rows[3]["bytes"] == 512 and rows[3]["method"] is None
    assert rows[4]["status"] is None and rows[4]["bytes"] is None and rows[4]["c_ip"] == "10.0.0.2"
    assert rows[7]["method"] == "GET" and rows[7]["user_agent"] == "agent/1.0" and rows[7]["time_taken"] == 0.25
    assert rows[7]["ts"] == dt.datetime(2025, 11, 11, 19, 0)


def test_select_files_by_name_and_age(spark):
    df = spark.createDataFrame(
        [("/l/accounts-20251119-100000-1.csv", T - dt.timedelta(hours=3), 1),
         ("/l/accounts-20251119-100000-2.csv", dt.datetime(2025, 11, 19, 23, 0, 1), 1),
         ("/l/accounts-20251119-100000-3.csv.tmp", T, 1), ("/l/.upload-1.part", T, 1),
         ("/l/accounts-20251119-100000-4.json", dt.datetime(2025, 11, 19, 23, 0), 1)],
        "path string, modification_time timestamp, length bigint")
    got = select_files(df, r"accounts-[0-9]{8}-[0-9]{6}-[0-9]+\.(csv|json)", "1 hour", dt.datetime(2025, 11, 20))
    assert sorted(r["path"][-6:] for r in got.collect()) == ["-1.csv", "4.json"]


def is_object(line):
    def no_number(word):
        raise ValueError(word)
    try:
        return isinstance(json.loads(line, parse_constant=no_number), dict)
    except ValueError:
        return False
