"""Jobs without reference SQL, checked on the test tables against plain-Python versions."""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import gzip
import json
import math
import re
from collections import Counter, defaultdict

import pytest

from fleetlake.plans import curated
from fleetlake.plans.common import read_table

SCALES = ["sf0.01", "odd"]
CSV_PATH = re.compile(r".*/landing/accounts/accounts-[^/]*\.csv")
JSON_PATH = re.compile(r".*/landing/accounts/accounts-[^/]*\.json")
LOG_PATH = re.compile(r".*/landing/logs/.*\.log(?:\.gz)?")
FORMATS = ("%Y-%m-%dT%H:%M:%S", "%Y-%m-%d %H:%M:%S")


def login(text):
    if text is None:
        return None
    for f in FORMATS:
        try:
            return dt.datetime.strptime(text, f)
        except ValueError:
            pass
    return None


def balance(v):
    try:
        d = decimal.Decimal(str(v))
    except (decimal.InvalidOperation, ValueError):
        return None
    if not d.is_finite():
        return None
    d = d.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return d if abs(d) < decimal.Decimal(10) ** 16 else None


def spool(spark, tables):
    return [(r["path"], r["modification_time"], bytes(r["content"])) for r in
            read_table(spark, tables, "spool_files").collect()]


def lines_of(path, content):
    data = gzip.decompress(content) if path.endswith(".gz") else content
    text = data.decode("utf-8", "replace")
    if text.endswith("\n"):
        text = text[:-1]
    return text.split("\n")


def python_csv(spool_rows):
    out = {}
    for path, _, content in spool_rows:
        if not CSV_PATH.fullmatch(path):
            continue
        lines = lines_of(path, content)
        header = next(csv.reader([lines[0]]))
        for i, line in enumerate(lines[1:], start=1):
            fields = next(csv.reader([line])) if line else [""]
            if len(fields) != len(header):
                continue
            raw = [m for m in re.findall(r',("(?:[^"]|"")*"|[^,"]*)', "," + line)]
            rec = {}
            for name, f, r in zip(header, fields, raw):
                rec[name] = None if r == "" else f
            try:
                ident = int(rec.get("id")) if rec.get("id") is not None and re.fullmatch(r"[+-]?\d+", rec["id"].strip()) else None
            except ValueError:
                ident = None
            out[(path, i)] = (ident, rec.get("email"), login(rec.get("last_login")), balance(rec.get("account_balance")),
                              rec.get("country"))
    return out


def python_json(spool_rows):
    out = {}
    for path, _, content in spool_rows:
        if not JSON_PATH.fullmatch(path):
            continue
        for i, line in enumerate(lines_of(path, content), start=1):
            try:
                obj = json.loads(line, parse_float=decimal.Decimal)
            except ValueError:
                continue
            if not isinstance(obj, dict):
                continue
            ident = obj.get("id")
            ident = ident if isinstance(ident, int) and not isinstance(ident, bool) else None
            bal = obj.get("account_balance")
            bal = balance(bal) if isinstance(bal, (int, decimal.Decimal, str)) and not isinstance(bal, bool) else None
            email = obj.get("email")
            email = email if isinstance(email, str) or email is None else json.dumps(email)
            ll = obj.get("last_login")
            out[(path, i)] = (ident, email, login(ll) if isinstance(ll, str) else None, bal)
    return out


def rank_ok(values, estimate, fraction):
    values = sorted(values)
    n = len(values)
    target = math.ceil(fraction * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


def test_incident_response_by_area(spark, tables_root):
    tables = f"{tables_root}/sf0.01"
    from fleetlake.plans.common import curated as curated_rows
    from fleetlake.feeds import EMERGENCY
    per = {}
    for r in curated_rows(spark, tables, EMERGENCY, unique=True).collect():
        d = per.setdefault(r["incidentId"], {"first": None, "at": None, "resolved": None})
        if d["first"] is None or (r["timestamp"], r["id"]) < d["first"]:
            d["first"], d["at"] = (r["timestamp"], r["id"]), (r["latitude"], r["longitude"])
        if r["status"] == "Resolved" and (d["resolved"] is None or r["timestamp"] < d["resolved"]):
            d["resolved"] = r["timestamp"]
    cells = defaultdict(list)
    counts = Counter()
    for d in per.values():
        cell = (math.floor(d["at"][0] * 100) / 100, math.floor(d["at"][1] * 100) / 100)
        counts[cell] += 1
        if d["resolved"] is not None:
            cells[cell].append((d["resolved"] - d["first"][0]).total_seconds() / 60)
    got = curated.incident_response_by_area(spark, tables).collect()
    assert {(r["cell_lat"], r["cell_lon"]): r["incidents"] for r in got} == dict(counts)
    for r in got:
        vals = cells[(r["cell_lat"], r["cell_lon"])]
        assert r["resolved"] == len(vals)
        if vals:
            # Minutes come out of Python and Spark with different rounding; match within 1e-9.
            est = r["median_minutes_to_resolve"]
            ordered = sorted(vals)
            target = math.ceil(0.5 * len(ordered))
            ranks = [i + 1 for i, v in enumerate(ordered) if abs(v - est) < 1e-9]
            assert any(abs(k - target) <= 0.01 * len(ordered) + 1 for k in ranks)
        else:
            assert r["median_minutes_to_resolve"] is None
