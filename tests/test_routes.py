"""Fastest and common camera routes against plain versions."""

from __future__ import annotations

import datetime as dt
import heapq
import math
import random
from collections import Counter, defaultdict

import pytest

from fleetlake.feeds import TRAFFIC
from fleetlake.plans import curated as jobs
from fleetlake.plans.common import curated


def python_fastest(segments):
    """Dijkstra from every camera of every hour."""
    graph = defaultdict(lambda: defaultdict(list))
    for a, b, hour, seconds in segments:
        if seconds is not None:
            graph[hour][a].append((b, seconds))
    for hour, edges in graph.items():
        for start in list(edges):
            best, heap = {}, [(0.0, start)]
            while heap:
                seconds, camera = heapq.heappop(heap)
                if camera not in best:
                    best[camera] = seconds
                    for to, more in edges.get(camera, ()):
                        heapq.heappush(heap, (seconds + more, to))
            yield from (((start, to, hour), s) for to, s in best.items() if to != start)


def check_fastest(got, segments):
    got, want = {tuple(r)[:3]: r["seconds"] for r in got}, dict(python_fastest(segments))
    assert got.keys() == want.keys() and all(math.isclose(got[k], want[k], abs_tol=1e-9) for k in want)
    return len(want)


def python_common(sequences):
    counts = Counter()
    for s in sequences:
        counts.update({tuple(s[a:b]) for a in range(len(s)) for b in range(a + 3, len(s) + 1)})
    common = {run: n for run, n in counts.items() if n >= max(2, 0.05 * len(sequences))}
    longer = {(part, n) for run, n in common.items() for part in (run[1:], run[:-1])}
    return {run: n for run, n in common.items() if (run, n) not in longer}


def python_sequences(rows):
    trips, last = [], None
    for device, at, _, camera in sorted(rows):
        if last is None or last[0] != device or at - last[1] > dt.timedelta(minutes=10):
            trips.append([])
        if not trips[-1] or trips[-1][-1] != camera:
            trips[-1].append(camera)
        last = device, at
    return trips


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_routes_of_the_fleet(spark, tables_root, scale):
    tables = f"{tables_root}/{scale}"
    segments = [(r["from_camera"], r["to_camera"], r["hour"], r["avg_seconds"]) for r in jobs.road_segment_speeds(spark, tables).collect()]
    check_fastest(jobs.fastest_camera_routes(spark, tables).collect(), segments)
    rows = [(r["deviceId"], r["timestamp"], r["id"], r["cameraId"]) for r in curated(spark, tables, TRAFFIC, unique=True).collect()]
    got = {tuple(r["cameras"]): r["trips"] for r in jobs.common_camera_routes(spark, tables).collect()}
    assert got == python_common(python_sequences(rows))
