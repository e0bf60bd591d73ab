"""Positions here are made up for the tests."""

import datetime as dt
import random
from math import asin, cos, radians, sin, sqrt

import pytest

from airlake.plans.passes import close_passes

START = dt.datetime(2021, 12, 7, 23, 59, 30)
SCHEMA = "aircraft_hex string, record_ts timestamp_ntz, aircraft_lat double, aircraft_lon double, aircraft_alt_baro long, air_ground string"


def _km(a, b):
    h = sin(radians(b[2] - a[2]) / 2) ** 2 + cos(radians(a[2])) * cos(radians(b[2])) * sin(radians(b[3] - a[3]) / 2) ** 2
    return 2 * 6371.0088 * asin(sqrt(min(h, 1.0)))


def _passes_by_loop(rows):
    flying = [
        (r[0].strip(" ").upper(), *r[1:])
        for r in rows
        if r[0] is not None and not r[0].strip(" ").startswith("~") and r[1] and r[5] == "A" and None not in r[2:4] and abs(r[2]) <= 90 and abs(r[3]) <= 180
    ]
    found = {}
    for a in flying:
        for b in flying:
            if a[0] != b[0] and dt.timedelta(0) <= b[1] - a[1] <= dt.timedelta(seconds=10) and _km(a, b) <= 9.26:
                gaps = [abs(a[4] - b[4])] if None not in (a[4], b[4]) else []
                found.setdefault((a[1].date(), min(a[0], b[0]), max(a[0], b[0])), []).append((a[1], _km(a, b), gaps))
    return sorted(
        (*key, min(p[0] for p in passes), min(p[1] for p in passes), min((g for p in passes for g in p[2]), default=None))
        for key, passes in found.items()
    )


@pytest.mark.parametrize("lat, lon", [(0, 0), (51.3, 7.25), (-33.9, 180), (89.95, 10), (-90, 0), (72, -180)])
def test_passes_equal_a_loop_over_all_pairs(spark, lat, lon):
    pick, lat, lon = random.Random(f"{lat} {lon}"), float(lat), float(lon)
    rows = [(None, START, lat, lon, 1, "A"), ("~1", START, lat, lon, 1, "A"), ("G", START, lat, lon, 1, "G"), ("T", None, lat, lon, 1, "A"), ("P", START, None, lon, 1, "A")]
    for n in range(260):
        at = START + dt.timedelta(seconds=pick.choice([0, 10, 20, pick.uniform(0, 60)]))
        north = max(-90.0, min(90.0, lat + pick.uniform(-0.3, 0.3)))
        east = pick.uniform(-180, 180) if abs(lat) > 89 else (lon + pick.uniform(-0.5, 0.5) + 180) % 360 - 180
        rows.append((pick.choice(["a", "A ", "b", "C", "d", "E"]), at, north, east, pick.choice([None, 100, 9000]), "A"))
    rows += rows[-20:]
    got = sorted(map(tuple, close_passes(spark.createDataFrame(rows, SCHEMA)).collect()))
    wanted = _passes_by_loop(rows)
    assert len(wanted) > 3 and [g[:4] + g[5:] for g in got] == [w[:4] + w[5:] for w in wanted]
    assert [g[4] for g in got] == pytest.approx([w[4] for w in wanted], abs=1e-6)


def test_no_observations_no_passes(spark):
    assert close_passes(spark.createDataFrame([], SCHEMA)).collect() == []
