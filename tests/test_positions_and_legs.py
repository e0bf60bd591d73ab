"""Feed lines here are made up for the tests."""

import datetime as dt
import json
import os
import random

from pyspark.sql import functions as F

from airlake.plans import landing
from airlake.plans.flights import flight_legs, observation_schema
from airlake.sources.stage import FLAT_LAYOUT, SNAPSHOT_LAYOUT, Stage
from airlake.sources.versions import Versions
from airlake.streaming.positions import read_positions, start_position_table
from tests.helpers import write_file

EPOCH = dt.datetime(2021, 12, 7)


def _observations(spark, rows):
    """``aircraft_hex, record_ts, aircraft_alt_baro, aircraft_flight`` rows as an observation table."""
    df = spark.createDataFrame(rows, "aircraft_hex string, record_ts timestamp_ntz, aircraft_alt_baro long, aircraft_flight string")
    return df.select(*(F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in observation_schema()))


def _legs_by_loop(rows, gap=dt.timedelta(minutes=30)):
    open_legs, out = {}, []
    for code, ts, alt, ident in sorted((r for r in rows if r[0] is not None and r[1]), key=lambda r: r[1]):
        code = code.strip(" ").upper()
        leg = open_legs.get(code)
        if leg is None or ts - leg["ended"] > gap:
            leg = {"hex": code, "no": leg["no"] + 1 if leg else 1, "started": ts, "n": 0, "alts": [], "idents": set()}
            open_legs[code] = leg
            out.append(leg)
        leg["ended"] = ts
        leg["n"] += 1
        leg["alts"] += [alt] if alt is not None else []
        leg["idents"] |= {ident.strip(" ")} - {""} if ident else set()
    return sorted((g["hex"], g["no"], g["started"], g["ended"], g["n"], max(g["alts"], default=None), sorted(g["idents"])) for g in out)


def test_flight_legs_equal_a_loop_over_sorted_rows(spark):
    pick = random.Random(4)
    rows = [(None, EPOCH, 1, "X"), ("c1", None, 1, "X"), ("e", EPOCH, None, None), ("e", EPOCH, None, "  ")]
    # Gaps of exactly half an hour and a microsecond more, across midnight and slot borders.
    at = EPOCH - dt.timedelta(minutes=95)
    for n in range(400):
        at += pick.choice([dt.timedelta(0), dt.timedelta(seconds=40), dt.timedelta(minutes=30), dt.timedelta(minutes=30, microseconds=1), dt.timedelta(hours=3)])
        rows.append((pick.choice(["a1", "A1 ", " a1"]), at, pick.choice([None, -5, 100, 30_000]), pick.choice([None, "", "N1 ", "N2", "é"])))
    for n in range(300):
        rows.append((pick.choice(["b1", "~b1", ""]), EPOCH + dt.timedelta(minutes=pick.randrange(20_000)), n, "K"))
    pick.shuffle(rows)
    got = flight_legs(_observations(spark, rows).repartition(7)).collect()
    assert sorted(tuple(r) for r in got) == _legs_by_loop(rows)
    assert flight_legs(_observations(spark, []), 5).collect() == []


def _flat(code, clock, lat, ident="N1"):
    return json.dumps({"hexid": code, "clock": clock, "lat": lat, "lon": 1.5, "ident": ident, "baro_alt": 100}) + "\n"


def test_latest_positions_survive_stops_and_late_files(spark, workdir):
    stage_root, table, checkpoint = (os.path.join(workdir, n) for n in ("stage", "positions", "checkpoint"))
    raw = {layout.name: os.path.join(workdir, "raw", layout.name) for layout in (FLAT_LAYOUT, SNAPSHOT_LAYOUT)}
    names = [("0000A1", "Beta"), ("0000a1 ", "Alpha"), ("0000A1", "Beta"), ("0000A1", None), (None, "Gamma")]
    master = spark.createDataFrame(names, "mode_s_hex_code string, name string")

    def land():
        for layout in (FLAT_LAYOUT, SNAPSHOT_LAYOUT):
            landing.land_files(spark, Stage(stage_root, layout), raw[layout.name], f"{workdir}/land/{layout.name}")

    def update():
        start_position_table(spark, raw, lambda: master, table, checkpoint, every=None).awaitTermination()
        return {r.hex: (r.record_ts.hour, r.aircraft_lat, r.owners) for r in read_positions(spark, table).collect()}

    def clock(hour):
        return int((EPOCH - dt.datetime(1970, 1, 1)).total_seconds()) + hour * 3600

    assert read_positions(spark, table).count() == 0
    day = "flat-0001/year=2021/month=12/day=07"
    write_file(stage_root, f"{day}/b.json", _flat("0000a1", clock(5), 10.25) + _flat("0000A2", clock(1), 1) + "{broken\n" + _flat("0000A2", clock(9), None))
    land()
    both = ["Alpha", "Beta"]
    assert update() == {"0000A1": (5, 10.25, both), "0000A2": (1, 1.0, [])}

    # A file that arrives late, and a snapshot in which two elements tie on everything but their place.
    write_file(stage_root, f"{day}/a.json", _flat("0000A1", clock(4), 9))
    aircraft = [{"hex": "0000a2", "lat": lat, "lon": 0} for lat in (5, 3)] + [{"hex": "~0000a1", "lat": 7, "lon": 0}]
    write_file(stage_root, "snap-0001/2021/12/07/s.json", json.dumps({"now": clock(6), "aircraft": aircraft}) + "\n")
    land()
    wanted = {"0000A1": (5, 10.25, both), "0000A2": (6, 3.0, []), "~0000A1": (6, 7.0, [])}
    assert update() == wanted
    version = Versions(spark, table).current()
    assert update() == wanted and Versions(spark, table).current() == version

    # A tie in time: the greatest file name wins, whichever arrives first.
    write_file(stage_root, f"{day}/c.json", _flat("0000A1", clock(5), 11))
    write_file(stage_root, f"{day}/0.json", _flat("0000A1", clock(5), 12))
    land()
    assert update()["0000A1"][1] == 11


def test_only_published_versions_are_read(spark, workdir):
    versions = Versions(spark, f"{workdir}/table")
    assert versions.current() is None
    folders = []
    for n in range(3):
        folders.append(versions.new_folder())
        spark.range(n + 1).write.parquet(folders[-1])
        assert versions.current() == (folders[-2] if n else None)
        versions.publish(folders[-1], keep=2)
    assert versions.last_number() == 2 and spark.read.parquet(versions.current()).count() == 3
    assert [os.path.exists(f) for f in folders] == [False, True, True]
    spark.range(9).write.parquet(versions.new_folder())
    assert Versions(spark, f"{workdir}/table").current() == folders[-1]
