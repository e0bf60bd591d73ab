"""Conform and registry joins on the worked examples (made-up feed and registry rows)."""

import datetime as dt
import os

from pyspark.sql import functions as F

from airlake.operators.joins import normalized_code
from airlake.plans import flights
from airlake.plans.lake import FlightLake
from airlake.plans.registry import load_registry_file
from tests.helpers import write_file

FLAT = (
    '{"hexid":"A00001","ident":"N1TEST","clock":"1638835200","gs":"120","heading":"90","baro_alt":"6500",'
    '"gps_alt":"6600","squawk":"0420","lat":"39.6","lon":"-104.5","air_ground":"A"}\n'
    '{"hexid":"FFFFFF","clock":1638921599,"gs":null}\n'
)
SNAPSHOT = (
    '{"now":1615939200.5,"aircraft":[{"hex":"A00001","alt_baro":"ground","gs":2.5},'
    '{"hex":"a00002","flight":"N2TEST  ","alt_baro":1200,"lon":-122.7},{"hex":"A00003","alt_baro":0},{"hex":"A00004"}]}\n'
    '{"now":1615939201,"aircraft":[]}\n'
    '{"now":1615939202}\n'
)


def _lake(spark, workdir):
    stage_root = os.path.join(workdir, "stage")
    write_file(stage_root, "flat-0001/year=2021/month=12/day=07/f.json", FLAT)
    write_file(stage_root, "snap-0001/2021/03/17/s.json", SNAPSHOT)
    return FlightLake(spark, stage_root, os.path.join(workdir, "lake"))


def test_conformed_rows_match_the_worked_example(spark, workdir):
    obs = _lake(spark, workdir).observations()
    got = sorted(
        (
            r.filename[:4], r.file_row_number, r.aircraft_hex, str(r.record_ts), r.aircraft_gs, r.aircraft_alt_baro,
            r.aircraft_squawk, r.aircraft_lat, r.aircraft_lon, r.air_ground,
        )
        for r in obs.collect()
    )
    assert got == sorted(
        [
            ("flat", 1, "A00001", "2021-12-07 00:00:00", 120, 6500, 420, 40, -105, "A"),
            ("flat", 2, "FFFFFF", "2021-12-07 23:59:59", None, None, None, None, None, None),
            ("snap", 1, "A00001", "2021-03-17 00:00:00.500000", 3, 0, None, None, None, "G"),
            ("snap", 1, "a00002", "2021-03-17 00:00:00.500000", None, 1200, None, None, -123, "A"),
            ("snap", 1, "A00003", "2021-03-17 00:00:00.500000", None, 0, None, None, None, None),
            ("snap", 1, "A00004", "2021-03-17 00:00:00.500000", None, None, None, None, None, None),
        ]
    )
    flight = obs.where(F.col("aircraft_hex") == "a00002").first().aircraft_flight
    assert flight == "N2TEST  "


def test_precise_positions_keep_fractions(spark, workdir):
    obs = _lake(spark, workdir).observations(precise_position=True)
    row = obs.where(F.col("aircraft_hex") == "A00001").where(F.col("filename").startswith("flat")).first()
    assert (row.aircraft_lat, row.aircraft_lon) == (39.6, -104.5)


def test_observation_table_is_clustered_by_time(spark, workdir):
    fl = _lake(spark, workdir)
    fl.build_observations()
    files = spark.read.parquet(fl.observations_path()).select(F.input_file_name().alias("f"), "record_ts")
    ranges = files.groupBy("f").agg(F.min("record_ts").alias("lo"), F.max("record_ts").alias("hi")).orderBy("lo").collect()
    for before, after in zip(ranges, ranges[1:]):
        assert before.hi <= after.lo


# Made-up registry files: a BOM header, padded fields, a trailing comma, a
# short row, an all-space field, both date forms and an engine code read as a number.
MASTER_HEADER = "﻿N-NUMBER,SERIAL NUMBER,MFR MDL CODE,ENG MFR MDL,YEAR MFR,TYPE REGISTRANT,NAME," + ",".join(f"C{i}" for i in range(8, 35)) + ","


def _master_line(n_number, code, engine, name, hex_code, date="20210317"):
    fields = [n_number, "SN1  ", code, engine, "1990", "1", name] + ["  "] * 8 + [date, "2021-03-17"] + ["  "] * 16 + [hex_code]
    return ",".join(f"{f:<8}" for f in fields) + ","


def _registry(spark):
    master = [
        (1, MASTER_HEADER),
        (2, _master_line("1", "0000001", "00401", "ALPHA AIR", "A00001")),
        (3, _master_line("2", "0000001", "00401", "ALPHA AIR", "A00002")),
        (5, _master_line("3", "0000002", "N/A", "BETA AIR", "B00001")),
        (6, "4,SN2,0000009,11"),
    ]
    models = [(1, "﻿CODE,MFR,MODEL,"), (2, "0000001,MAKER   ,M1  ,4,4 ,2,2,2 ,284,CLASS 4,131 ,A52C ,  ,")]
    engines = [(1, "﻿CODE,MFR,MODEL,TYPE,HORSEPOWER,THRUST,"), (2, "00401,EMK ,E1 ,1 ,80 ,0 ,"), (3, "0A401,EMK ,E2 ,1 ,80 ,0 ,")]
    frames = {k: spark.createDataFrame(v, "line_no bigint, line string") for k, v in (("master", master), ("models", models), ("engines", engines))}
    return frames


def test_registry_load_by_position(spark):
    lines = _registry(spark)
    loaded, rejected = load_registry_file(lines["master"], "master")
    rows = {r.n_number: r for r in loaded.collect()}
    assert set(rows) == {"1", "2", "4"}
    assert rows["1"].serial_number == "SN1" and rows["1"].street is None
    assert rows["1"].eng_mfr_mdl == 401 and rows["1"].last_action_date == dt.date(2021, 3, 17)
    assert rows["1"].cert_issue_date == dt.date(2021, 3, 17)
    assert rows["4"].eng_mfr_mdl == 11 and rows["4"].name is None
    assert [(r.line_no) for r in rejected.collect()] == [5]


def test_enrichment_and_fleet_sizes(spark, workdir):
    fl = _lake(spark, workdir)
    fl.load_registry(_registry(spark))
    joined = fl.flights()
    assert joined.count() == 6
    owned = joined.where(F.col("name").isNotNull()).collect()
    assert [(r.aircraft_hex, r.name, r.model, r.horsepower) for r in owned] == [("A00001", "ALPHA AIR", "M1", 80)] * 2
    plain = flights.fleet_size(fl.flights(with_reference=False), "ALPHA AIR", 2021).first().aircraft
    normalized = flights.fleet_by_year(
        fl.flights(normalize_keys=True, with_reference=False), normalized_code(F.col("aircraft_hex"))
    ).collect()
    assert plain == 1
    assert [(r.owner, r.year, r.aircraft) for r in normalized] == [("ALPHA AIR", 2021, 2)]
    assert flights.owners_on(fl.flights(with_reference=False), "2021-12-07").first().owners == 1


def test_dedup_keeps_least_lineage_and_duplicates_count_files(spark):
    cols = ", ".join(f"{c} {'string' if c in ('aircraft_flight', 'aircraft_hex', 'air_ground', 'filename') else 'timestamp_ntz' if c == 'record_ts' else 'bigint'}" for c in flights.OBSERVATION_COLUMNS)
    base = [1, 2, None, 4, 5, 6, "N1", "A1", dt.datetime(2021, 1, 1), 7, "A"]
    rows = [tuple(base + ["b.json", 3]), tuple(base + ["a.json", 9]), tuple(base + ["a.json", 2]), tuple([9] + base[1:] + ["c.json", 1])]
    obs = spark.createDataFrame(rows, cols)
    dup = flights.duplicate_observations(obs).collect()
    assert [(r.copies, r.files) for r in dup] == [(3, 2)]
    first = {(r.aircraft_gs, r.filename, r.file_row_number) for r in flights.dedup_observations(obs).collect()}
    assert first == {(1, "a.json", 2), (9, "c.json", 1)}


def test_shuffle_join_fallback_gives_the_same_rows(spark, workdir):
    fl = _lake(spark, workdir)
    fl.load_registry(_registry(spark))
    obs, master = fl.observations(), fl.registry_table("master")
    models, engines = fl.registry_table("models"), fl.registry_table("engines")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = flights.enrich(obs, master, models, engines, broadcast_rows=0)
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        rows = sorted(map(str, shuffled.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert rows == sorted(map(str, flights.enrich(obs, master, models, engines).collect()))


def test_null_times_spread_over_partitions(spark, workdir):
    cols = ", ".join(f"{c} {'string' if c in ('aircraft_flight', 'aircraft_hex', 'air_ground', 'filename') else 'timestamp_ntz' if c == 'record_ts' else 'bigint'}" for c in flights.OBSERVATION_COLUMNS)
    rows = [(None,) * 8 + (None, None, None, f"f{i % 7}.json", i) for i in range(4000)]
    path = os.path.join(workdir, "obs")
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        flights.write_clustered(spark.createDataFrame(rows, cols).repartition(8), path)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    sizes = spark.read.parquet(path).groupBy(F.input_file_name()).count().collect()
    assert len(sizes) > 4 and max(r["count"] for r in sizes) < 2000
    assert sum(r["count"] for r in sizes) == 4000


def test_track_gaps_stitch_a_hot_day_split_over_partitions(spark):
    # Made-up observations: one hot aircraft-day of 3,000 times, a few other aircraft, repeats.
    import random

    rng = random.Random(7)
    start = dt.datetime(2021, 3, 17)
    rows = [("HOT", start + dt.timedelta(seconds=rng.randrange(86_400))) for _ in range(3000)]
    rows += [("HOT", rows[0][1]), ("ONE", start), ("TWO", start), ("TWO", start + dt.timedelta(seconds=90))]
    rows += [("HOT", start + dt.timedelta(days=1, seconds=5)), (None, start)]
    obs = spark.createDataFrame(rows, "aircraft_hex string, record_ts timestamp_ntz")
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r.aircraft_hex, r.day): (r.observations, r.max_gap_seconds) for r in flights.track_gaps(obs, partitions=16).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    want = {}
    for hex_code in {h for h, _ in rows if h}:
        times = sorted(t for h, t in rows if h == hex_code)
        for day in {t.date() for t in times}:
            day_times = [t for t in times if t.date() == day]
            gaps = [(b - a).total_seconds() for a, b in zip(day_times, day_times[1:])]
            want[(hex_code, day)] = (len(day_times), max(gaps) if gaps else None)
    assert got == want


def test_rebuild_replaces_the_observation_table(spark, workdir):
    fl = _lake(spark, workdir)
    first = fl.observations().count()
    fl.build_observations(again=True)
    assert fl.observations().count() == first == 6


def test_daily_counts_keep_case_variants_apart_and_skip_null_times(spark):
    # Made-up observations: the same aircraft in two cases, a NULL time, one snapshot row.
    rows = [
        ("A00001", dt.datetime(2021, 3, 17, 1), "flat-0001/x.json"),
        ("a00001", dt.datetime(2021, 3, 17, 2), "flat-0001/x.json"),
        ("A00001", dt.datetime(2021, 3, 17, 3), "flat-0001/y.json"),
        ("A00001", None, "flat-0001/y.json"),
        (None, dt.datetime(2021, 3, 17, 4), "snap-0001/z.json"),
    ]
    obs = spark.createDataFrame(rows, "aircraft_hex string, record_ts timestamp_ntz, filename string")
    got = {(r.feed, str(r.day)): (r.observations, r.aircraft) for r in flights.daily_counts(obs, {"flat": "flat-0001/", "snapshot": "snap-0001/"}).collect()}
    assert got == {("flat", "2021-03-17"): (3, 2), ("snapshot", "2021-03-17"): (1, 0)}


def test_monthly_activity_counts_an_observation_once_per_owner(spark):
    # Made-up observations of two aircraft and an unregistered one; one registry record is written twice.
    rows = [("H1", dt.datetime(2021, 3, 1)), ("H1", dt.datetime(2021, 3, 31, 23, 59)), ("H2", dt.datetime(2021, 4, 1)), ("H9", dt.datetime(2021, 3, 2))]
    observations = spark.createDataFrame(rows, "aircraft_hex string, record_ts timestamp_ntz")
    master = spark.createDataFrame([("H1", "OWNER A"), ("H1", "OWNER A"), ("H2", "OWNER A")], "mode_s_hex_code string, name string")
    got = sorted((r.owner, str(r.month), r.observations, r.aircraft) for r in flights.monthly_activity(observations, master).collect())
    assert got == [("OWNER A", "2021-03-01", 2, 1), ("OWNER A", "2021-04-01", 1, 1)]


def test_doubtful_ownership(spark):
    # Made-up records: one repeated, one issued on the day of an observation, one without a date.
    seen = [("a1 ", dt.datetime(2021, 3, 1, 5)), ("A1", dt.datetime(2021, 3, 2, 5)), ("A1", None), ("B2", dt.datetime(2021, 3, 2))]
    observations = spark.createDataFrame(seen, "aircraft_hex string, record_ts timestamp_ntz")
    day = dt.date(2021, 3, 2)
    records = [("1", "A1", "X", day), ("1", "A1", "X", day), ("2", "B2", "Y", day), ("3", "A1", "Z", None)]
    master = spark.createDataFrame(records, "n_number string, mode_s_hex_code string, name string, cert_issue_date date")
    got = [tuple(r) for r in flights.doubtful_ownership(observations, master).collect()]
    assert got == [("1", "A1", "X", day, 3, 1, seen[0][1])]
