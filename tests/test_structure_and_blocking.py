"""Feed and registry lines here are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from airlake.plans.blocking import WHITE_SPACE, bare_code, code_lists, is_blocked, rows_after_blocking
from airlake.plans.lake import block_owner, current_lake, rebuild_lake
from airlake.plans.structure import document_structure
from tests.helpers import write_file

DAY, LATER = "flat-0001/year=2021/month=12/day=07", "flat-0001/year=2021/month=12/day=08"


def test_structure_lists_every_path_and_type(spark):
    deep = "[" * 400 + "7" + "]" * 400
    texts = [
        ('{"a":[{"b":"0420"},{"b":-1.5},{"b":"1.2.3"}],"A":null,"a.b":true}', dt.date(2021, 1, 2)),
        ('{"a":{"b":"-3.5"}, "":""}', dt.date(2021, 1, 1)),
        ('{"a":{"b":"٣"}}', None),
        ("null", None),
        (deep, dt.date(2021, 1, 1)),
    ]
    raw = spark.createDataFrame(texts, "t string, record_dt date").select(F.parse_json("t").alias("v"), "record_dt")
    rows = {(r.path, r.type): tuple(r)[3:] for r in document_structure(raw, "flat").collect()}
    one, two = dt.date(2021, 1, 1), dt.date(2021, 1, 2)
    assert rows.pop(("$" + "[]" * 400, "number")) == (1, 0, 1, one, one)
    for depth in range(400):
        assert rows.pop(("$" + "[]" * depth, "array")) == (1, 0, 1, one, one)
    assert rows == {
        ("$", "object"): (3, 0, 3, one, two),
        ("$", "null"): (1, 0, 1, None, None),
        ("$.a", "array"): (1, 0, 1, two, two),
        ("$.a", "object"): (2, 0, 2, one, one),
        ("$.a[]", "object"): (3, 0, 1, two, two),
        ("$.a[].b", "string"): (2, 1, 1, two, two),
        ("$.a[].b", "number"): (1, 0, 1, two, two),
        ("$.A", "null"): (1, 0, 1, two, two),
        ("$.a.b", "boolean"): (1, 0, 1, two, two),
        ("$.a.b", "string"): (2, 1, 2, one, one),
        ("$.", "string"): (1, 0, 1, one, one),
    }
    assert document_structure(raw.limit(0), "flat").collect() == []


def test_bare_codes_lose_all_white_space(spark):
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace() and not 0x1C <= c <= 0x1F]
    assert sorted(WHITE_SPACE) == spaces
    row = spark.range(1).select(bare_code(F.lit(WHITE_SPACE + "~a b1é" + WHITE_SPACE)).alias("c")).first()
    assert row.c == "~A B1é"


def test_a_code_is_looked_for_in_a_short_list_however_many_are_blocked(spark):
    codes = spark.range(0, 60_000, 2).select(F.hex("id").alias("code"))
    lists = code_lists(codes)
    longest = spark.range(1).select(lists.alias("l")).select(F.array_max(F.transform("l", F.size)).alias("n")).first().n
    assert longest < 12
    tried = spark.range(60_000).select("id", is_blocked(F.hex("id"), lists).alias("blocked"))
    assert tried.where(F.col("blocked") != (F.col("id") % 2 == 0)).count() == 0
    assert spark.range(1).select(is_blocked(F.lit(None).cast("string"), lists).alias("b")).first().b is False
    assert spark.range(1).select(is_blocked(F.lit("A"), code_lists(codes.limit(0))).alias("b")).first().b is False


def _registry(spark, owned):
    master = [(1, "header")] + [(n + 2, f"{n},,,,,,{owner}," + "," * 26 + code) for n, (owner, code) in enumerate(owned)]
    return {k: spark.createDataFrame(rows, "line_no long, line string") for k, rows in (("master", master), ("models", master[:1]), ("engines", master[:1]))}


def test_a_blocked_owner_stays_out_of_the_lake(spark, workdir):
    stage_root, root = f"{workdir}/stage", f"{workdir}/lake"
    flat = ['{"hexid":" a1\\u00a0","clock":1}', '{"hexid":"~A1","clock":1}', '{"hexid":"B2","clock":1.50}', '{"clock":1}', "[1]"]
    write_file(stage_root, f"{DAY}/a.json", "\n".join([*flat, "{broken A1"]) + "\n")
    snapshots = [
        {"now": 1, "aircraft": [{"hex": "B2", "x": None}, {"hex": "a1"}, None, 3, {"hex": "A1 "}, {}], "z": None, "n": {"aircraft": [{"hex": "A1"}]}},
        {"now": 2, "aircraft": [{"hex": "A1"}]},
        {"now": 3, "aircraft": "A1"},
    ]
    write_file(stage_root, "snap-0001/2021/03/17/s.json", "".join(json.dumps(s) + "\n" for s in snapshots))
    lines = _registry(spark, [("LEAVE ME OUT", "A1"), ("Other", "A1"), ("LEAVE ME OUT", ""), ("leave me out", "B2")])
    before = rebuild_lake(spark, stage_root, lines, root)
    assert before.observations().count() == 12
    lake = block_owner(spark, stage_root, lines, root, "LEAVE ME OUT")

    def documents(feed):
        rows = rows_after_blocking(spark, lake.raw_path(feed), feed).orderBy("filename", "file_row_number").collect()
        return [(r.file_row_number, json.loads(r.v.toJson()), r.removed) for r in rows]

    assert documents("flat") == [(n + 1, json.loads(flat[n]), 0) for n in (1, 2, 3, 4)]
    first = {**snapshots[0], "aircraft": [{"hex": "B2", "x": None}, None, 3, {}]}
    assert documents("snapshot") == [(1, first, 2), (2, {"now": 2, "aircraft": []}, 1), (3, snapshots[2], 0)]
    assert lake.quarantine().count() == 1
    codes = {r.aircraft_hex for r in lake.observations().collect()}
    assert codes == {"~A1", "B2", None}

    # Files landed later lose their blocked records too, and so does the next rebuild.
    write_file(stage_root, f"{LATER}/b.json", '{"hexid":"A1","clock":5}\n{"hexid":"C3","clock":5}\n')
    opened = current_lake(spark, stage_root, root)
    opened.land("flat", again=True)
    assert [d[1].get("hexid") for d in documents("flat") if isinstance(d[1], dict)] == ["~A1", "B2", None, "C3"]
    rebuilt = rebuild_lake(spark, stage_root, lines, root)
    assert {r.aircraft_hex for r in rebuilt.observations().collect()} == codes | {"C3"}
