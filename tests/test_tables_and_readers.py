import gzip
import os

import pytest
from pyspark.sql import types as T

from airlake.plans.lake import FlightLake
from airlake.sources import tables
from airlake.sources.csv_lines import Field, load_positional, profile_positional
from airlake.sources.stage import SNAPSHOT_LAYOUT, Stage, read_json_documents, read_text_lines
from tests.helpers import write_file

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("value", T.LongType()), T.StructField("ts", T.TimestampNTZType())])


def test_create_insert_and_replace(spark, workdir):
    path = os.path.join(workdir, "t")
    tables.create_or_replace(spark, path, SCHEMA)
    assert spark.read.parquet(path).count() == 0
    tables.insert_values(spark, path, [(1, 5, None), (1, 5, None)])
    tables.insert_into(spark, path, spark.createDataFrame([("2", "7", None)], "a string, b string, c timestamp_ntz"))
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, 5, None), (1, 5, None), (2, 7, None)]
    with pytest.raises(ValueError):
        tables.insert_values(spark, path, [(1, 2)])
    tables.create_or_replace(spark, path, SCHEMA)
    assert spark.read.parquet(path).count() == 0


def test_documents_per_line_or_per_file(spark, workdir):
    write_file(workdir, "snap-0001/2021/03/17/a.json", '{\n  "now": 1,\n  "aircraft": []\n}\n')
    stage = Stage(workdir, SNAPSHOT_LAYOUT)
    whole = read_json_documents(spark, stage, per_file=True).collect()
    assert len(whole) == 1 and whole[0].v is not None
    per_line = read_json_documents(spark, stage).collect()
    assert len(per_line) == 4 and sum(r.v is not None for r in per_line) == 0


def test_gzipped_csv_lines_keep_their_numbers(spark, workdir):
    # Made-up registry rows: header with a byte-order mark, a blank line, a padded row.
    text = "﻿CODE,MFR,\n\n00401,EMK  ,\n0A401,X,\n"
    path = os.path.join(workdir, "ENGINE.txt.gz")
    with gzip.open(path, "wt", encoding="utf-8") as handle:
        handle.write(text)
    lines = read_text_lines(spark, path)
    # The line reader drops the byte-order mark at the start of the file.
    assert [(r.line_no, r.line) for r in lines.orderBy("line_no").collect()] == [
        (1, "CODE,MFR,"), (2, ""), (3, "00401,EMK  ,"), (4, "0A401,X,"),
    ]
    loaded, rejected = load_positional(lines, [Field("code"), Field("mfr")])
    assert sorted(tuple(r) for r in loaded.where("code is not null").collect()) == [("00401", "EMK"), ("0A401", "X")]
    # The blank line is a record without values.
    assert loaded.count() == 3 and rejected.count() == 0


def test_only_newlines_end_csv_lines(spark, workdir):
    # Made-up lines with carriage returns inside a field and before newlines.
    path = os.path.join(workdir, "MODELS.txt")
    with open(path, "wb") as handle:
        handle.write(b"CODE,MFR,\r\n1,A\rB,\r\n\r\n2,C,\n")
    lines = read_text_lines(spark, path).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in lines] == [(1, "CODE,MFR,"), (2, "1,A\rB,"), (3, ""), (4, "2,C,")]


def test_field_profile_counts_what_breaks_loads(spark):
    # Made-up lines: a short one, blanks, a bad number, a bad date and no-break spaces.
    rows = [(1, "header"), (2, "1, a ,20200101,"), (3, "x,\u00a0b,2020-13-01"), (7, "  ,,\u00a0"), (8, ""), (8, ""), (9, "5,c\t ,2020-01-31,more")]
    lines = spark.createDataFrame(rows, "line_no long, line string")
    fields = [Field("n", "integer"), Field("s"), Field("d", "date"), Field("last")]
    found = profile_positional(lines, fields).collect()
    assert [tuple(r) for r in found] == [
        (1, "n", 6, 0, 3, 1, 0),
        (2, "s", 6, 2, 1, 0, 2),
        (3, "d", 6, 2, 0, 2, 1),
        (4, "last", 6, 4, 1, 0, 0),
    ]
    assert [r.records for r in profile_positional(lines.limit(0), fields).collect()] == [0] * 4


def test_views_over_raw_and_external(spark, workdir):
    stage_root = os.path.join(workdir, "stage")
    write_file(stage_root, "flat-0001/year=2021/month=12/day=07/f.json", '{"clock":"1638835200"}\n')
    write_file(stage_root, "snap-0001/2021/03/17/s.json", '{"now":1}\n')
    names = FlightLake(spark, stage_root, os.path.join(workdir, "lake")).register_views("t_")
    assert names == ["t_flat_raw", "t_flat_external", "t_snapshot_raw", "t_snapshot_external"]
    assert str(spark.sql("select recorded_ts from t_flat_raw").first()[0]) == "2021-12-07 00:00:00"
    assert spark.sql("select count(*) from t_snapshot_external where record_dt = date'2021-03-17'").first()[0] == 1


def test_large_csv_is_numbered_across_splits(spark, workdir):
    # Made-up CSV lines, some blank, in a file cut into many splits.
    lines = ["CODE,NAME,"] + [("" if i % 11 == 0 else f"{i:05d},N{i},") for i in range(1, 4000)]
    path = os.path.join(workdir, "big.txt")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > 10
        got = sorted((r.line_no, r.line) for r in read_text_lines(spark, path).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == [(i + 1, line) for i, line in enumerate(lines)]
