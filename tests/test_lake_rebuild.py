"""Feed and registry lines here are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from airlake.plans.lake import FlightLake, current_lake, rebuild_lake
from airlake.plans.stages import external_table, publish_external_view
from airlake.sources.stage import FLAT_LAYOUT, SNAPSHOT_LAYOUT, Stage
from tests.helpers import files_read, write_file

DAY = "flat-0001/year=2021/month=12/day=07"


def _registry(spark, codes):
    master = [(1, "header")] + [(n + 2, f"{n},,,,,,OWNER {n}," + "," * 26 + code) for n, code in enumerate(codes)]
    empty = [(1, "header")]
    return {k: spark.createDataFrame(rows, "line_no long, line string") for k, rows in (("master", master), ("models", empty), ("engines", empty))}


def test_rebuild_replaces_the_lake_in_one_step(spark, workdir):
    stage_root, root = f"{workdir}/stage", f"{workdir}/lake"
    assert current_lake(spark, stage_root, root) is None
    write_file(stage_root, f"{DAY}/a.json", '{"hexid":"A1","clock":1}\n{broken\n\n{"hexid":"A2","clock":2}\n{"hexid":"a1","clock":2}\n')
    write_file(stage_root, f"{DAY}/blank.json", "\n \n")
    write_file(stage_root, "snap-0001/2021/03/17/s.json", '{"now":1,"aircraft":[{"hex":"A1"},{"hex":"A1"},{}]}\n{"now":1}\n')
    lake = rebuild_lake(spark, stage_root, _registry(spark, ["A1", "A1"]), root, view="enriched")
    accounts = sorted(tuple(str(v) for v in r) for r in lake.line_accounts().collect())
    wanted = [("flat", "2021-12-07", "2", "4", "3", "1", "3", "1"), ("snapshot", "2021-03-17", "1", "2", "2", "0", "3", "2")]
    assert accounts == wanted
    # Both records of a reused code enrich an observation.
    assert spark.table("enriched").where("name is not null").count() == 6

    write_file(stage_root, f"{DAY}/b.json", '{"hexid":"A9","clock":3}\n')
    failing = _registry(spark, ["A2"])
    failing["engines"] = failing["master"].withColumn("line", F.raise_error(F.lit("unreadable")))
    with pytest.raises(Exception, match="unreadable"):
        rebuild_lake(spark, stage_root, failing, root)
    old = current_lake(spark, stage_root, root)
    assert old.observations().count() == 6 and old.registry_table("master").count() == 2

    rebuild_lake(spark, stage_root, _registry(spark, ["A2"]), root)
    new = current_lake(spark, stage_root, root)
    assert new.observations().count() == 7 and new.registry_table("master").count() == 1
    assert old.observations().count() == 6


def test_external_view_lists_files_at_each_query(spark, workdir):
    texts = ['{"now":1}\n\n[1] 2\n{"now":[2]}\n \n', "{broken}\n", '["]"]\n{"a":1}] x\n7']
    for layout, folder in ((FLAT_LAYOUT, DAY), (SNAPSHOT_LAYOUT, "snap-0001/2021/03/17")):
        stage = Stage(f"{workdir}/some stage+1", layout)
        for n, text in enumerate(texts):
            write_file(stage.root, f"{folder}/a b{n}.json", text)
        publish_external_view(spark, "documents", stage)

        def rows(df):
            return sorted(df.select("filename", "file_row_number", "record_dt", F.to_json("value").alias("j")).collect())

        assert rows(spark.table("documents")) == rows(external_table(spark, stage))
        assert len(rows(spark.table("documents"))) == 4
        later = folder.replace("07", "08").replace("17", "18")
        write_file(stage.root, f"{later}/c.json", '{"now":3}\n')
        assert len(rows(spark.table("documents"))) == 5
        day = "2021-12-08" if layout is FLAT_LAYOUT else "2021-03-18"
        assert files_read(spark, spark.sql(f"SELECT * FROM documents WHERE record_dt = DATE '{day}'")) == 1
        assert [r.filename for r in spark.table("documents").where(f"record_dt = '{day}'").collect()] == [f"{later}/c.json"]


def test_document_views_cover_both_feeds(spark, workdir):
    write_file(workdir, f"{DAY}/a.json", '{"clock":1}\n')
    write_file(workdir, "snap-0001/2021/03/17/s.json", '{"now":1}\n')
    lake = FlightLake(spark, workdir, os.path.join(workdir, "lake"))
    names = lake.publish_document_views()
    assert names == ["flat_in_place", "snapshot_in_place", "snapshot_raw"]
    write_file(workdir, "snap-0001/2021/03/17/t.json", '{"now":2}\n')
    assert [spark.table(n).count() for n in names] == [1, 2, 1]
    lake.land("snapshot", again=True)
    assert [spark.table(n).count() for n in names] == [1, 2, 2]
    assert spark.table("snapshot_raw").columns == spark.table("snapshot_in_place").columns
