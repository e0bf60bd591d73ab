import datetime as dt
import os

from pyarrow.parquet import ParquetFile
from pyspark.sql import functions as F

from airlake.plans import landing
from airlake.plans.stages import count_files_under, external_table, records_on
from airlake.sources.stage import (
    FLAT_LAYOUT,
    SNAPSHOT_LAYOUT,
    Stage,
    list_files,
    read_numbered_lines,
    read_numbered_lines_split,
)
from tests.helpers import files_read, write_file

# Made-up feed lines: valid records, a blank and a white-space-only line, a
# truncated record and a record written twice.
FLAT_DAY = "\n".join(
    [
        '{"hexid":"A00001","clock":"1638835200","gs":"120"}',
        "",
        '{"hexid":"A00002","clock":1638835201',
        "   ",
        '{"hexid":"A00003","clock":1638835202}',
        '{"hexid":"A00003","clock":1638835202}',
    ]
) + "\n"


def _flat_stage(root):
    write_file(root, "flat-0001/year=2021/month=12/day=07/a b+c.json", FLAT_DAY, dt.datetime(2021, 12, 8, 1, 2, 3))
    write_file(root, "flat-0001/year=2021/month=12/day=08/d.json", '{"hexid":"B1","clock":1}\n', dt.datetime(2022, 1, 20))
    return Stage(root, FLAT_LAYOUT)


def test_listing_names_sizes_and_times(spark, workdir):
    stage = _flat_stage(workdir)
    rows = {r.name: r for r in list_files(spark, stage).collect()}
    name = "flat-0001/year=2021/month=12/day=07/a b+c.json"
    assert rows[name].relative_path == "year=2021/month=12/day=07/a b+c.json"
    assert rows[name].size == len(FLAT_DAY.encode())
    assert rows[name].last_modified == dt.datetime(2021, 12, 8, 1, 2, 3)
    write_file(workdir, "flat-0001/year=2021/month=12/day=09/new.json", "{}\n")
    assert list_files(spark, stage).count() == 3


def test_lines_are_numbered_among_non_blank_lines(spark, workdir):
    stage = _flat_stage(workdir)
    lines = read_numbered_lines(spark, stage, under="year=2021/month=12/day=07/").orderBy("file_row_number").collect()
    assert [r.file_row_number for r in lines] == [1, 2, 3, 4]
    assert lines[0].filename == "flat-0001/year=2021/month=12/day=07/a b+c.json"
    assert lines[1].line.startswith('{"hexid":"A00002"')


def test_split_numbering_matches_whole_file_numbering(spark, workdir):
    body = "".join(("\n" if i % 7 == 0 else f'{{"i":{i}}}\n') for i in range(5000))
    write_file(workdir, "flat-0001/year=2021/month=01/day=01/big.json", body)
    stage = Stage(workdir, FLAT_LAYOUT)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        split = read_numbered_lines_split(spark, stage).select("file_row_number", "line")
        assert spark.read.text(stage.location + "year=2021/month=01/day=01/").rdd.getNumPartitions() > 5
        whole = read_numbered_lines(spark, stage).select("file_row_number", "line")
        assert sorted(split.collect()) == sorted(whole.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)


def test_landing_lineage_quarantine_and_reruns(spark, workdir):
    stage = _flat_stage(os.path.join(workdir, "stage"))
    table, checkpoint = os.path.join(workdir, "raw"), os.path.join(workdir, "checkpoint")
    landing.land_files(spark, stage, table, checkpoint)
    raw = landing.raw_rows(spark, table)
    got = sorted((r.filename.split("/")[-1], r.file_row_number, str(r.record_dt)) for r in raw.collect())
    assert got == [("a b+c.json", 1, "2021-12-07"), ("a b+c.json", 3, "2021-12-07"), ("a b+c.json", 4, "2021-12-07"), ("d.json", 1, "2021-12-08")]
    bad = landing.quarantined_lines(spark, table, "flat").collect()
    assert [(r.file_row_number, r.line) for r in bad] == [(2, '{"hexid":"A00002","clock":1638835201')]
    # A rerun adds nothing; a new file, however old, adds only its rows.
    landing.land_files(spark, stage, table, checkpoint)
    assert landing.raw_rows(spark, table).count() == 4
    write_file(stage.root, "flat-0001/year=2020/month=01/day=01/old.json", '{"x":1}\n', dt.datetime(2020, 1, 1))
    landing.land_files(spark, stage, table, checkpoint)
    assert landing.raw_rows(spark, table).count() == 5


def test_landing_by_modification_date(spark, workdir):
    stage = _flat_stage(os.path.join(workdir, "stage"))
    table = os.path.join(workdir, "raw")
    landing.land_files(spark, stage, table, os.path.join(workdir, "cp"), record_date="modified")
    dates = {r.filename.split("/")[-1]: str(r.record_dt) for r in landing.raw_rows(spark, table).collect()}
    assert dates == {"a b+c.json": "2021-12-08", "d.json": "2022-01-20"}


def test_day_lookup_opens_only_that_days_files(spark, workdir):
    write_file(workdir, "snap-0001/2021/03/17/a.json", '{"now":1}\n{"now":2}\n')
    write_file(workdir, "snap-0001/2021/03/18/b.json", '{"now":3}\n')
    stage = Stage(workdir, SNAPSHOT_LAYOUT)
    day = records_on(spark, stage, dt.date(2021, 3, 17))
    assert [os.path.basename(f) for f in day.inputFiles()] == ["a.json"]
    assert day.count() == 2
    assert records_on(spark, stage, dt.date(2021, 3, 19)).count() == 0


def test_external_table_date_filter_skips_files(spark, workdir):
    write_file(workdir, "snap-0001/2021/03/17/a.json", '{"now":1}\n')
    write_file(workdir, "snap-0001/2021/03/18/b.json", '{"now":3}\n{"now":4}\n')
    stage = Stage(workdir, SNAPSHOT_LAYOUT)
    write_file(workdir, "snap-0001/2021/03/19/c.json", '{"now":5}\n')
    one_day = external_table(spark, stage).where(F.col("record_dt") == F.lit(dt.date(2021, 3, 18)))
    assert one_day.count() == 2
    assert files_read(spark, one_day) == 1


def test_prefix_counts_are_exact(spark, workdir):
    write_file(workdir, "snap-0001/2021/03/17/a.json", "{}\n")
    write_file(workdir, "snap-0001/2021/03/17/b.json", "{}\n")
    write_file(workdir, "snap-0001/2021/03/170/c.json", "{}\n")
    stage = Stage(workdir, SNAPSHOT_LAYOUT)
    rows = count_files_under(spark, [(stage, "2021/03/17/"), (Stage(workdir, FLAT_LAYOUT), "year=2021/")]).collect()
    assert {(r.feed, r.file_count) for r in rows} == {("snapshot", 2), ("flat", 0)}


def test_path_date_mismatch(spark):
    files = spark.createDataFrame(
        [
            ("flat-0001/year=2021/month=12/day=07/a.json", dt.datetime(2021, 12, 7, 23, 0)),
            ("flat-0001/year=2021/month=12/day=07/b.json", dt.datetime(2022, 1, 16, 0, 1)),
            ("flat-0001/year=2021/month=12/day=07/b.json", dt.datetime(2022, 1, 16, 0, 1)),
        ],
        "name string, modified_at timestamp_ntz",
    )
    rows = landing.path_date_mismatch(files, Stage("", FLAT_LAYOUT)).collect()
    assert [(r.path.split("/")[-1], r.days_late) for r in rows] == [("b.json", 40)]


def test_running_pipe_takes_files_as_they_arrive_and_resumes(spark, workdir):
    stage = Stage(os.path.join(workdir, "stage"), FLAT_LAYOUT)
    table, checkpoint = os.path.join(workdir, "raw"), os.path.join(workdir, "checkpoint")
    write_file(stage.root, "flat-0001/year=2021/month=12/day=07/a.json", '{"n":1}\n{"n":2}\n')
    query = landing.start_landing(spark, stage, table, checkpoint, record_date="modified", every="1 second")
    try:
        query.processAllAvailable()
        assert landing.raw_rows(spark, table).count() == 2
        write_file(stage.root, "flat-0001/year=2021/month=12/day=08/b.json", '{"n":3}\n', dt.datetime(2021, 1, 1))
        query.processAllAvailable()
        assert landing.raw_rows(spark, table).count() == 3
    finally:
        query.stop()
    # Rewritten under a loaded name while stopped, plus one new file: only the new one loads.
    write_file(stage.root, "flat-0001/year=2021/month=12/day=07/a.json", '{"n":1}\n{"n":2}\n{"n":9}\n')
    write_file(stage.root, "flat-0001/year=2021/month=12/day=09/c.json", '{"n":4}\n')
    query = landing.start_landing(spark, stage, table, checkpoint, record_date="modified", every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    rows = sorted((r.filename.split("/")[-1], r.file_row_number, str(r.record_dt)) for r in landing.raw_rows(spark, table).collect())
    assert [r[:2] for r in rows] == [("a.json", 1), ("a.json", 2), ("b.json", 1), ("c.json", 1)]
    assert rows[2][2] == "2021-01-01"


def test_pipe_can_start_before_the_first_file(spark, workdir):
    stage = Stage(os.path.join(workdir, "stage"), FLAT_LAYOUT)
    table, checkpoint = os.path.join(workdir, "raw"), os.path.join(workdir, "checkpoint")
    query = landing.start_landing(spark, stage, table, checkpoint, every="1 second")
    try:
        query.processAllAvailable()
        write_file(stage.root, "flat-0001/year=2021/month=12/day=07/a.json", '{"n":1}\n')
        query.processAllAvailable()
    finally:
        query.stop()
    assert landing.raw_rows(spark, table).count() == 1


def test_many_files_of_one_day_land_in_one_file(spark, workdir):
    for n in range(100):
        write_file(f"{workdir}/stage", f"flat-0001/year=2021/month=12/day=07/{n}.json", f'{{"hexid":"{n}"}}\n')
    landing.land_files(spark, Stage(f"{workdir}/stage", FLAT_LAYOUT), f"{workdir}/raw", f"{workdir}/checkpoint")
    assert landing.raw_rows(spark, f"{workdir}/raw").count() == 100
    assert len([f for f in os.listdir(f"{workdir}/raw/record_dt=2021-12-07") if f.endswith(".parquet")]) == 1


def test_documents_land_whole(spark, workdir):
    stage = _flat_stage(os.path.join(workdir, "stage"))
    table = os.path.join(workdir, "raw")
    landing.land_files(spark, stage, table, os.path.join(workdir, "cp"))
    written = ParquetFile(landing.read_landed(spark, table).inputFiles()[0].removeprefix("file://")).schema_arrow
    assert sorted(field.name for field in written.field("v").type) == ["metadata", "value"]
