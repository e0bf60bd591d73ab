import datetime as dt
import json
import os

from airlake.plans import landing
from airlake.plans.flights import read_observations
from airlake.sources.stage import FLAT_LAYOUT, Stage
from airlake.streaming import pipes
from tests.helpers import write_file

# Made-up order files: an array with a lower-case key and an oversize
# quantity, a lone object, an empty array and a redelivered detail.
ORDER_FILES = {
    "orders/2023/01/05/a.json": '[\n {"DETAIL_ID":1,"ID":1,"ITEM_ID":7,"QUANTITY":28,"PRICE":"23449.8449995"},\n'
    ' {"DETAIL_ID":2,"ID":1,"ITEM_ID":7,"QUANTITY":123456,"PRICE":1.5},\n {"DETAIL_ID":3,"price":2}\n]',
    "orders/2023/01/06/b.json": '{"DETAIL_ID":4,"ID":2,"ITEM_ID":8,"QUANTITY":null,"PRICE":3}',
    "orders/2023/01/07/c.json": "[]",
    "orders/2023/01/08/d.json": '[{"DETAIL_ID":1,"ID":1,"ITEM_ID":7,"QUANTITY":28,"PRICE":23449.84}]',
}


def test_incremental_conform_runs_once_per_new_row(spark, workdir):
    stage = Stage(os.path.join(workdir, "stage"), FLAT_LAYOUT)
    raw, target, consumer = (os.path.join(workdir, p) for p in ("raw", "obs", "consumer"))
    land_checkpoint = os.path.join(workdir, "land")
    write_file(stage.root, "flat-0001/year=2021/month=12/day=07/a.json", '{"hexid":"A","clock":1}\n{"hexid":"B","clock":2}\n')
    landing.land_files(spark, stage, raw, land_checkpoint)
    assert pipes.has_data(spark, raw, target)
    assert pipes.run_if_pending(spark, raw, target, consumer)
    assert not pipes.has_data(spark, raw, target)
    assert not pipes.run_if_pending(spark, raw, target, consumer)
    write_file(stage.root, "flat-0001/year=2022/month=01/day=01/b.json", '{"hexid":"C","clock":3}\n', dt.datetime(2020, 1, 1))
    landing.land_files(spark, stage, raw, land_checkpoint, record_date="modified")
    assert pipes.pending_rows(spark, raw, target).first().pending_rows == 1
    assert pipes.pending_rows(spark, raw, target).first().pending_rows == 1
    pipes.run_if_pending(spark, raw, target, consumer)
    pipes.start_incremental_conform(spark, raw, target, consumer, every=None).awaitTermination()
    hexes = sorted(r.aircraft_hex for r in read_observations(spark, [target]).collect())
    assert hexes == ["A", "B", "C"]
    assert pipes.pending_rows(spark, raw, target).first().pending_rows == 0


def test_incremental_conform_of_the_snapshot_feed(spark, workdir):
    from airlake.sources.stage import SNAPSHOT_LAYOUT

    stage = Stage(os.path.join(workdir, "stage"), SNAPSHOT_LAYOUT)
    raw, target, consumer = (os.path.join(workdir, p) for p in ("raw", "obs", "consumer"))
    write_file(stage.root, "snap-0001/2021/03/17/a.json", '{"now":1,"aircraft":[{"hex":"a1"},{"hex":"A2","alt_baro":"ground"}]}\n')
    landing.land_files(spark, stage, raw, os.path.join(workdir, "land"))
    assert pipes.run_if_pending(spark, raw, target, consumer, feed="snapshot")
    write_file(stage.root, "snap-0001/2021/03/18/b.json", '{"now":2,"aircraft":[{"hex":"A3","alt_baro":500}]}\n')
    landing.land_files(spark, stage, raw, os.path.join(workdir, "land"))
    assert pipes.run_if_pending(spark, raw, target, consumer, feed="snapshot")
    rows = sorted((r.aircraft_hex, r.air_ground) for r in read_observations(spark, [target]).collect())
    assert rows == [("A2", "G"), ("A3", "A"), ("a1", None)]
