"""Plan shape: pushed filters, pruned columns, broadcast dimensions, no Python UDFs."""

import datetime as dt
import os

from pyspark.sql import functions as F

from airlake import jobs
from airlake.functions.dates import year_range
from airlake.plans import flights
from airlake.plans.lake import FlightLake
from tests.helpers import write_file


def _plan(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_weather_filters_reach_the_scan(spark, data_dir):
    plan = _plan(jobs.weather_march(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(postal_code), IsNotNull(country), IsNotNull(date_valid_std), EqualTo(postal_code,ZQ 1AB)" in plan


def test_alert_time_bounds_reach_the_scan(spark, data_dir):
    plan = _plan(jobs.alert_history_recent(spark, os.path.join(data_dir, "sf0.001")))
    assert "GreaterThanOrEqual(record_timestamp,2023-03-07T22:59)" in plan
    assert "GreaterThan(value,100)" in plan


def test_fleet_year_is_a_pushed_range_and_registry_is_broadcast(spark, workdir):
    stage_root = os.path.join(workdir, "stage")
    write_file(stage_root, "flat-0001/year=2021/month=12/day=07/f.json", '{"hexid":"A","clock":1638835200}\n')
    write_file(stage_root, "snap-0001/2021/03/17/s.json", '{"now":1,"aircraft":[{"hex":"A"}]}\n')
    fl = FlightLake(spark, stage_root, os.path.join(workdir, "lake"))
    master = spark.createDataFrame([("A", "OWNER")], "mode_s_hex_code string, name string")
    owned = flights.enrich(fl.observations(), master)
    plan = _plan(flights.fleet_size(owned, "OWNER", 2021))
    assert "GreaterThanOrEqual(record_ts,2021-01-01T00:00)" in plan
    assert "LessThan(record_ts,2022-01-01T00:00)" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "ReadSchema: struct<aircraft_hex:string,record_ts:timestamp_ntz>" in plan


def test_no_python_functions_in_any_job(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for name in ("budget_report", "alert_evaluate_with_failures", "registry_unmatched_codes", "path_date_mismatch"):
        plan = _plan(getattr(jobs, name)(spark, folder))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_year_range_is_half_open(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2020, 12, 31, 23, 59, 59),), (dt.datetime(2021, 1, 1),), (dt.datetime(2022, 1, 1),)], "t timestamp_ntz"
    )
    assert df.where(year_range(F.col("t"), 2021)).count() == 1


def test_unbroadcast_registry_join_splits_the_hot_aircraft(spark):
    # Made-up observations: seven in ten belong to one aircraft.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        hex_code = F.when(F.col("id") % 10 < 7, F.lit("HOT")).otherwise(F.concat(F.lit("A"), (F.col("id") % 97).cast("string")))
        obs = spark.range(20000).select(hex_code.alias("aircraft_hex"), F.col("id").alias("n"))
        master = spark.range(100).select(
            F.concat(F.lit("A"), F.col("id").cast("string")).alias("mode_s_hex_code"), F.lit("X").alias("name")
        ).union(spark.createDataFrame([("HOT", "HOT OWNER")], "mode_s_hex_code string, name string"))
        joined = flights.enrich(obs, master, broadcast_rows=0)
        rows = joined.collect()
        final_plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    assert len(rows) == 20000
    assert sum(r.name == "HOT OWNER" for r in rows) == 14000
    assert "SortMergeJoin(skew=true)" in final_plan
