"""Values at the edge: late and future rows, wide prices, rounding, and clock changes of the session's zone."""

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from airlake.functions.variant import json_integer
from airlake.plans import alerts, costs, flights
from airlake.streaming.alerts import start_alert_stream

VALUES = "id long, value long, record_timestamp timestamp_ntz, inserted_at timestamp_ntz"


def test_a_row_stamped_in_the_future_silences_no_alert(spark):
    schedule = alerts.Schedule(dt.datetime(2023, 3, 1), dt.datetime(2023, 3, 2))
    at = [dt.datetime(2023, 3, 1, 1), dt.datetime(2023, 3, 1, 23), dt.datetime(2023, 3, 1, 2), dt.datetime(2023, 3, 1, 3)]
    folder = tempfile.mkdtemp()
    for n, when in [*enumerate(at), (1, at[1])]:  # each batch restarts the stream; the last one is a replay
        when = when + dt.timedelta(seconds=30)
        row = spark.createDataFrame([(n, 200, when, at[0])], VALUES)
        row.write.mode("append").parquet(f"{folder}/values")
        stream = spark.readStream.schema(row.schema).parquet(f"{folder}/values")
        start_alert_stream(stream, schedule, f"{folder}/out", f"{folder}/checkpoint", every=None).awaitTermination()
    got = sorted(r.scheduled_time for r in spark.read.parquet(f"{folder}/out").collect())
    history = alerts.evaluate(spark, spark.read.parquet(f"{folder}/values"), schedule).where("state = 'TRIGGERED'")
    assert got == sorted(r.scheduled_time for r in history.collect())
    assert len(got) == 4


def test_unknown_services_keep_their_cost(spark):
    hour = dt.datetime(2023, 1, 1)
    services = spark.createDataFrame([("NEW", hour, hour, "o", Decimal(2))], "service string, start_time timestamp_ntz, end_time timestamp_ntz, object_name string, credits_used decimal(38,9)")
    columns = "start_time timestamp_ntz, end_time timestamp_ntz, warehouse_id long, warehouse_name string, credits_used decimal(38,9), credits_used_compute decimal(38,9), credits_used_cloud_services decimal(38,9)"
    (row,) = costs.metering(spark.createDataFrame([], columns), services).collect()
    assert (row.warehouse_name, row.credits_used) == ("NEW", 2)


def test_numbers_round_once_and_booleans_are_none(spark):
    cases = {"2.4999999999": 2, "2.5": 3, "-2.5": -3, '"39.6"': 40, "true": None, '"true"': None, "null": None, "1e3": 1000, "1e30": None}
    rows = spark.createDataFrame([(k,) for k in cases], "j string")
    value = json_integer(F.try_parse_json(F.concat(F.lit('{"x":'), "j", F.lit("}"))), "x")
    assert dict(map(tuple, rows.select("j", value).collect())) == cases


def test_clock_changes_of_the_session_zone_change_nothing(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        early, late = dt.datetime(2023, 3, 12, 1, 30, 30), dt.datetime(2023, 3, 12, 2, 30, 30)
        schedule = alerts.Schedule(dt.datetime(2023, 3, 12), dt.datetime(2023, 3, 13))
        history = alerts.evaluate(spark, spark.createDataFrame([(1, 200, late, late)], VALUES), schedule)
        assert [r.scheduled_time for r in history.where("state = 'TRIGGERED'").collect()] == [dt.datetime(2023, 3, 12, 2, 31)]
        seen = spark.createDataFrame([("H", early), ("H", late)], "aircraft_hex string, record_ts timestamp_ntz")
        assert flights.track_gaps(seen).first().max_gap_seconds == 3600
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
