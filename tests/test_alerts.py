"""Threshold alert on the worked example: made-up monitored values."""

import datetime as dt
import os

from pyspark.sql import functions as F

from airlake.plans import alerts
from airlake.streaming.alerts import read_history, run_due_ticks, start_alert_history, start_alert_stream, start_outbox_stream, wall_clock

T0 = dt.datetime(2023, 3, 1)
SCHEDULE = alerts.Schedule(origin=T0, until=T0 + dt.timedelta(minutes=5))
SCHEMA = "id bigint, value bigint, record_timestamp timestamp_ntz, inserted_at timestamp_ntz"


def _values(spark, late=False):
    rows = [
        (1, 1, T0 + dt.timedelta(seconds=10)),
        (2, 101, T0 + dt.timedelta(seconds=30)),
        (3, 100, T0 + dt.timedelta(seconds=90)),
        (4, 150, T0 + dt.timedelta(minutes=3)),
        (5, 200, None),
        (6, None, T0 + dt.timedelta(seconds=20)),
    ]
    out = [(i, v, t, t or T0) for i, v, t in rows]
    out.append(out[1])
    if late:
        out.append((7, 300, T0 + dt.timedelta(seconds=200), T0 + dt.timedelta(minutes=30)))
    return spark.createDataFrame(out, SCHEMA)


def _states(df):
    return [(r.scheduled_time.strftime("%H:%M"), r.state) for r in df.orderBy("scheduled_time").collect()]


def test_closed_intervals_count_a_tick_row_twice(spark):
    assert _states(alerts.evaluate(spark, _values(spark), SCHEDULE)) == [
        ("00:01", "TRIGGERED"),
        ("00:02", "CONDITION_FALSE"),
        ("00:03", "TRIGGERED"),
        ("00:04", "TRIGGERED"),
        ("00:05", "CONDITION_FALSE"),
    ]


def test_right_closed_intervals_count_it_once(spark):
    states = _states(alerts.evaluate(spark, _values(spark), SCHEDULE, closed="right"))
    assert [s for _, s in states] == ["TRIGGERED", "CONDITION_FALSE", "TRIGGERED", "CONDITION_FALSE", "CONDITION_FALSE"]


def test_failed_ticks_widen_the_next_interval(spark):
    schedule = alerts.Schedule(T0, SCHEDULE.until, failed=((T0 + dt.timedelta(minutes=1), T0 + dt.timedelta(minutes=2)),))
    assert [s for _, s in _states(alerts.evaluate(spark, _values(spark), schedule))] == [
        "FAILED", "FAILED", "TRIGGERED", "TRIGGERED", "CONDITION_FALSE",
    ]


def test_late_rows_never_alert_and_are_listed(spark):
    values = _values(spark, late=True)
    assert [s for _, s in _states(alerts.evaluate(spark, values, SCHEDULE))][3] == "TRIGGERED"
    missed = alerts.missed_late_rows(values, SCHEDULE).collect()
    assert [r.id for r in missed] == [7]


def test_condition_check_and_history_window(spark):
    values = _values(spark)
    assert alerts.condition_holds(values, T0, T0 + dt.timedelta(minutes=1)).first().triggered
    assert not alerts.condition_holds(values, T0 + dt.timedelta(minutes=1), T0 + dt.timedelta(minutes=2)).first().triggered
    recent = alerts.history_window(spark, values, SCHEDULE, T0 + dt.timedelta(minutes=4), dt.timedelta(minutes=2))
    assert _states(recent) == [("00:02", "CONDITION_FALSE"), ("00:03", "TRIGGERED"), ("00:04", "TRIGGERED")]
    assert [r.scheduled_time.minute for r in recent.collect()] == [4, 3, 2]


def test_stream_emits_each_triggered_tick_once(spark, workdir):
    values = _values(spark, late=True)
    source, target, checkpoint = (os.path.join(workdir, p) for p in ("values", "ticks", "checkpoint"))
    stamp = F.col("inserted_at")
    for lo, hi in ((None, T0 + dt.timedelta(seconds=60)), (T0 + dt.timedelta(seconds=60), None)):
        part = values
        if lo is not None:
            part = part.where(stamp > F.lit(lo))
        if hi is not None:
            part = part.where(stamp <= F.lit(hi))
        part.write.mode("append").parquet(source)
        stream = spark.readStream.schema(SCHEMA).parquet(source)
        start_alert_stream(stream, SCHEDULE, target, checkpoint, every=None).awaitTermination()
    values.write.mode("append").parquet(source)
    start_alert_stream(spark.readStream.schema(SCHEMA).parquet(source), SCHEDULE, target, checkpoint, every=None).awaitTermination()
    emitted = sorted(r.scheduled_time.strftime("%H:%M") for r in spark.read.parquet(target).collect())
    assert emitted == ["00:01", "00:03", "00:04"]


def test_outbox_replay_adds_nothing(spark, workdir):
    outbox = os.path.join(workdir, "outbox")
    history = alerts.evaluate(spark, _values(spark), SCHEDULE).where(F.col("state") == alerts.TRIGGERED)
    rows = alerts.outbox_rows(history, "a", "chan", "body")
    alerts.append_outbox(spark, rows, outbox)
    alerts.append_outbox(spark, rows, outbox)
    out = spark.read.parquet(outbox).collect()
    assert len(out) == 3
    assert out[0].payload == '{"text/plain":"body"}'
    source = os.path.join(workdir, "values")
    _values(spark).write.parquet(source)
    stream = spark.readStream.schema(SCHEMA).parquet(source)
    start_outbox_stream(spark, stream, SCHEDULE, outbox, os.path.join(workdir, "cp"), "a", "chan", "body", every=None).awaitTermination()
    assert spark.read.parquet(outbox).count() == 3


def test_daily_summary_counts_states(spark):
    schedule = alerts.Schedule(T0, SCHEDULE.until, failed=((T0 + dt.timedelta(minutes=1), T0 + dt.timedelta(minutes=2)),))
    summary = alerts.daily_summary(alerts.evaluate(spark, _values(spark), schedule)).collect()
    assert [(str(r.day), r.ticks, r.triggered, r.quiet, r.failed) for r in summary] == [("2023-03-01", 5, 2, 1, 2)]


def test_history_runs_each_tick_once_and_never_early(spark, workdir):
    minute = dt.timedelta(minutes=1)
    schedule = alerts.Schedule(T0, SCHEDULE.until, failed=((T0 + minute, T0 + 2 * minute),))
    history = os.path.join(workdir, "history")
    # Made-up values: one is stamped in the future, one arrives only after its tick.
    rows = [(1, 150, T0 + minute, T0), (2, 150, T0 + minute * 1.5, T0), (2, 170, T0 + minute * 1.5, T0), (3, 150, T0 + 5 * minute, T0), (4, 150, T0 + 3.5 * minute, T0 + 9 * minute)]
    values = spark.createDataFrame(rows, "id long, value long, record_timestamp timestamp_ntz, inserted_at timestamp_ntz")
    assert run_due_ticks(spark, values, schedule, history, T0 + dt.timedelta(seconds=59)) == 0
    assert run_due_ticks(spark, values, schedule, history, T0 + minute * 2.5) == 2
    assert run_due_ticks(spark, values, schedule, history, T0 + minute * 2.9) == 0
    assert run_due_ticks(spark, values, schedule, history, T0 + 4 * minute) == 2
    assert run_due_ticks(spark, values, schedule, history, T0 + 400 * minute) == 1
    got = [(r.state, r.covers_from and (r.covers_from - T0) // minute, r.values_over) for r in read_history(spark, history).orderBy("scheduled_time").collect()]
    assert got == [("FAILED", None, None), ("FAILED", None, None), ("TRIGGERED", 0, 2), ("CONDITION_FALSE", 3, 0), ("TRIGGERED", 4, 1)]


def test_history_follows_the_wall_clock_without_new_rows(spark, workdir):
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    schedule = alerts.Schedule(now - dt.timedelta(seconds=30), now + dt.timedelta(hours=1), period=dt.timedelta(seconds=1))
    history, checkpoint = os.path.join(workdir, "history"), os.path.join(workdir, "checkpoint")
    ticks = []
    for _ in range(2):  # the second run starts after a stop
        query = start_alert_history(wall_clock(spark), lambda: _values(spark), schedule, history, checkpoint, every="1 second")
        deadline = dt.datetime.now() + dt.timedelta(seconds=60)
        while read_history(spark, history).count() < 33 + 5 * len(ticks) and dt.datetime.now() < deadline:
            query.awaitTermination(1)
        query.stop()
        ticks.append(sorted(r.scheduled_time for r in read_history(spark, history).collect()))
        assert ticks[-1] == [schedule.tick_time(k + 1) for k in range(len(ticks[-1]))]
        assert ticks[-1][-1] <= dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert len(ticks[1]) > len(ticks[0]) >= 33
