"""The threshold alert as a stream: emit each triggered tick exactly once.

Each arriving row yields the ticks it makes trigger (as in the batch
evaluation). Ticks already emitted are kept in state, one small key per
triggered tick, and the file sink commits with the checkpoint, so restarts
and replays emit no tick twice. There is no watermark: a row stamped in the
future would move it ahead and silence later alerts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airlake.functions.dates import ntz_from_instant, ntz_literal
from airlake.plans.alerts import Schedule, append_outbox, counting_rows, detailed_history, outbox_rows
from airlake.session import path_exists


def triggered_ticks(values: DataFrame, schedule: Schedule, threshold: int = 100, **columns) -> DataFrame:
    """``scheduled_time`` once per triggered tick of a stream of values."""
    ticks = counting_rows(values, schedule, threshold, **columns)
    scheduled = F.timestamp_add("MICROSECOND", F.col("tick") * F.lit(schedule.period_us), ntz_literal(schedule.origin))
    return ticks.select(scheduled.alias("scheduled_time")).dropDuplicates(["scheduled_time"])


def start_alert_stream(
    values: DataFrame,
    schedule: Schedule,
    target: str,
    checkpoint: str,
    every: str | None = "1 minute",
    threshold: int = 100,
) -> StreamingQuery:
    """Evaluate every ``every``; ``None`` drains what has arrived and stops."""
    out = triggered_ticks(values, schedule, threshold)
    writer = (
        out.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)
    return writer.start()


def start_outbox_stream(
    spark: SparkSession,
    values: DataFrame,
    schedule: Schedule,
    outbox_path: str,
    checkpoint: str,
    alert_name: str,
    channel: str,
    body: str,
    every: str | None = "1 minute",
    threshold: int = 100,
) -> StreamingQuery:
    """Write triggered ticks to the outbox; the keyed append makes a replayed batch add nothing."""

    def write(batch: DataFrame, _batch_id: int) -> None:
        append_outbox(spark, outbox_rows(batch, alert_name, channel, body), outbox_path)

    out = triggered_ticks(values, schedule, threshold)
    writer = out.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)
    return writer.start()


HISTORY_SCHEMA = "scheduled_time timestamp_ntz, state string, covers_from timestamp_ntz, values_over bigint"


def wall_clock(spark: SparkSession) -> DataFrame:
    """A stream of the current time in UTC as ``now``; after a stop it goes on from where it was."""
    seconds = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return seconds.select(ntz_from_instant(F.col("timestamp")).alias("now"))


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """The ticks written so far."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(history) if path_exists(spark, history) else spark.createDataFrame([], HISTORY_SCHEMA)


def run_due_ticks(spark: SparkSession, values: DataFrame, schedule: Schedule, history: str, now: dt.datetime, threshold: int = 100) -> int:
    """Append every tick due by ``now`` that the history lacks, quiet and failed ones too; returns how many.

    The history itself tells where to go on, and its new ticks arrive in one file. So a run that is repeated or
    was cut off neither repeats nor loses a tick. Only rows near the due ticks are read.
    """
    last = read_history(spark, history).agg(F.max("scheduled_time")).first()[0]
    first_tick = 1 if last is None else schedule.floor_index(last) + 1
    last_tick = min(schedule.ticks, schedule.floor_index(now))
    if last_tick < first_tick:
        return 0
    # One row per minute: a week is ten thousand.
    detailed_history(spark, values, schedule, first_tick, last_tick, threshold).coalesce(1).write.mode("append").parquet(history)
    return last_tick - first_tick + 1


def start_alert_history(
    clock: DataFrame,
    values: Callable[[], DataFrame],
    schedule: Schedule,
    history: str,
    checkpoint: str,
    every: str | None = "1 minute",
    threshold: int = 100,
) -> StreamingQuery:
    """Run the alert's ticks as the time in the stream ``clock`` (``now``) passes them, whether or not rows arrive.

    ``values`` returns the rows that have arrived so far. No tick runs before its time, even if rows are stamped in the
    future, and ticks missed while the job was stopped run when it starts again. Use :func:`wall_clock` but in replays.
    """

    def run(batch: DataFrame, _batch_id: int) -> None:
        now = batch.agg(F.max("now")).first()[0]
        if now is not None:
            run_due_ticks(batch.sparkSession, values(), schedule, history, now, threshold)

    writer = clock.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)
    return writer.start()
