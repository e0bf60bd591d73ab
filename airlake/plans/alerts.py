"""Threshold alerts: test a condition once per tick and keep a history.

A tick at time t covers the interval from the previous successful tick (or
the origin) to t. By default both ends are included, so a row stamped
exactly on a tick counts for two ticks; ``closed='right'`` opens the
interval at its start. A row counts for tick t only if it had arrived by t
(``inserted_at <= t``), so a row that arrives after its ticks ran never
alerts.

Rows are assigned to ticks by arithmetic on their timestamp, not by a range
join: each row yields its one or two candidate ticks, failed ticks map to
the next successful one, and one aggregation by tick finds the triggered
ones. The tick list itself comes from the schedule, not from the data.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.functions.dates import as_datetime, micros_between, ntz_literal
from airlake.session import path_exists

TRIGGERED, CONDITION_FALSE, FAILED = "TRIGGERED", "CONDITION_FALSE", "FAILED"


@dataclass(frozen=True)
class Schedule:
    """Ticks at ``origin + k * period`` for k = 1 .. n, the last at or before ``until``.

    ``failed`` lists inclusive ranges of tick times that failed.
    """

    origin: dt.datetime
    until: dt.datetime
    period: dt.timedelta = dt.timedelta(minutes=1)
    failed: tuple[tuple[dt.datetime, dt.datetime], ...] = field(default=())

    @property
    def period_us(self) -> int:
        return self.period // dt.timedelta(microseconds=1)

    @property
    def ticks(self) -> int:
        return (self.until - self.origin) // self.period

    def floor_index(self, when: dt.datetime) -> int:
        """The last tick index at or before ``when`` (exact integer arithmetic)."""
        return (when - self.origin) // self.period

    def ceil_index(self, when: dt.datetime) -> int:
        """The first tick index at or after ``when``."""
        return -((self.origin - when) // self.period)

    def tick_time(self, k: int) -> dt.datetime:
        return self.origin + k * self.period

    def failed_ranges(self) -> list[tuple[int, int]]:
        """Failed ticks as merged inclusive index ranges."""
        spans = []
        for start, end in self.failed:
            first = max(1, self.ceil_index(as_datetime(start)))
            last = min(self.ticks, self.floor_index(as_datetime(end)))
            if first <= last:
                spans.append((first, last))
        spans.sort()
        merged: list[tuple[int, int]] = []
        for first, last in spans:
            if merged and first <= merged[-1][1] + 1:
                merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
            else:
                merged.append((first, last))
        return merged

    def origin_epoch_us(self) -> int:
        return calendar.timegm(self.origin.timetuple()) * 1_000_000 + self.origin.microsecond


def _offset_us(schedule: Schedule, ts: Column) -> Column:
    return micros_between(ntz_literal(schedule.origin), ts)


def _ceil_ticks(offset: Column, period_us: int) -> Column:
    """``ceil(offset / period)`` for a non-negative offset, in exact integer arithmetic.

    ``offset - offset mod period`` is an exact multiple of the period, so its
    quotient is an exact integer.
    """
    period = F.lit(period_us)
    remainder = F.pmod(offset, period)
    whole = ((offset - remainder) / period).cast("bigint")
    return whole + (remainder != 0).cast("bigint")


def _next_success(schedule: Schedule, k: Column) -> Column:
    """The first successful tick at or after tick ``k``."""
    out = k
    for first, last in reversed(schedule.failed_ranges()):
        out = F.when(k.between(first, last), F.lit(last + 1)).otherwise(out)
    return out


def _candidate_ticks(schedule: Schedule, ts: Column, closed: str) -> Column:
    """The tick indices whose interval holds ``ts`` (before failures are applied).

    Callers keep only rows at or after the origin, so offsets are never negative.
    """
    offset = _offset_us(schedule, ts)
    period = F.lit(schedule.period_us)
    k = _ceil_ticks(offset, schedule.period_us)
    if closed == "both":
        on_tick = F.pmod(offset, period) == 0
        return F.when(on_tick, F.array(k, k + 1)).otherwise(F.array(k))
    if closed == "right":
        return F.array(k)
    raise ValueError("closed must be 'both' or 'right'")


def counting_rows(
    values: DataFrame,
    schedule: Schedule,
    threshold: int = 100,
    closed: str = "both",
    value: str = "value",
    ts: str = "record_timestamp",
    inserted: str | None = "inserted_at",
    first_tick: int = 1,
    last_tick: int | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``tick``, and the columns ``keep``, for every (row, tick) pair where the row makes the tick trigger."""
    last_tick = schedule.ticks if last_tick is None else last_tick
    lower = schedule.tick_time(first_tick - 1)
    for start, end in schedule.failed_ranges():
        if start <= first_tick - 1 <= end:
            lower = schedule.tick_time(start - 1)
    # Only rows that can reach the ticks asked for; these bounds reach the scan.
    rows = values.where(
        (F.col(value) > F.lit(threshold))
        & (F.col(ts) >= ntz_literal(lower))
        & (F.col(ts) <= ntz_literal(schedule.tick_time(last_tick)))
    )
    ticks = F.transform(_candidate_ticks(schedule, F.col(ts), closed), lambda k: _next_success(schedule, k))
    exploded = rows.select(F.explode(F.array_distinct(ticks)).alias("tick"), *dict.fromkeys([*keep, *([inserted] if inserted else [])]))
    exploded = exploded.where(F.col("tick").between(first_tick, last_tick))
    if inserted:
        arrived = _offset_us(schedule, F.col(inserted)) <= F.col("tick") * F.lit(schedule.period_us)
        exploded = exploded.where(arrived)
    return exploded.select("tick", *keep)


def tick_frame(spark: SparkSession, schedule: Schedule, first_tick: int = 1, last_tick: int | None = None) -> DataFrame:
    """``tick, scheduled_time, failed`` for the ticks asked for."""
    last_tick = schedule.ticks if last_tick is None else last_tick
    ticks = spark.range(first_tick, last_tick + 1).withColumnRenamed("id", "tick")
    failed = F.lit(False)
    for first, last in schedule.failed_ranges():
        failed = failed | F.col("tick").between(first, last)
    scheduled = F.timestamp_add("MICROSECOND", F.col("tick") * F.lit(schedule.period_us), ntz_literal(schedule.origin))
    return ticks.select("tick", scheduled.alias("scheduled_time"), failed.alias("failed"))


def evaluate(
    spark: SparkSession,
    values: DataFrame,
    schedule: Schedule,
    threshold: int = 100,
    closed: str = "both",
    first_tick: int = 1,
    last_tick: int | None = None,
    **columns: str,
) -> DataFrame:
    """One history row per tick: ``scheduled_time, state``."""
    triggered = (
        counting_rows(values, schedule, threshold, closed, first_tick=first_tick, last_tick=last_tick, **columns)
        .groupBy("tick")
        .agg(F.lit(True).alias("hit"))
    )
    ticks = tick_frame(spark, schedule, first_tick, last_tick)
    state = (
        F.when(F.col("failed"), F.lit(FAILED))
        .when(F.col("hit"), F.lit(TRIGGERED))
        .otherwise(F.lit(CONDITION_FALSE))
    )
    return ticks.join(triggered, "tick", "left").select("scheduled_time", state.alias("state"))


def detailed_history(
    spark: SparkSession, values: DataFrame, schedule: Schedule, first_tick: int, last_tick: int, threshold: int = 100
) -> DataFrame:
    """``scheduled_time, state, covers_from, values_over`` for the ticks from ``first_tick`` to ``last_tick``.

    ``covers_from`` is where the tick's interval starts, and ``values_over`` how many distinct ids trigger it; both are
    NULL for a failed tick.
    """
    hits = counting_rows(values, schedule, threshold, first_tick=first_tick, last_tick=last_tick, keep=("id",))
    over = hits.groupBy("tick").agg(F.count_distinct("id").alias("over"))
    before = F.col("tick") - 1
    for first, last in schedule.failed_ranges():
        before = F.when((F.col("tick") - 1).between(first, last), F.lit(first - 1)).otherwise(before)
    start = F.timestamp_add("MICROSECOND", before * F.lit(schedule.period_us), ntz_literal(schedule.origin))
    state = F.when(F.col("failed"), FAILED).when(F.col("over") > 0, TRIGGERED).otherwise(CONDITION_FALSE)
    return tick_frame(spark, schedule, first_tick, last_tick).join(over, "tick", "left").select(
        "scheduled_time",
        state.alias("state"),
        F.when(~F.col("failed"), start).alias("covers_from"),
        F.when(~F.col("failed"), F.coalesce("over", F.lit(0))).alias("values_over"),
    )


def daily_summary(history: DataFrame) -> DataFrame:
    """Per day of the schedule: ticks, and how many triggered, stayed quiet or failed."""
    state = F.col("state")
    return history.groupBy(F.to_date("scheduled_time").alias("day")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count_if(state == F.lit(TRIGGERED)).alias("triggered"),
        F.count_if(state == F.lit(CONDITION_FALSE)).alias("quiet"),
        F.count_if(state == F.lit(FAILED)).alias("failed"),
    )


def history_window(
    spark: SparkSession, values: DataFrame, schedule: Schedule, as_of: dt.datetime | str, span: dt.timedelta, **kw
) -> DataFrame:
    """The history of the ticks from ``as_of - span`` to ``as_of``, newest first.

    Only those ticks are evaluated, so only rows near them are read.
    """
    as_of = as_datetime(as_of)
    first = max(1, schedule.ceil_index(as_of - span))
    last = min(schedule.ticks, schedule.floor_index(as_of))
    return evaluate(spark, values, schedule, first_tick=first, last_tick=last, **kw).orderBy(F.col("scheduled_time").desc())


def condition_holds(
    values: DataFrame,
    start: dt.datetime | str,
    end: dt.datetime | str,
    threshold: int = 100,
    value: str = "value",
    ts: str = "record_timestamp",
) -> DataFrame:
    """One row, ``triggered``: does any row over the threshold lie in [start, end]?

    The scan stops at the first such row.
    """
    hits = values.where(
        (F.col(value) > F.lit(threshold)) & F.col(ts).between(ntz_literal(start), ntz_literal(end))
    ).limit(1)
    return hits.agg((F.count(F.lit(1)) > 0).alias("triggered"))


def missed_late_rows(
    values: DataFrame,
    schedule: Schedule,
    threshold: int = 100,
    value: str = "value",
    ts: str = "record_timestamp",
    inserted: str = "inserted_at",
) -> DataFrame:
    """Rows over the threshold that arrived after every tick covering their timestamp."""
    rows = values.where(
        (F.col(value) > F.lit(threshold))
        & F.col(ts).between(ntz_literal(schedule.origin), ntz_literal(schedule.tick_time(schedule.ticks)))
    )
    offset = _offset_us(schedule, F.col(ts))
    period = F.lit(schedule.period_us)
    k = _ceil_ticks(offset, schedule.period_us)
    last_cover = F.least(F.when(F.pmod(offset, period) == 0, k + 1).otherwise(k), F.lit(schedule.ticks))
    missed = _offset_us(schedule, F.col(inserted)) > last_cover * period
    return rows.where(missed).select("id", value, ts, inserted)


# Content types a notification can carry.
CONTENT_TYPES = ("text/plain", "text/html", "application/json")


def notification(content_type: str, body: Column) -> Column:
    """A JSON envelope whose one key is the content type and whose value is the body."""
    if content_type not in CONTENT_TYPES:
        raise ValueError(f"content_type must be one of {CONTENT_TYPES}")
    return F.to_json(F.create_map(F.lit(content_type), body))


def outbox_rows(
    triggered: DataFrame, alert_name: str, channel: str, body: str, content_type: str = "text/plain"
) -> DataFrame:
    """Outbox rows for triggered ticks (a frame with ``scheduled_time``)."""
    return triggered.select(
        F.lit(alert_name).alias("alert_name"),
        "scheduled_time",
        F.lit(channel).alias("channel"),
        F.lit(content_type).alias("content_type"),
        notification(content_type, F.lit(body)).alias("payload"),
    )


def append_outbox(spark: SparkSession, rows: DataFrame, outbox_path: str) -> None:
    """Append rows whose ``(alert_name, scheduled_time)`` is not yet in the outbox.

    Replaying the same ticks therefore adds nothing. The outbox is partitioned
    by ``day``, and only the days of ``rows`` are read. Delivery is left to a
    reader of the outbox.
    """
    fresh = rows.dropDuplicates(["alert_name", "scheduled_time"]).withColumn("day", F.to_date("scheduled_time"))
    if path_exists(spark, outbox_path):
        first, last = fresh.agg(F.min("day"), F.max("day")).first()
        if first is None:
            return
        sent = spark.read.parquet(outbox_path).where(F.col("day").between(F.lit(first), F.lit(last)))
        fresh = fresh.join(sent.select("alert_name", "scheduled_time"), ["alert_name", "scheduled_time"], "left_anti")
    fresh.write.mode("append").partitionBy("day").parquet(outbox_path)


def read_outbox(spark: SparkSession, outbox_path: str) -> DataFrame:
    return spark.read.parquet(outbox_path).drop("day")
