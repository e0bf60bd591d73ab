"""Ready-made jobs over a folder of input tables, one per question.

Each function takes a session and the folder holding the input Parquet
tables (``<name>.parquet``) and returns the answer as a DataFrame. Jobs
that must write a table write it below the session's shared checkpoint
folder, in a folder of their own process (see :mod:`airlake.session`), so
they suit one-off questions. Long-lived pipelines, whose checkpoints and
outbox must outlive a process, call the plan functions with stable paths
of their own. Parameters are fixed here; the plan functions take any value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.operators.quality import untrimmed
from airlake.plans import alerts, costs, ownership, registry, weather
from airlake.plans.landing import arrival_lag
from airlake.plans.landing import path_date_mismatch as _path_date_mismatch
from airlake.session import lake_dir
from airlake.sources.csv_lines import numbered_lines_from_table
from airlake.sources.stage import FLAT_LAYOUT, SNAPSHOT_LAYOUT, Stage

# The alert watched over the monitored values: one tick a minute for a week.
ALERT_SCHEDULE = alerts.Schedule(origin=dt.datetime(2023, 3, 1), until=dt.datetime(2023, 3, 8))
ALERT_FAILURES = ((dt.datetime(2023, 3, 2, 10, 0), dt.datetime(2023, 3, 2, 10, 9)),)
ALERT_NAME = "monitored_alert"
ALERT_CHANNEL = "ops-alerts"
ALERT_BODY = "Monitored values over 100"

REGISTRY_TABLES = {
    "master": "registry_master_lines",
    "models": "registry_model_lines",
    "engines": "registry_engine_lines",
}


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def registry_lines(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {kind: numbered_lines_from_table(table(spark, tables_dir, name)) for kind, name in REGISTRY_TABLES.items()}


# Feed files: dates in paths.


def path_date_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    frames = []
    for name, layout in (("flat_feed", FLAT_LAYOUT), ("snapshot_feed", SNAPSHOT_LAYOUT)):
        files = table(spark, tables_dir, name).select(F.col("path").alias("name"), "modified_at")
        frames.append(_path_date_mismatch(files, Stage("", layout)))
    return frames[0].unionByName(frames[1])


def feed_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    frames = []
    for name, layout in (("flat_feed", FLAT_LAYOUT), ("snapshot_feed", SNAPSHOT_LAYOUT)):
        files = table(spark, tables_dir, name).select(F.col("path").alias("name"), "modified_at")
        frames.append(arrival_lag(files, Stage("", layout)))
    return frames[0].unionByName(frames[1])


# Registry.


def _load_registry(spark: SparkSession, tables_dir: str, kinds) -> dict[str, DataFrame]:
    """Parse each registry file once and replace its table; return the written frames.

    As after any load that replaces a table, frames from earlier calls must be
    read before the next one.
    """
    root = lake_dir(spark, tables_dir, "registry")
    lines = registry_lines(spark, tables_dir)
    out = {}
    for kind in kinds:
        registry.checked_registry_file(lines[kind], kind).write.mode("overwrite").parquet(f"{root}/{kind}")
        out[kind] = spark.read.parquet(f"{root}/{kind}")
    return out


def _registry_tables(spark: SparkSession, tables_dir: str) -> dict[str, tuple[DataFrame, DataFrame]]:
    checked = _load_registry(spark, tables_dir, registry.REGISTRY_FILES)
    return {
        kind: (registry.registry_rows(frame, kind), registry.registry_rejects(frame, kind))
        for kind, frame in checked.items()
    }


def _load_one(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    return registry.registry_rows(_load_registry(spark, tables_dir, [kind])[kind], kind)


def load_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_one(spark, tables_dir, "master")


def owner_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ownership.owner_groups(load_master(spark, tables_dir))


def load_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_one(spark, tables_dir, "models")


def load_engines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_one(spark, tables_dir, "engines")


def load_check_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return untrimmed(load_master(spark, tables_dir), "mode_s_hex_code")


def registry_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    loaded = _registry_tables(spark, tables_dir)
    frames = [rejected for _, rejected in loaded.values()]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def registry_field_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.field_audit(registry_lines(spark, tables_dir))


def registry_unmatched_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    loaded = _registry_tables(spark, tables_dir)
    return registry.unmatched_codes(loaded["master"][0], loaded["models"][0], loaded["engines"][0])


def registry_reused_hex(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.reused_hex_codes(load_master(spark, tables_dir))


# Costs.


def _metering(spark: SparkSession, tables_dir: str) -> DataFrame:
    return costs.metering(table(spark, tables_dir, "warehouse_metering"), table(spark, tables_dir, "service_metering"))


def metering_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metering(spark, tables_dir)


def monthly_compute_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return costs.compute_cost(_metering(spark, tables_dir))


def monthly_cost_by_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return costs.cost_by_warehouse(_metering(spark, tables_dir))


def daily_storage_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return costs.daily_storage(table(spark, tables_dir, "storage_usage"))


def monthly_storage_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return costs.storage_cost(daily_storage_cost(spark, tables_dir))


def budget_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return costs.budget_report(monthly_compute_cost(spark, tables_dir), monthly_storage_cost(spark, tables_dir))


def budget_report_all_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return costs.budget_report(
        monthly_compute_cost(spark, tables_dir), monthly_storage_cost(spark, tables_dir), keep_partial_months=True
    )


# Weather.


def weather_march(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.march_temperatures(table(spark, tables_dir, "weather_history"), "ZQ 1AB", "US", as_of="2024-06-01")


# Alerts.


def _values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "monitored_values")


def alert_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.evaluate(spark, _values(spark, tables_dir), ALERT_SCHEDULE)


def alert_evaluate_right_closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.evaluate(spark, _values(spark, tables_dir), ALERT_SCHEDULE, closed="right")


def alert_evaluate_with_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    schedule = alerts.Schedule(ALERT_SCHEDULE.origin, ALERT_SCHEDULE.until, failed=ALERT_FAILURES)
    return alerts.evaluate(spark, _values(spark, tables_dir), schedule)


def alert_condition_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.condition_holds(_values(spark, tables_dir), "2023-03-03 12:00:00", "2023-03-03 12:01:00")


def alert_history_recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.history_window(
        spark, _values(spark, tables_dir), ALERT_SCHEDULE, as_of="2023-03-08 00:00:00", span=dt.timedelta(hours=1)
    )


def alert_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.daily_summary(alert_evaluate_with_failures(spark, tables_dir))


def alert_missed_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.missed_late_rows(_values(spark, tables_dir), ALERT_SCHEDULE)


def notification_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append triggered ticks to the outbox; running it again adds nothing."""
    outbox = lake_dir(spark, tables_dir, "outbox")
    history = alert_evaluate(spark, tables_dir)
    triggered = history.where(F.col("state") == F.lit(alerts.TRIGGERED))
    alerts.append_outbox(spark, alerts.outbox_rows(triggered, ALERT_NAME, ALERT_CHANNEL, ALERT_BODY), outbox)
    return alerts.read_outbox(spark, outbox)
