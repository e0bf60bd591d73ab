"""Monthly compute and storage cost against a budget.

Money stays in decimals until the report's final columns. Products are
taken at a precision with room to spare, because Spark lowers the scale of
a decimal product that would exceed 38 digits.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from airlake.functions.dates import as_date, month_start

CREDITS = "decimal(38,9)"

# Labels the cost report gives each background service in place of a warehouse name.
SERVICE_LABELS = {
    "PIPE": "SNOWPIPE_SERVICE",
    "CLUSTERING": "AUTOMATIC_CLUSTERING",
    "VIEW_REFRESH": "MVIEW_REFRESH",
}

BYTES_PER_TIB = 1024**4


def _money(value: Column, price: Decimal | int | float) -> Column:
    """``value * price`` exactly, as decimal(38,9)."""
    return (value.cast("decimal(28,9)") * F.lit(Decimal(str(price)))).cast(CREDITS)


def metering(warehouse: DataFrame, services: DataFrame) -> DataFrame:
    """Warehouse hours as they are, plus one row per service and interval.

    Service credits are summed per interval (the sum of a decimal column is
    exact); their warehouse id and compute split are NULL. A service
    without a label goes by its own name.
    """
    label = None
    for service, name in SERVICE_LABELS.items():
        test = F.col("service") == F.lit(service)
        label = F.when(test, F.lit(name)) if label is None else label.when(test, F.lit(name))
    summed = (
        services.withColumn("warehouse_name", label.otherwise(F.col("service")))
        .groupBy("service", "start_time", "end_time", "warehouse_name")
        .agg(F.sum("credits_used").alias("credits_used"))
    )
    empty = F.lit(None).cast(CREDITS)
    service_rows = summed.select(
        "start_time",
        "end_time",
        F.lit(None).cast("bigint").alias("warehouse_id"),
        "warehouse_name",
        F.col("credits_used").cast(CREDITS).alias("credits_used"),
        empty.alias("credits_used_compute"),
        empty.alias("credits_used_cloud_services"),
    )
    warehouse_rows = warehouse.select(
        "start_time",
        "end_time",
        F.col("warehouse_id").cast("bigint"),
        "warehouse_name",
        *[F.col(c).cast(CREDITS).alias(c) for c in ("credits_used", "credits_used_compute", "credits_used_cloud_services")],
    )
    return warehouse_rows.unionByName(service_rows)


def _since(column: str, since: dt.date | str | None) -> Column:
    if since is None:
        return F.lit(True)
    return F.col(column) >= F.lit(as_date(since))


def compute_cost(metered: DataFrame, price: Decimal | int = 3, since: dt.date | str | None = "2023-01-01") -> DataFrame:
    """Credits and their cost per calendar month of ``start_time``, from ``since`` on."""
    monthly = (
        metered.withColumn("month", month_start(F.col("start_time")))
        .where(_since("month", since))
        .groupBy("month")
        .agg(F.sum("credits_used").cast(CREDITS).alias("total_credits"))
    )
    return monthly.withColumn("total_compute_costs", _money(F.col("total_credits"), price))


def cost_by_warehouse(metered: DataFrame, price: Decimal | int = 3, since: dt.date | str | None = "2023-01-01") -> DataFrame:
    monthly = (
        metered.withColumn("month", month_start(F.col("start_time")))
        .where(_since("month", since))
        .groupBy("month", "warehouse_name")
        .agg(F.sum("credits_used").cast(CREDITS).alias("credits"))
    )
    return monthly.withColumn("cost", _money(F.col("credits"), price))


def _tib(bytes_column: str) -> Column:
    """Bytes to TiB rounded half away from zero to 3 places.

    The division keeps 18 places: an integer byte count lies at least about
    1e-15 from any rounding midpoint, so rounding its quotient is exact.
    """
    quotient = F.col(bytes_column).cast("decimal(24,4)") / F.lit(Decimal(BYTES_PER_TIB))
    return F.round(quotient, 3).cast("decimal(38,3)")


def _spend(tib: Column, price: Decimal | int) -> Column:
    return F.round(tib.cast("decimal(30,3)") * F.lit(Decimal(str(price))), 2).cast("decimal(38,2)")


def daily_storage(usage: DataFrame, price: Decimal | int = 23) -> DataFrame:
    """Per day: each kind of storage in TiB, rounded before adding, and its spend."""
    sized = usage.select(
        "usage_date",
        _tib("storage_bytes").alias("db_storage_tb"),
        _tib("failsafe_bytes").alias("failsafe_storage_tb"),
        _tib("stage_bytes").alias("stage_storage_tb"),
    )
    total = (F.col("db_storage_tb") + F.col("failsafe_storage_tb") + F.col("stage_storage_tb")).cast("decimal(38,3)")
    sized = sized.withColumn("total_storage_tb", total)
    return sized.select(
        "usage_date",
        "db_storage_tb",
        "failsafe_storage_tb",
        "stage_storage_tb",
        "total_storage_tb",
        _spend(F.col("db_storage_tb"), price).alias("db_storage_spend"),
        _spend(F.col("failsafe_storage_tb"), price).alias("failsafe_storage_spend"),
        _spend(F.col("stage_storage_tb"), price).alias("stage_storage_spend"),
        _spend(F.col("total_storage_tb"), price).alias("storage_spend"),
    )


def storage_cost(daily: DataFrame, price: float = 23, since: dt.date | str | None = "2023-01-01") -> DataFrame:
    """Mean daily TiB per month (days absent from the table do not count) and its cost, unrounded."""
    monthly = (
        daily.withColumn("month", month_start(F.col("usage_date")))
        .where(_since("month", since))
        .groupBy("month")
        # The exact decimal sum over the count; Spark's decimal avg would round to 7 places first.
        .agg((F.sum("total_storage_tb").cast("double") / F.count("total_storage_tb")).alias("avg_storage"))
    )
    return monthly.withColumn("avg_storage_cost", F.col("avg_storage") * F.lit(float(price)))


def budget_report(
    compute: DataFrame, storage: DataFrame, budget: float = 400, keep_partial_months: bool = False
) -> DataFrame:
    """Monthly cost, running total and budget left, in month order.

    By default a month needs both compute and storage; with
    ``keep_partial_months`` a missing side counts as 0 and its column stays
    NULL. The running total is a window over one row per month, so it sees
    a handful of rows however large the inputs are.
    """
    c = compute.select("month", F.col("total_compute_costs").cast("double").alias("compute_costs"))
    s = storage.select("month", F.col("avg_storage_cost").alias("avg_storage_costs"))
    joined = c.join(s, "month", "full" if keep_partial_months else "inner")
    total = F.coalesce(F.col("compute_costs"), F.lit(0.0)) + F.coalesce(F.col("avg_storage_costs"), F.lit(0.0))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        joined.withColumn("total_monthly_cost", total)
        .withColumn("running_total", F.sum("total_monthly_cost").over(running))
        .withColumn("amount_remaining", F.lit(float(budget)) - F.col("running_total"))
        .select("month", "compute_costs", "avg_storage_costs", "total_monthly_cost", "running_total", "amount_remaining")
        .orderBy("month")
    )
