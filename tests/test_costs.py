"""The cost report on the worked example (made-up metering and storage rows)."""

import datetime as dt
from decimal import Decimal

from airlake.plans import costs

TIB = 1024**4
WAREHOUSE = "start_time timestamp_ntz, end_time timestamp_ntz, warehouse_id bigint, warehouse_name string, credits_used decimal(38,9), credits_used_compute decimal(38,9), credits_used_cloud_services decimal(38,9)"
SERVICE = "service string, start_time timestamp_ntz, end_time timestamp_ntz, object_name string, credits_used decimal(38,9)"


def _hour(day):
    start = dt.datetime.fromisoformat(day)
    return start, start + dt.timedelta(hours=1)


def _inputs(spark):
    warehouse = spark.createDataFrame(
        [(*_hour(d), 1, "WH", Decimal(c), Decimal(c), Decimal(0)) for d, c in
         [("2022-12-31", 99), ("2023-01-10", 10), ("2023-01-20", 5), ("2023-02-05", 20), ("2023-03-01", 4)]],
        WAREHOUSE,
    )
    services = spark.createDataFrame(
        [
            ("PIPE", *_hour("2023-01-10"), "P1", Decimal("0.5")),
            ("PIPE", *_hour("2023-01-10"), "P2", Decimal("0.5")),
            ("CLUSTERING", *_hour("2023-02-05"), "T", Decimal(2)),
            ("VIEW_REFRESH", *_hour("2023-02-06"), "V", Decimal(1)),
        ],
        SERVICE,
    )
    half = TIB // 2
    storage = spark.createDataFrame(
        [
            (dt.date(2023, 1, 1), TIB, 0, half),
            (dt.date(2023, 1, 2), 2 * TIB, half, 0),
            (dt.date(2023, 2, 1), TIB, 549_755_813, 549_755_813),
        ],
        "usage_date date, storage_bytes bigint, failsafe_bytes bigint, stage_bytes bigint",
    )
    return warehouse, services, storage


def test_budget_report_worked_example(spark):
    warehouse, services, storage = _inputs(spark)
    metered = costs.metering(warehouse, services)
    assert metered.where("warehouse_name = 'SNOWPIPE_SERVICE'").first().credits_used == Decimal("1.000000000")
    report = costs.budget_report(
        costs.compute_cost(metered), costs.storage_cost(costs.daily_storage(storage))
    ).collect()
    got = [(str(r.month), r.compute_costs, r.avg_storage_costs, r.total_monthly_cost, r.running_total, r.amount_remaining) for r in report]
    assert got == [("2023-01-01", 48.0, 46.0, 94.0, 94.0, 306.0), ("2023-02-01", 69.0, 23.0, 92.0, 186.0, 214.0)]


def test_rounding_before_adding_and_partial_months(spark):
    warehouse, services, storage = _inputs(spark)
    daily = {r.usage_date: r for r in costs.daily_storage(storage).collect()}
    feb = daily[dt.date(2023, 2, 1)]
    assert (feb.failsafe_storage_tb, feb.total_storage_tb, feb.storage_spend) == (Decimal("0.000"), Decimal("1.000"), Decimal("23.00"))
    report = costs.budget_report(
        costs.compute_cost(costs.metering(warehouse, services)),
        costs.storage_cost(costs.daily_storage(storage)),
        keep_partial_months=True,
    ).collect()
    march = report[-1]
    assert (str(march.month), march.compute_costs, march.avg_storage_costs, march.running_total) == ("2023-03-01", 12.0, None, 198.0)
