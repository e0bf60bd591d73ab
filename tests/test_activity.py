"""Observations here are made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from airlake.plans.activity import add_daily_sketches, rolling_active
from airlake.plans.flights import read_observations, write_clustered
from tests.test_positions_and_legs import _observations

DAY = dt.datetime(2021, 3, 1)


def test_rolling_estimates_lie_within_five_percent(spark, workdir):
    pick = random.Random(1)
    parts = [[], []]
    for day in [*range(40), 43, 60, 200, 600]:
        for _ in range(pick.choice([1, 40, 900])):
            code = pick.choice(["a%04d", "A%04d ", "~a%04d"]) % pick.randrange(4000)
            parts[pick.randrange(2)].append((code, DAY + dt.timedelta(days=day, seconds=pick.randrange(86400)), 1, None))
    parts[0] += [(None, DAY, 1, None), ("x", None, 1, None)]
    table = f"{workdir}/summaries"
    for part in (*parts, parts[0]):  # one part is added twice
        add_daily_sketches(_observations(spark, part), table)
    seen = {}
    for code, ts, *_ in parts[0] + parts[1]:
        if code and ts:
            seen.setdefault(ts.date(), set()).add(code.strip().upper())
    rows = {r["day"]: r for r in rolling_active(spark, table).collect()}
    assert set(rows) == set(seen)
    for day, row in rows.items():
        for n in (1, 7, 30, 365):
            exact = len(set().union(*(codes for d, codes in seen.items() if dt.timedelta(0) <= day - d < dt.timedelta(days=n))))
            assert abs(row[f"active_{n}d"] - exact) <= 0.05 * exact


def _rows_scanned(df):
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_a_lookup_reads_only_row_groups_that_hold_the_aircraft(spark, workdir):
    # Twenty thousand aircraft, each seen ten times within an hour.
    codes = spark.range(200_000).select(
        F.hex(F.xxhash64(F.floor(F.col("id") / 10))).alias("aircraft_hex"),
        F.timestamp_add("SECOND", F.floor(F.col("id") / 10) + F.col("id") % 10 * 360, F.lit(DAY).cast("timestamp_ntz")).alias("record_ts"),
    )
    table = codes.select("*", F.lit("f").alias("filename"), F.col("aircraft_hex").alias("aircraft_flight"), F.monotonically_increasing_id().alias("file_row_number"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "40"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        write_clustered(table, f"{workdir}/observations")
        code = codes.offset(90_000).first()[0]
        found = read_observations(spark, [f"{workdir}/observations"]).where(F.col("aircraft_hex") == code).select("record_ts")
        assert found.count() == 10
        assert _rows_scanned(found) <= 200_000 * 0.3
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
