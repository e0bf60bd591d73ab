"""How many distinct aircraft were active in any period, from daily summaries instead of observations.

A summary is a HyperLogLog sketch of the aircraft seen on one day. Sketches of any days can be combined, and adding an
observation twice changes nothing. So new observations only append sketches for the days on which they fall, late
and repeated ones included, and a question about any period reads a few kilobytes a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake.operators.joins import normalized_code

# Sketches of 2^14 registers: a standard error of 0.8 %, in 16 KB at most.
SKETCH_BITS = 14
PERIODS = (1, 7, 30, 365)


def add_daily_sketches(observations: DataFrame, table: str, bits: int = SKETCH_BITS) -> None:
    """Append one sketch for each day on which ``observations`` fall to the table of daily summaries.

    Observations without a time or a hex code don't count. Each task sketches its own rows, so neither a busy day nor a hot
    aircraft gathers in one place.
    """
    seen = observations.where(F.col("aircraft_hex").isNotNull() & F.col("record_ts").isNotNull())
    code = normalized_code(F.col("aircraft_hex"))
    daily = seen.groupBy(F.to_date("record_ts").alias("day")).agg(F.hll_sketch_agg(code, F.lit(bits)).alias("sketch"))
    daily.write.mode("append").parquet(table)


def rolling_active(spark: SparkSession, table: str, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Per day with observations: ``active_<n>d``, the estimated distinct aircraft of the ``n`` calendar days up to it."""
    daily = spark.read.parquet(table).groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch"))
    # One row a day: centuries fit in one task.
    days = Window.orderBy(F.unix_date("day"))

    def active(n: int):
        return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(days.rangeBetween(1 - n, 0))).cast("double").alias(f"active_{n}d")

    return daily.select("day", *map(active, periods))
