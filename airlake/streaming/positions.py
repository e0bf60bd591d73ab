"""Every aircraft's latest position, kept up to date while feed files land.

One stream reads both raw tables. Its state holds the latest observation of each aircraft, so it grows with the
fleet, not with the observations, and the checkpoint brings it back after a stop. Whenever new rows
have landed, the whole position table is written anew as a version and then made current (see
:mod:`airlake.sources.versions`). A batch that is repeated after a failure gives the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airlake.operators.joins import normalized_code
from airlake.plans.flights import conform_flat, conform_snapshot, owners_by_code
from airlake.plans.landing import LANDED_SCHEMA
from airlake.session import ensure_folder, list_in_few_tasks
from airlake.sources.versions import Versions

POSITION_COLUMNS = ["record_ts", "aircraft_lat", "aircraft_lon", "aircraft_alt_baro", "aircraft_flight", "filename"]
POSITIONS_SCHEMA = (
    "hex string, record_ts timestamp_ntz, aircraft_lat double, aircraft_lon double, aircraft_alt_baro bigint, "
    "aircraft_flight string, filename string, owners array<string>"
)
# What decides between observations of one aircraft: the latest time, then the last in lineage.
_ORDER = ["record_ts", "filename", "file_row_number", "element"]


def latest_positions(flat_raw: DataFrame, snapshot_raw: DataFrame) -> DataFrame:
    """``hex`` and the latest observation with a position of each aircraft, from batch or streaming raw rows.

    A greatest struct is an ordinary aggregate: each task keeps one row per aircraft before the shuffle, so
    one with a large share of all observations costs no more than others.
    """
    flat = conform_flat(flat_raw, precise_position=True).withColumn("element", F.lit(0))
    observations = flat.unionByName(conform_snapshot(snapshot_raw, precise_position=True, with_element=True))
    placed = observations.dropna(subset=["aircraft_hex", "record_ts", "aircraft_lat", "aircraft_lon"])
    values = [c for c in POSITION_COLUMNS if c not in _ORDER]
    latest = placed.groupBy(normalized_code(F.col("aircraft_hex")).alias("hex")).agg(F.max(F.struct(*_ORDER, *values)).alias("last"))
    return latest.select("hex", *(f"last.{c}" for c in POSITION_COLUMNS))


def with_owners(positions: DataFrame, master: DataFrame) -> DataFrame:
    """Add ``owners``, the names registered for each aircraft; empty if there are none."""
    joined = positions.join(owners_by_code(master), "hex", "left")
    return joined.withColumn("owners", F.coalesce("owners", F.array().cast("array<string>")))


def start_position_table(
    spark: SparkSession,
    raw_tables: dict[str, str],
    master: Callable[[], DataFrame],
    table: str,
    checkpoint: str,
    every: str | None = "1 minute",
) -> StreamingQuery:
    """Keep the position table at ``table`` up to date every ``every``; ``None`` takes in what has landed and stops.

    ``raw_tables`` names the landed tables of the feeds ``flat`` and ``snapshot``. ``master`` is called for each update, so a
    registry that is loaded while the stream runs counts from then on. A table belongs to one checkpoint.
    """
    list_in_few_tasks(spark)
    raw = {}
    for feed, path in raw_tables.items():
        ensure_folder(spark, path)
        raw[feed] = spark.readStream.schema(LANDED_SCHEMA).parquet(path).where(F.col("rejected_line").isNull())
    versions = Versions(spark, table)

    def replace(positions: DataFrame, batch: int) -> None:
        if batch > versions.last_number():
            folder = versions.new_folder(batch)
            with_owners(positions, master()).write.parquet(folder)
            versions.publish(folder)

    latest = latest_positions(raw["flat"], raw["snapshot"])
    writer = latest.writeStream.outputMode("complete").foreachBatch(replace).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)
    return writer.start()


def read_positions(spark: SparkSession, table: str) -> DataFrame:
    """The current position table; empty before the first update."""
    current = Versions(spark, table).current()
    return spark.createDataFrame([], POSITIONS_SCHEMA) if current is None else spark.read.schema(POSITIONS_SCHEMA).parquet(current)
