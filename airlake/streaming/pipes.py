"""Incremental conform of landed rows, and its change-stream checks.

The consumer is a streaming query over the raw table. The initial build and
every later run are runs of the same query, so rows landed between the two
are conformed exactly once. A run with nothing new starts no batch and
writes nothing.

With each batch's observations (partition ``entry=observation``) the consumer
commits the names of the raw table's files it took (``entry=file``). Those
names are its cursor for anyone who asks what is pending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airlake.functions.dates import date_from_groups
from airlake.plans.flights import ENTRY, conform_flat, conform_snapshot, observation_schema
from airlake.plans.landing import LANDED_SCHEMA
from airlake.session import list_in_few_tasks, path_exists


def start_incremental_conform(
    spark: SparkSession,
    raw_table: str,
    target: str,
    checkpoint: str,
    every: str | None = "3 minutes",
    precise_position: bool = False,
    feed: str = "flat",
) -> StreamingQuery:
    """Conform raw rows appended since the last commit and append them to ``target``.

    ``every=None`` runs once over what is pending and stops. ``feed`` names
    the raw table's feed: ``flat`` or ``snapshot``.
    """
    list_in_few_tasks(spark)
    conform = {"flat": conform_flat, "snapshot": conform_snapshot}[feed]
    landed = spark.readStream.schema(LANDED_SCHEMA).parquet(raw_table)
    conformed = conform(landed.where(F.col("rejected_line").isNull()), precise_position)
    # One row per file taken, from its first row; this branch reads no column of the files.
    taken = landed.where(F.col("_metadata.row_index") == 0).select(F.col("_metadata.file_path").alias("filename"))
    blank = [F.lit(None).cast(f.dataType).alias(f.name) for f in observation_schema(precise_position) if f.name != "filename"]
    writer = (
        conformed.withColumn(ENTRY, F.lit("observation"))
        .unionByName(taken.select("filename", *blank, F.lit("file").alias(ENTRY)))
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .partitionBy(ENTRY)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)
    return writer.start()


def _file_key(path: Column) -> Column:
    """A file's date folder and name, which tell it apart within the raw table."""
    return F.regexp_extract(path, r"([^/]+/[^/]+)$", 1)


def pending(spark: SparkSession, raw_table: str, target: str) -> DataFrame:
    """``file`` and its ``record_dt`` for each raw file that the consumer has not committed yet; looking does not consume.

    Only the raw table's listing and the names of the files taken are read.
    """
    if not path_exists(spark, raw_table):
        return spark.createDataFrame([], "file string, record_dt date")
    files = spark.read.format("binaryFile").load(raw_table).select(_file_key(F.col("path")).alias("file"))
    if path_exists(spark, target):
        names = spark.read.schema(f"filename string, {ENTRY} string").parquet(target).where(F.col(ENTRY) == "file")
        files = files.join(names.select(_file_key(F.col("filename")).alias("file")), "file", "left_anti")
    return files.withColumn("record_dt", date_from_groups(F.col("file"), r"^record_dt=(\d{4})-(\d{2})-(\d{2})/"))


def pending_rows(spark: SparkSession, raw_table: str, target: str) -> DataFrame:
    """One row, ``pending_rows``: the raw rows in pending files.

    Rows are joined to the pending files by date and name, so days without pending files are not read.
    """
    waiting = pending(spark, raw_table, target)
    if not path_exists(spark, raw_table):
        return waiting.agg(F.count("file").alias("pending_rows"))
    landed = spark.read.schema(LANDED_SCHEMA).parquet(raw_table).where(F.col("rejected_line").isNull())
    rows = landed.select(_file_key(F.col("_metadata.file_path")).alias("file"), "record_dt")
    both = (rows["file"] == waiting["file"]) & rows["record_dt"].eqNullSafe(waiting["record_dt"])
    return rows.join(waiting, both, "left_semi").agg(F.count(F.lit(1)).alias("pending_rows"))


def has_data(spark: SparkSession, raw_table: str, target: str) -> bool:
    """The gate for a scheduled run: is any raw file pending?"""
    return not pending(spark, raw_table, target).isEmpty()


def run_if_pending(spark: SparkSession, raw_table: str, target: str, checkpoint: str, feed: str = "flat") -> bool:
    """One scheduled run: skip when nothing is pending, else conform what is. True if it ran."""
    if not has_data(spark, raw_table, target):
        return False
    query = start_incremental_conform(spark, raw_table, target, checkpoint, every=None, feed=feed)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return True
