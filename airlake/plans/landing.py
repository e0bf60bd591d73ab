"""Land feed files once each into a raw table with file and row lineage.

The raw table keeps ``filename, file_row_number, record_dt, v``: where a
document came from, the date it is filed under and the untouched JSON as a
VARIANT. Lines that are not exactly one JSON value are kept in the same
table with ``v`` NULL and the text in ``rejected_line`` (a rescued-data
column), so one pass over the files serves both the raw rows and the
quarantine, and both are committed together.

Bulk and continuous landing are the same checkpointed file-source to
file-sink query: a bulk load is a run with ``availableNow``, a pipe is a run
with a processing-time trigger. The checkpoint records which files were
taken, so a rerun adds nothing and later runs add only new files, whatever
their modification time. The table is partitioned by ``record_dt``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from airlake.functions.variant import json_epoch_timestamp, parse_json_strict
from airlake.session import path_exists
from airlake.sources.stage import Stage, number_lines, read_whole_files

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("filename", T.StringType()),
        T.StructField("file_row_number", T.LongType()),
        T.StructField("v", T.VariantType()),
        T.StructField("rejected_line", T.StringType()),
        T.StructField("record_dt", T.DateType()),
    ]
)

RECORD_DATES = ("path", "modified")

# Files per landing micro-batch: about 10 GB of feed files of usual size.
DEFAULT_FILES_PER_BATCH = 50_000


def _record_date(stage: Stage, record_date: str):
    if record_date not in RECORD_DATES:
        raise ValueError(f"record_date must be one of {RECORD_DATES}")
    if record_date == "path":
        return stage.layout.path_date(stage.relative(F.col("filename")))
    return F.to_date("modified_at")


def dated_lines(files: DataFrame, stage: Stage, record_date: str = "path") -> DataFrame:
    """Numbered lines of whole files with ``record_dt``, computed once per file."""
    return number_lines(files.withColumn("record_dt", _record_date(stage, record_date)))


def landed_rows(lines: DataFrame, stage: Stage, record_date: str = "path") -> DataFrame:
    """Parse numbered lines into landing rows.

    ``record_date='path'`` dates a row by the folders of its file,
    ``'modified'`` by the file's modification date. Lines from
    :func:`dated_lines` already carry ``record_dt``.
    """
    parsed = parse_json_strict(F.col("line"))
    record_dt = F.col("record_dt") if "record_dt" in lines.columns else _record_date(stage, record_date)
    return lines.select(
        "filename",
        "file_row_number",
        parsed.alias("v"),
        F.when(parsed.isNull(), F.col("line")).alias("rejected_line"),
        record_dt.alias("record_dt"),
    )


def start_landing(
    spark: SparkSession,
    stage: Stage,
    table_path: str,
    checkpoint_path: str,
    record_date: str = "path",
    every: str | None = None,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_BATCH,
    change: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start the landing query; ``every=None`` loads what is there and stops.

    ``change`` may alter the landing rows before they are written.

    A backlog is taken in micro-batches of at most ``max_files_per_trigger``
    files, each committed on its own, so a large backfill makes durable
    progress and a failure repeats one batch, not the whole load.

    Files are brought together by date before they are parsed. A batch then adds few
    files to each day's folder, not one for every feed file, and a busy day is still shared among tasks.
    """
    files = read_whole_files(spark, stage, streaming=True, max_files_per_trigger=max_files_per_trigger)
    by_date = files.withColumn("record_dt", _record_date(stage, record_date)).hint("rebalance", "record_dt")
    rows = landed_rows(number_lines(by_date), stage, record_date)
    writer = (
        (rows if change is None else change(rows))
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
        # Documents are read whole, so taking them apart into columns, anew for each file, would only cost time.
        .option("spark.sql.variant.inferShreddingSchema", "false")
        .partitionBy("record_dt")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)
    return writer.start()


def land_files(
    spark: SparkSession,
    stage: Stage,
    table_path: str,
    checkpoint_path: str,
    record_date: str = "path",
    change: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Bulk load: land every file not yet landed, then return."""
    query = start_landing(spark, stage, table_path, checkpoint_path, record_date, change=change)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_landed(spark: SparkSession, table_path: str) -> DataFrame:
    if not path_exists(spark, table_path):
        return spark.createDataFrame([], LANDED_SCHEMA)
    return spark.read.schema(LANDED_SCHEMA).parquet(table_path)


def raw_rows(spark: SparkSession, table_path: str) -> DataFrame:
    """The raw table: ``filename, file_row_number, record_dt, v``."""
    landed = read_landed(spark, table_path)
    # A line is rejected exactly when it does not parse; testing the small
    # rejected_line column keeps counts from reading the documents.
    return landed.where(F.col("rejected_line").isNull()).select("filename", "file_row_number", "record_dt", "v")


def quarantined_lines(spark: SparkSession, table_path: str, feed: str) -> DataFrame:
    """Lines that failed JSON validation: ``feed, filename, file_row_number, line``."""
    landed = read_landed(spark, table_path)
    return landed.where(F.col("rejected_line").isNotNull()).select(
        F.lit(feed).alias("feed"), "filename", "file_row_number", F.col("rejected_line").alias("line")
    )


def raw_view_with_clock(raw: DataFrame, clock_key: str = "clock") -> DataFrame:
    """Flat raw rows plus ``recorded_ts`` read from the document's clock."""
    return raw.select(
        "filename",
        "file_row_number",
        "record_dt",
        json_epoch_timestamp(F.col("v"), clock_key).alias("recorded_ts"),
        "v",
    )


def external_rows(lines: DataFrame, stage: Stage) -> DataFrame:
    """Documents read in place: ``filename, file_row_number, record_dt, value``.

    Unparsable lines are skipped.
    """
    rows = landed_rows(lines, stage, "path")
    return rows.where(F.col("v").isNotNull()).select(
        "filename", "file_row_number", "record_dt", F.col("v").alias("value")
    )


def ingestion_audit(listing: DataFrame, raw: DataFrame, feed: str) -> DataFrame:
    """Files in the stage against files and rows in the raw table, for one feed.

    A file whose lines are all blank or unparsable has no raw row and so
    stays pending.
    """
    loaded = raw.groupBy("filename").agg(F.count(F.lit(1)).alias("rows"))
    names = listing.select(F.lit(True).alias("staged"), "name", F.lit(0).cast("bigint").alias("rows"))
    both = names.unionByName(loaded.select(F.lit(False).alias("staged"), F.col("filename").alias("name"), "rows"))
    return both.agg(
        F.count_if("staged").alias("files_in_stage"),
        F.count_if(~F.col("staged")).alias("files_loaded"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows_loaded"),
        F.max(F.when(~F.col("staged"), F.col("name"))).alias("last_file"),
    ).select(
        F.lit(feed).alias("feed"),
        "files_in_stage",
        "files_loaded",
        (F.col("files_in_stage") - F.col("files_loaded")).alias("files_pending"),
        "rows_loaded",
        "last_file",
    )


def path_date_mismatch(files: DataFrame, stage: Stage) -> DataFrame:
    """Files whose modification date differs from the date their folders name.

    ``files`` has ``name`` (relative to the root, prefix included) and
    ``modified_at``; one row per distinct name is reported.
    """
    per_file = files.groupBy("name").agg(F.max("modified_at").alias("modified_at"))
    dated = per_file.select(
        F.lit(stage.layout.name).alias("feed"),
        F.col("name").alias("path"),
        stage.layout.path_date(stage.relative(F.col("name"))).alias("path_date"),
        F.to_date("modified_at").alias("modified_date"),
    )
    return dated.where(F.col("path_date") != F.col("modified_date")).withColumn(
        "days_late", F.datediff("modified_date", "path_date").cast("int")
    )


def arrival_lag(files: DataFrame, stage: Stage) -> DataFrame:
    """Per path date: files, and the least and greatest days from path date to modification date."""
    per_file = files.groupBy("name").agg(F.max("modified_at").alias("modified_at"))
    dated = per_file.select(
        stage.layout.path_date(stage.relative(F.col("name"))).alias("path_date"),
        F.to_date("modified_at").alias("modified_date"),
    ).where(F.col("path_date").isNotNull())
    lag = F.datediff("modified_date", "path_date")
    return dated.groupBy("path_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.min(lag).cast("int").alias("min_days_late"),
        F.max(lag).cast("int").alias("max_days_late"),
    ).select(F.lit(stage.layout.name).alias("feed"), "path_date", "files", "min_days_late", "max_days_late")
