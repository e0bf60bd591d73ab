"""Stages: named file locations read in place.

A stage is a root location (a bucket or folder, any Hadoop URI) plus the
prefix under which one feed's files live. File names are reported relative
to the root, prefix included, as object keys are. The layout of a feed says
which folders name the date of a file.

Readers never infer a schema. Text files are read whole, one row per file,
and split into lines inside the task: numbering lines within a file needs
the whole file, and this keeps the scan a map-only stage with no shuffle.
``read_numbered_lines_split`` numbers lines of files too large for one task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from airlake.functions.dates import date_from_groups, ntz_from_instant
from airlake.functions.variant import parse_json_strict
from airlake.session import ensure_folder, list_in_few_tasks, path_component, path_exists

# Keeps every file, however old its modification time; the default of
# seven days would silently skip late files in a stream.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class FeedLayout:
    """How one feed lays out its files under the stage root.

    ``date_pattern`` is matched against the path relative to the prefix and
    captures year, month and day; ``day_folder`` is the strftime pattern of
    the folder holding one day's files.
    """

    name: str
    prefix: str
    date_pattern: str
    day_folder: str

    def path_date(self, relative_path: Column) -> Column:
        return date_from_groups(relative_path, self.date_pattern)

    def folder_of(self, day: dt.date) -> str:
        return day.strftime(self.day_folder)


FLAT_LAYOUT = FeedLayout(
    name="flat",
    prefix="flat-0001/",
    date_pattern=r"^year=(\d{4})/month=(\d{2})/day=(\d{2})/",
    day_folder="year=%Y/month=%m/day=%d/",
)
SNAPSHOT_LAYOUT = FeedLayout(
    name="snapshot",
    prefix="snap-0001/",
    date_pattern=r"^(\d{4})/(\d{2})/(\d{2})/",
    day_folder="%Y/%m/%d/",
)


@dataclass(frozen=True)
class Stage:
    root: str
    layout: FeedLayout

    @property
    def location(self) -> str:
        return self.root.rstrip("/") + "/" + self.layout.prefix

    def under(self, relative_folder: str = "") -> str:
        return self.location + relative_folder

    def name_of(self, spark: SparkSession, file_path: Column, encoded: bool) -> Column:
        """File name relative to the root, prefix included, from a scan's file path.

        ``_metadata.file_path`` is URL-encoded and ``binaryFile`` paths are
        not; ``+`` is literal in both, so protect it before decoding.
        """
        path = file_path
        if encoded:
            path = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
        without_scheme = F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?", "")
        root = path_component(spark, self.root) + "/"
        return F.substring(without_scheme, len(root) + 1, 1 << 30)

    def relative(self, name: Column) -> Column:
        return F.substring(name, len(self.layout.prefix) + 1, 1 << 30)


LISTING_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("relative_path", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("last_modified", T.TimestampNTZType()),
    ]
)

def list_files(spark: SparkSession, stage: Stage, under: str = "") -> DataFrame:
    """One row per file below the stage prefix (or a folder below it).

    Only file metadata is read; ``content`` is never selected, so no file is
    opened. A new listing is built per call, so new files show up without a
    refresh. Empty files and names starting with ``_`` or ``.`` are not listed.
    """
    location = stage.under(under)
    if not path_exists(spark, location):
        return spark.createDataFrame([], LISTING_SCHEMA)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(location)
        .select("path", "length", "modificationTime")
    )
    name = stage.name_of(spark, F.col("path"), encoded=False)
    return files.select(
        F.lit(stage.layout.name).alias("feed"),
        name.alias("name"),
        stage.relative(name).alias("relative_path"),
        F.col("length").alias("size"),
        ntz_from_instant(F.col("modificationTime")).alias("last_modified"),
    )


def read_whole_files(
    spark: SparkSession, stage: Stage, under: str = "", streaming: bool = False, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One row per file: ``filename``, ``modified_at`` and the UTF-8 ``content``."""
    location = stage.under(under)
    if streaming:
        # A pipe may start before its first file arrives.
        ensure_folder(spark, location)
        list_in_few_tasks(spark)
        reader = spark.readStream.format("text").option("maxFileAge", MAX_FILE_AGE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        if not path_exists(spark, location):
            return spark.createDataFrame([], "filename string, modified_at timestamp_ntz, content string")
        reader = spark.read.format("text")
    files = reader.option("wholetext", "true").option("recursiveFileLookup", "true").load(location)
    return files.select(
        stage.name_of(spark, F.col("_metadata.file_path"), encoded=True).alias("filename"),
        ntz_from_instant(F.col("_metadata.file_modification_time")).alias("modified_at"),
        F.col("value").alias("content"),
    )


def _blank(line: Column) -> Column:
    return F.regexp_like(line, F.lit(r"^\s*$"))


def number_lines(files: DataFrame, skip_blank: bool = True) -> DataFrame:
    """Split whole files into their lines, numbered from 1 within each file.

    With ``skip_blank`` (the default) blank lines (empty or white space
    only) take no number; otherwise every line does, except the empty
    remainder after a final newline. Columns of ``files`` other than
    ``content`` are carried to every line, so per-file values are computed
    once per file. Works on batch and streaming frames.
    """
    parts = F.split(F.col("content"), "\n")
    if skip_blank:
        lines = F.filter(parts, lambda line: ~_blank(line))
    else:
        ends_with_newline = F.col("content").endswith("\n")
        lines = F.when(ends_with_newline, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    carried = [c for c in files.columns if c != "content"]
    leading = [c for c in ("filename", "modified_at") if c in carried]
    others = [c for c in carried if c not in leading]
    return files.select(*carried, F.posexplode(lines).alias("pos", "line")).select(
        *leading,
        (F.col("pos") + 1).cast("bigint").alias("file_row_number"),
        "line",
        *others,
    )


def read_numbered_lines(
    spark: SparkSession, stage: Stage, under: str = "", streaming: bool = False, max_files_per_trigger: int | None = None
) -> DataFrame:
    """``filename, modified_at, file_row_number, line`` for every non-blank line.

    Each file is read whole by one task, which bounds a file by task memory;
    feeds of many small files fit that well and need no shuffle.
    """
    return number_lines(read_whole_files(spark, stage, under, streaming, max_files_per_trigger))


def _number_across_splits(lines: DataFrame) -> DataFrame:
    """Number ``lines(filename, modified_at, block_start, line)`` from 1 within each file.

    ``lines`` must come straight from a line scan (filtered or not, but with
    no shuffle), so that scan order holds within each split. Within a split
    that order is kept by ``monotonically_increasing_id``; the splits of a
    file are ordered by their start offset. Counting lines per split (one
    small row per split) and summing the counts of earlier splits gives
    every line its number with no sort of the lines themselves. Batch only.
    """
    ided = lines.withColumn("scan_id", F.monotonically_increasing_id())
    per_split = ided.groupBy("filename", "block_start").agg(
        F.count(F.lit(1)).alias("n"), F.min("scan_id").alias("first_id")
    )
    earlier = Window.partitionBy("filename").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.select(
        "filename",
        "block_start",
        "first_id",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
    )
    # One row per split: adaptive execution broadcasts it once its measured size is small.
    return ided.join(offsets, ["filename", "block_start"]).select(
        "filename",
        "modified_at",
        (F.col("before") + F.col("scan_id") - F.col("first_id") + 1).cast("bigint").alias("file_row_number"),
        "line",
    )


def read_numbered_lines_split(spark: SparkSession, stage: Stage, under: str = "") -> DataFrame:
    """The same rows as :func:`read_numbered_lines`, for files too large for one task.

    Files are read as splittable line scans and numbered by
    :func:`_number_across_splits`; blank lines take no number.
    """
    location = stage.under(under)
    scan = spark.read.format("text").option("recursiveFileLookup", "true").load(location)
    # Filter before numbering so the ids of one split are consecutive.
    lines = scan.where(~_blank(F.col("value"))).select(
        stage.name_of(spark, F.col("_metadata.file_path"), encoded=True).alias("filename"),
        ntz_from_instant(F.col("_metadata.file_modification_time")).alias("modified_at"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
    )
    return _number_across_splits(lines)


def read_json_documents(spark: SparkSession, stage: Stage, under: str = "", per_file: bool = False) -> DataFrame:
    """``filename, file_row_number, v``: one VARIANT per JSON line, or per file with ``per_file``.

    A document that is not exactly one JSON value gives NULL ``v``, so bad
    input is visible rather than silently dropped.
    """
    if per_file:
        files = read_whole_files(spark, stage, under)
        return files.select(
            "filename", F.lit(1).cast("bigint").alias("file_row_number"), parse_json_strict(F.col("content")).alias("v")
        )
    lines = read_numbered_lines(spark, stage, under)
    return lines.select("filename", "file_row_number", parse_json_strict(F.col("line")).alias("v"))


def read_text_lines(spark: SparkSession, location: str) -> DataFrame:
    """``filename, line_no, line`` for every line of the text files at ``location``.

    Lines are numbered from 1 in file order, blank lines included, so a
    header is line 1. Only a newline ends a line; a carriage return right before it goes
    with it. Files of any size are read as splittable line scans
    (compressed ``.gz`` files are read whole, as they cannot be split). A
    UTF-8 byte-order mark at the start of a file is dropped. File names are
    the full paths.
    """
    scan = spark.read.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true").load(location)
    lines = scan.select(
        F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("filename"),
        F.lit(None).cast("timestamp_ntz").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
    return _number_across_splits(lines).select("filename", F.col("file_row_number").alias("line_no"), "line")
