"""Questions answered from the stage itself, without landing: listings and in-place reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.functions.variant import strict_json_sql
from airlake.plans.landing import dated_lines, external_rows
from airlake.session import path_component
from airlake.sources.stage import Stage, list_files, read_whole_files


def count_files_under(spark: SparkSession, stages_and_prefixes: list[tuple[Stage, str]]) -> DataFrame:
    """``feed, prefix, file_count``: distinct files whose path relative to the stage starts with the prefix.

    Only the folder named by the prefix (up to its last ``/``) is listed.
    The comparison is exact and case-sensitive. Every feed gets a row, 0 if
    nothing matches.
    """
    frames = []
    for stage, prefix in stages_and_prefixes:
        folder = prefix[: prefix.rfind("/") + 1]
        listing = list_files(spark, stage, under=folder)
        matching = listing.where(F.col("relative_path").startswith(prefix))
        frames.append(
            matching.agg(F.count_distinct("relative_path").alias("file_count")).select(
                F.lit(stage.layout.name).alias("feed"), F.lit(prefix).alias("prefix"), "file_count"
            )
        )
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def records_on(spark: SparkSession, stage: Stage, day: dt.date) -> DataFrame:
    """One day's documents read in place: only the files under that day's folder are opened.

    The path date decides, so the folder alone selects the rows.
    """
    files = read_whole_files(spark, stage, under=stage.layout.folder_of(day))
    return external_rows(dated_lines(files, stage), stage)


def external_table(spark: SparkSession, stage: Stage) -> DataFrame:
    """The whole stage as ``filename, file_row_number, record_dt, value``, read lazily.

    ``record_dt`` is computed from ``_metadata.file_path`` before any file is
    opened, so a filter on it skips files. A new scan is built per call, so
    files added later are seen without a refresh.
    """
    return external_rows(dated_lines(read_whole_files(spark, stage), stage), stage)


def _quoted(path: str) -> str:
    return "`" + path.replace("`", "``") + "`"


def publish_external_view(spark: SparkSession, name: str, stage: Stage) -> None:
    """Publish :func:`external_table` of a stage as a view under ``name``.

    The view is defined by SQL text, which Spark resolves at each query. So it lists the stage's files anew every
    time, and a filter on ``record_dt`` still skips the files of other days. A view published earlier is replaced.
    """
    dated = " || '-' || ".join(f"regexp_extract(substring(filename, {len(stage.layout.prefix) + 1}), r'{stage.layout.date_pattern}', {k})" for k in (1, 2, 3))
    spark.sql(
        rf"""
        CREATE OR REPLACE TEMPORARY VIEW {_quoted(name)} AS
        WITH files AS (
            SELECT value, substring(
                regexp_replace(url_decode(replace(_metadata.file_path, '+', '%2B')), r'^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?', ''),
                {len(path_component(spark, stage.root)) + 2}) AS filename
            FROM text.{_quoted(stage.location)} WITH (wholetext = 'true', recursiveFileLookup = 'true')
        ),
        lines AS (
            SELECT filename, record_dt, pos, line
            FROM (SELECT *, try_to_date({dated}, 'yyyy-MM-dd') AS record_dt FROM files)
            LATERAL VIEW posexplode(filter(split(value, '\n'), l -> NOT regexp_like(l, r'^\s*$'))) AS pos, line
        ),
        documents AS (SELECT *, {strict_json_sql("line")} AS value FROM lines)
        SELECT filename, CAST(pos + 1 AS BIGINT) AS file_row_number, record_dt, value FROM documents WHERE value IS NOT NULL
        """
    )


def publish_raw_view(spark: SparkSession, name: str, table_path: str) -> None:
    """Publish a landed table's documents as a view with the same columns; each landing shows at the next query."""
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY VIEW {_quoted(name)} AS
        SELECT filename, file_row_number, record_dt, v AS value FROM parquet.{_quoted(table_path)} WHERE rejected_line IS NULL
        """
    )
