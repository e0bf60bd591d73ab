"""Data-quality operators: untrimmed values, repeated rows, first copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def untrimmed(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` changes length when U+0020 spaces are trimmed from both ends."""
    value = F.col(column)
    trimmed = F.btrim(value, F.lit(" "))
    return df.where(value.isNotNull() & (F.length(value) != F.length(trimmed))).select(
        value.alias(column),
        F.length(value).cast("int").alias("code_len"),
        F.length(trimmed).cast("int").alias("trimmed_len"),
    )


def duplicate_groups(df: DataFrame, keys: list[str], lineage: str) -> DataFrame:
    """Groups of rows equal in ``keys`` (NULLs equal) with two or more rows.

    Adds ``copies``, the rows in the group, and ``files``, the distinct
    ``lineage`` values among them. Map-side partial aggregation collapses
    repeats before the shuffle.
    """
    grouped = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct(lineage).alias("files")
    )
    return grouped.where(F.col("copies") >= 2)


def first_of_each_group(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per group of rows equal in ``keys``: the one least in ``order``.

    A ``min`` over a struct is an ordinary aggregate, so it is combined
    map-side and never holds a whole group in one place.
    """
    first = F.min(F.struct(*order)).alias("_first")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order])
