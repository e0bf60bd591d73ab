"""Typed tables on Parquet: create or replace, append by position, literal rows, views.

Tables are folders of Parquet files addressed by path. Appends cast each
column to the target's type by position, so a query can be inserted into a
table whose column names differ, and a value that does not fit raises
instead of being silently truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake.session import path_exists


def create_or_replace(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """An empty table with ``schema`` at ``path``; earlier contents are discarded."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


def table_schema(spark: SparkSession, path: str) -> T.StructType:
    return spark.read.parquet(path).schema


def insert_into(spark: SparkSession, path: str, df: DataFrame, schema: T.StructType | None = None) -> None:
    """Append ``df`` to the table at ``path`` by position, casting to its column types.

    Nothing is deduplicated. ``schema`` is needed only when the table does
    not exist yet.
    """
    target = schema if schema is not None else table_schema(spark, path)
    if len(df.columns) != len(target.fields):
        raise ValueError(f"{len(df.columns)} values for a table of {len(target.fields)} columns")
    aligned = df.select(
        *[F.col(f"`{source}`").cast(field.dataType).alias(field.name) for source, field in zip(df.columns, target.fields)]
    )
    aligned.write.mode("append").parquet(path)


def insert_values(spark: SparkSession, path: str, rows: list[tuple], schema: T.StructType | None = None) -> None:
    """Append literal rows; a row with the wrong number of values is an error."""
    target = schema if schema is not None else table_schema(spark, path)
    for row in rows:
        if len(row) != len(target.fields):
            raise ValueError(f"row {row!r} has {len(row)} values for {len(target.fields)} columns")
    insert_into(spark, path, spark.createDataFrame(rows, target), target)


def create_view(name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as a replaceable temporary view named ``name``."""
    df.createOrReplaceTempView(name)
    return df


def exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)
