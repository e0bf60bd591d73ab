"""Aircraft whose owners asked to be left out of the lake.

The block list is a table of transponder codes that only grows. Landing applies it to every document, so a
blocked aircraft reaches neither the raw tables nor anything made from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake.functions.variant import json_string
from airlake.plans.landing import LANDED_SCHEMA
from airlake.session import path_exists

# The characters of Unicode's White_Space property.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def bare_code(code: Column) -> Column:
    """A code without white space of any kind around it, with ASCII letters upper-cased."""
    return F.translate(F.btrim(code, F.lit(WHITE_SPACE)), _LOWER, _LOWER.upper())


def block_codes_of(master: DataFrame, owner: str, block_list: str) -> None:
    """Add the codes of the registry records that name ``owner`` to the block list."""
    own = master.where((F.col("name") == owner) & F.col("mode_s_hex_code").isNotNull())
    own.select(bare_code(F.col("mode_s_hex_code")).alias("code")).distinct().write.mode("append").parquet(block_list)


def blocked_codes(spark: SparkSession, block_list: str) -> DataFrame | None:
    """The list's codes (``code``), or ``None`` while nobody has asked."""
    return spark.read.schema("code string").parquet(block_list).distinct() if path_exists(spark, block_list) else None


# Lists that share the blocked codes between them, so that a code is looked for in a short one.
_CODE_LISTS = 1 << 16


def _list_of(code: Column) -> Column:
    return F.pmod(F.xxhash64(code), F.lit(_CODE_LISTS)).cast("int")


def code_lists(codes: DataFrame) -> Column:
    """The codes as one value, an array of lists, for :func:`is_blocked`.

    Transponder codes have 24 bits, so the value is bounded however long the feeds are.
    """
    lists = codes.groupBy(_list_of(F.col("code")).alias("place")).agg(F.collect_set("code").alias("codes"))
    places = codes.sparkSession.range(_CODE_LISTS).select(F.col("id").cast("int").alias("place"))
    # An empty place has no list.
    every = places.join(lists, "place", "left").agg(F.sort_array(F.collect_list(F.struct("place", "codes"))).alias("lists"))
    return every.select(F.col("lists.codes")).scalar()


def is_blocked(code: Column, lists: Column) -> Column:
    """Whether a bare code is among the blocked ones; false for NULL. Takes as long for many blocked codes as for few."""
    return F.coalesce(F.array_contains(F.get(lists, _list_of(code)), code), F.lit(False))


def without_blocked(landed: DataFrame, codes: DataFrame) -> DataFrame:
    """Landing rows without blocked aircraft, plus ``removed``, the elements taken out of each document.

    A flat record with a blocked ``hexid`` goes as a whole. Of a snapshot document only the blocked elements of
    ``aircraft`` go, and the rest stays as it was. Works on batch and streaming frames.
    """
    v, lists = F.col("v"), code_lists(codes)
    kept = landed.where(~is_blocked(bare_code(json_string(v, "hexid")), lists))
    aircraft = F.try_variant_get(v, "$.aircraft", "array<variant>")
    others = F.filter(aircraft, lambda e: ~is_blocked(bare_code(json_string(e, "hex")), F.col("_lists")))
    marked = kept.withColumn("_lists", lists).withColumn("_rest", others)
    removed = F.coalesce(F.size(aircraft) - F.size("_rest"), F.lit(0)).cast("bigint")
    members = F.try_variant_get(v, "$", "map<string,variant>")
    rest = F.to_variant_object("_rest")
    edited = F.to_variant_object(F.transform_values(members, lambda key, x: F.when(key == "aircraft", rest).otherwise(x)))
    return marked.select(
        *(F.when(removed > 0, edited).otherwise(v).alias("v") if c == "v" else F.col(c) for c in landed.columns), removed.alias("removed")
    )


def rows_after_blocking(spark: SparkSession, table_path: str, feed: str) -> DataFrame:
    """A raw table with the number of elements removed: ``feed, filename, file_row_number, record_dt, v, removed``."""
    landed = spark.read.schema(T.StructType([*LANDED_SCHEMA.fields, T.StructField("removed", T.LongType())])).parquet(table_path)
    removed = F.coalesce("removed", F.lit(0).cast("bigint")).alias("removed")
    return landed.where("rejected_line is null").select(F.lit(feed).alias("feed"), "filename", "file_row_number", "record_dt", "v", removed)
