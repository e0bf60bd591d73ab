"""Connected components of a graph given as links, without holding any component in one place."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.session import shared_dir


def _stored(df: DataFrame) -> DataFrame:
    path = "/".join([shared_dir(df.sparkSession), "airlake", "links", uuid.uuid4().hex])
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("x")).select("x.*")


def _round(links: DataFrame) -> DataFrame:
    """Tie the greater neighbours of every node to its least one, then the smaller ones.

    The first step shortens paths and the second gathers a component around its least node. Least
    neighbours are aggregated before the shuffle, and the join can split the rows of a busy node.
    """
    around = _both_ways(links)
    least = around.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m")).select("n", F.least("n", "m").alias("m"))
    greater = around.where("b > a").join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
    nearest = greater.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
    smaller = greater.join(nearest, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return smaller.unionByName(nearest.select(F.col("n").alias("a"), F.col("m").alias("b"))).where("a <> b").distinct()


def connected_components(links: DataFrame, store: Callable[[DataFrame], DataFrame] = _stored) -> DataFrame:
    """The component of every node that occurs in ``links`` (``a, b``, two numbers or two strings a row).

    Returns ``node, component``, where a component is named by its least node. A link from a node to itself
    adds nothing. Rounds go on until the links no longer change: every node is then tied to the least node of
    its component. ``store`` writes each round's links to a shared folder and reads them back.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, state = store(ordered), None
    while True:
        found = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if found[0] == 0 or tuple(found) == state:
            break
        state = tuple(found)
        current = store(_round(current))
    tied = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return tied.unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
