"""Connected components of a pair table, with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlytics.session import materialize


def _towards_smallest(spark: SparkSession, pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them.

    ``pairs`` holds rows (``u``, ``v``) with u > v. With ``larger_only`` only
    neighbours above the node move, else only the node and those below it.
    """
    if larger_only:
        around = pairs.select("u", "v").union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        around = pairs
    low = around.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    joined = around.join(low, "u")
    if larger_only:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        moved = (joined.where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .union(low.select("u", F.col("low").alias("v"))))
    return materialize(spark, moved.where("u <> v").distinct())


def connected_components(spark: SparkSession, pairs: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``pairs``.

    Alternates two steps that hang every neighbourhood under its smallest node
    until nothing moves; the pairs never multiply and each round is written
    to shared storage. Columns ``a`` and ``b`` hold the linked nodes.
    """
    edges = materialize(spark, pairs.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())

    def state(df: DataFrame) -> tuple:
        row = df.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        return tuple(row)

    before = state(edges)
    while before[0]:
        edges = _towards_smallest(spark, _towards_smallest(spark, edges, True), False)
        after = state(edges)
        if after == before:
            break
        before = after
    ends = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return ends.union(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
