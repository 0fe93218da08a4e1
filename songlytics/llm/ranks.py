"""Consecutive numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def numbered(spark: SparkSession, df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``df`` with a gapless number from 0 within each value of ``group``.

    A group is dealt into slices by a hash of the ``order`` columns; rows are
    numbered within a slice and shifted by the sizes of the slices before it.
    No task sees a whole group, so one group may hold most of the rows. ``df``
    is evaluated twice and should be a stored table; ``group`` must not be null.
    """
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = df.withColumn("slice", F.pmod(F.xxhash64(*order), F.lit(slices)))
    sizes = sliced.groupBy(group, "slice").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.partitionBy(group).orderBy("slice")) - F.col("size")
    offsets = sizes.select(group, "slice", before.alias("before"))
    within = F.row_number().over(Window.partitionBy(group, "slice").orderBy(*order)) - 1
    return (sliced.withColumn("within", within).join(offsets, [group, "slice"])
            .withColumn(name, F.col("before") + F.col("within")).drop("slice", "within", "before"))
