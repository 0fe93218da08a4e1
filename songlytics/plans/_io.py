"""Small helpers shared by the jobs: table access and output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from songlytics.session import new_work_dir
from songlytics.sources.tables import read_table


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def out_folder(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir.rstrip("/") if out_dir else new_work_dir(spark, job)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
