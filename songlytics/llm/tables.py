"""Access to the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` below ``data_dir``, one Parquet file or a folder of part files."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
