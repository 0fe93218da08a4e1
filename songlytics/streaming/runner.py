"""Shared pieces of the streaming jobs: sources, the batch loop, idempotent writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songlytics.session import is_folder, path_exists

BatchHandler = Callable[[DataFrame, int], None]
#: Most bytes of files that one batch takes if their number is not fixed.
BATCH_BYTES = 512 * 1024 * 1024


def file_stream(spark: SparkSession, folder: str, schema: T.StructType,
                pattern: str = "*.parquet", files_per_batch: int | None = 1) -> DataFrame:
    """Stream the Parquet files of ``folder`` whose names match ``pattern``.

    If ``pattern`` names a folder of part files, its files are the stream.
    With ``files_per_batch`` None, a batch takes as many files as fit into
    ``BATCH_BYTES``: a backlog of small files then costs by its size, not by
    the number of files.
    """
    if "*" not in pattern and is_folder(spark, f"{folder}/{pattern}"):
        folder, pattern = f"{folder}/{pattern}", "*.parquet"
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return (spark.readStream.schema(schema)
            .option("pathGlobFilter", pattern)
            .option(*limit)
            .parquet(folder))


def run_available(stream: DataFrame, handler: BatchHandler, checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop.

    Offsets are committed to ``checkpoint`` after each batch; a restarted run
    resumes after the last committed batch and replays at most the one that
    was in flight, which the idempotent handlers absorb.
    """
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def null_safe_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> F.Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def append_new_rows(spark: SparkSession, batch: DataFrame, target: str,
                    keys: Sequence[str], partition_by: Sequence[str] = (),
                    compare_by: Sequence[str] | None = None) -> None:
    """Append the batch rows whose ``keys`` are not stored yet.

    Keys compare null-safely, so rows with null fields deduplicate too. When
    the table is partitioned, only the partitions present in the batch are
    read for the comparison. ``compare_by`` names those of the partition
    columns that equal rows share, if not all do.
    """
    fresh = batch.dropDuplicates(list(keys))
    if path_exists(spark, target):
        stored = stored_partitions(spark, batch, target, partition_by if compare_by is None else compare_by).select(*keys)
        fresh = fresh.join(stored, null_safe_keys(fresh, stored, keys), "left_anti")
    if partition_by:
        fresh = fresh.hint("rebalance", *partition_by)
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def stored_partitions(spark: SparkSession, batch: DataFrame, target: str,
                      partition_by: Sequence[str]) -> DataFrame:
    """The stored rows of the partitions that ``batch`` touches; other folders are not listed or read."""
    stored = spark.read.parquet(target)
    for p in partition_by:
        values = touched(batch, p)
        wanted = F.col(p).isin([v for v in values if v is not None])
        stored = stored.filter(wanted | F.col(p).isNull() if None in values else wanted)
    return stored


def overwrite_partitions(df: DataFrame, target: str, partition_by: Sequence[str], gather: bool = True) -> None:
    """Replace exactly the partitions present in ``df``; the others stay.

    The rebalance hint gathers each partition's rows into few files while
    letting AQE split a partition that holds a large share of the batch.
    Without ``gather``, tasks write their rows as they are, which saves the
    shuffle where all rows belong to one partition.
    """
    rows = df.hint("rebalance", *partition_by) if gather else df
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(target))


def touched(batch: DataFrame, column: str) -> list:
    """Distinct values of a partition column in the batch (days, buckets, files)."""
    return [r[0] for r in batch.select(column).distinct().collect()]
