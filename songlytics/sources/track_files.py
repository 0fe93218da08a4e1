"""Per-track delivery files: three field groups aligned by position.

A delivered file holds an ``analysis`` list (which carries the track_id), a
``metadata`` list and a ``musicbrainz`` list. Row i of the file is element i
of each list: ``posexplode`` walks the analysis list and the other groups are
read at the same index with a null-safe ``get``, so a missing or short group
gives nulls and extra elements are ignored. Everything happens inside the
row; flattening needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlytics.session import path_exists
from songlytics.sources.tables import (ANALYSIS_FIELDS, METADATA_FIELDS,
                                       MUSICBRAINZ_FIELDS, TRACK_COLUMNS,
                                       TRACK_FILES)

FLAT_COLUMNS = ["path", "modified_at", "row_index", "track_id"] + [
    n for n, _ in METADATA_FIELDS] + [n for n, _ in ANALYSIS_FIELDS if n != "track_id"] + [
    n for n, _ in MUSICBRAINZ_FIELDS]


def _group_fields(group: str, index: F.Column, fields) -> list[F.Column]:
    element = F.get(F.col(group), index)
    return [element.getField(n).alias(n) for n, _ in fields]


def flatten(files: DataFrame) -> DataFrame:
    """One flat row per (file, position in its analysis list)."""
    rows = files.select("path", "modified_at", "metadata", "musicbrainz",
                        F.posexplode("analysis").alias("row_index", "a"))
    idx = F.col("row_index")
    return rows.select(
        "path", "modified_at", idx.cast("int").alias("row_index"),
        *[F.col("a").getField(n).alias(n) for n, _ in ANALYSIS_FIELDS],
        *_group_fields("metadata", idx, METADATA_FIELDS),
        *_group_fields("musicbrainz", idx, MUSICBRAINZ_FIELDS),
    ).select(*FLAT_COLUMNS)


def rejected_files(files: DataFrame) -> DataFrame:
    """Files that give no row: (path, modified_at, reason)."""
    empty = F.coalesce(F.size("analysis"), F.lit(0)) <= 0
    return files.filter(empty).select("path", "modified_at",
                                      F.lit("no analysis row").alias("reason"))


def deliveries(files: DataFrame) -> DataFrame:
    """The first row of every file as a catalogue row with its delivery time.

    Files without an analysis row, or whose first row has no track_id, carry
    no track and are left out.
    """
    flat = flatten(files).filter((F.col("row_index") == 0) & F.col("track_id").isNotNull())
    return flat.select(*TRACK_COLUMNS, "modified_at", "path")


def append_new(spark: SparkSession, rows: DataFrame, target: str,
               keys: list[str]) -> None:
    """Append rows whose ``keys`` are not in the table at ``target`` yet.

    Re-running after a stop therefore adds only what is missing; a delivery
    already stored is never written twice.
    """
    if path_exists(spark, target):
        present = spark.read.parquet(target).select(*keys).distinct()
        rows = rows.join(present, keys, "left_anti")
    rows.write.mode("append").parquet(target)
