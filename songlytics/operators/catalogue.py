"""Merging deliveries into the catalogue: newest delivery per track wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlytics.operators.cleaning import distinct_tracks
from songlytics.sources.tables import TRACK_COLUMNS


def newest_per_track(deliveries: DataFrame) -> DataFrame:
    """Per track_id the delivery with the latest modified_at, ties to the larger path.

    ``max`` over a struct led by (modified_at, path) is a partial aggregate,
    so a track delivered many times never gathers in one task.
    """
    rest = [c for c in TRACK_COLUMNS if c != "track_id"]
    best = deliveries.groupBy("track_id").agg(
        F.max(F.struct("modified_at", "path", *rest)).alias("d"))
    return best.select("track_id", *[F.col(f"d.{c}").alias(c) for c in rest],
                       F.col("d.modified_at").alias("modified_at"), F.col("d.path").alias("path"))


def upsert(catalogue: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Replace catalogue rows by the newest delivery of their track, add new tracks.

    The result depends only on the two inputs, so applying the same
    deliveries again yields the same table.
    """
    winners = newest_per_track(deliveries).select(*TRACK_COLUMNS)
    kept = distinct_tracks(catalogue.select(*TRACK_COLUMNS)).join(
        winners.select("track_id"), "track_id", "left_anti")
    return kept.unionByName(winners)
