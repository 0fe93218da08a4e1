"""Shared cleaning of the raw inputs: exact copies once, unusable rows out.

Every job starts from these so that the rules are written once:

* catalogue rows repeated by a re-run append are copies of one track, so one
  row per ``track_id`` remains;
* labels are taken once per (track, label) with null labels dropped;
* play reports are taken once per identical row, and reports without a
  usable count (null or negative) are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_tracks(tracks: DataFrame) -> DataFrame:
    """One row per track_id (rows sharing a track_id are exact copies)."""
    return tracks.dropDuplicates(["track_id"])


def labels(label_table: DataFrame, label_col: str = "genre") -> DataFrame:
    """(track_id, label) pairs, exact copies once, null labels dropped."""
    return (label_table.select("track_id", label_col)
            .filter(F.col(label_col).isNotNull() & F.col("track_id").isNotNull())
            .distinct())


def distinct_reports(plays: DataFrame) -> DataFrame:
    """Play reports with exact copies (all five columns equal) counted once."""
    return plays.distinct()


def counted_reports(plays: DataFrame) -> DataFrame:
    """Distinct reports whose play_count is present and not negative."""
    return distinct_reports(plays).filter(F.col("play_count") >= 0)


def labelled_tracks(tracks: DataFrame, genre_labels: DataFrame,
                    label_col: str = "genre") -> DataFrame:
    """Distinct catalogue tracks joined to their non-null label."""
    return distinct_tracks(tracks).join(labels(genre_labels, label_col), "track_id")


def labelled_reports(plays: DataFrame, tracks: DataFrame,
                     genre_labels: DataFrame) -> DataFrame:
    """Counted reports joined to every labelled catalogue track of their song.

    A report reaches a genre through each distinct labelled track carrying its
    song_id, as a plain inner join does; songs outside the catalogue drop out.
    The catalogue side is reduced to (song_id, track_id, year, genre) before
    the join so the shuffle carries only the columns the aggregates need.
    """
    song_genres = (distinct_tracks(tracks).select("track_id", "song_id", "year")
                   .join(labels(genre_labels), "track_id"))
    return counted_reports(plays).join(song_genres, "song_id")
