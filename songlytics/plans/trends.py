"""Trend jobs over the catalogue and its labels.

Each job has a reference query in DuckDB SQL beside it (``*_SQL``) over the
raw tables registered under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlytics.operators import trends
from songlytics.plans._io import out_folder, tables
from songlytics.sources.csv import read_csv, write_csv
from songlytics.sources.tables import GENRE_LABELS, TRACKS
from pyspark.sql import types as T

_LABELS = "SELECT DISTINCT track_id, genre FROM genre_labels WHERE genre IS NOT NULL"


def genre_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled catalogue tracks per release year and genre, newest first."""
    tracks, labels = tables(spark, data_dir, "tracks", "genre_labels")
    return trends.genre_by_year(tracks, labels)


GENRE_BY_YEAR_SQL = f"""
SELECT year, genre, count(DISTINCT track_id) AS tracks
FROM (SELECT DISTINCT track_id, year FROM tracks) t JOIN ({_LABELS}) g USING (track_id)
GROUP BY year, genre ORDER BY year DESC, genre
"""


def style_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue tracks per release year and style."""
    tracks, styles = tables(spark, data_dir, "tracks", "style_labels")
    return trends.genre_by_year(tracks, styles, label_col="style")


STYLE_BY_YEAR_SQL = """
SELECT year, style, count(DISTINCT track_id) AS tracks
FROM (SELECT DISTINCT track_id, year FROM tracks) t
JOIN (SELECT DISTINCT track_id, style FROM style_labels WHERE style IS NOT NULL) s USING (track_id)
GROUP BY year, style
"""

GENRE_LOCATIONS_SCHEMA = T.StructType([
    T.StructField("genre", T.StringType()), T.StructField("track_id", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_longitude", T.DoubleType()),
])


def genre_locations(spark: SparkSession, data_dir: str,
                    out_dir: str | None = None) -> DataFrame:
    """Genre and artist coordinates of each labelled track, exported as one CSV.

    The export holds one row per labelled catalogue track, so one writer
    suffices; the folder is replaced on every run. The returned frame is the
    export read back with its declared schema.
    """
    tracks, labels = tables(spark, data_dir, "tracks", "genre_labels")
    path = out_folder(spark, out_dir, "genre_locations")
    write_csv(trends.genre_locations(tracks, labels), path, files=1)
    return read_csv(spark, path, GENRE_LOCATIONS_SCHEMA)


GENRE_LOCATIONS_SQL = f"""
SELECT g.genre, t.track_id, t.artist_latitude, t.artist_longitude
FROM (SELECT DISTINCT ON (track_id) * FROM tracks) t JOIN ({_LABELS}) g USING (track_id)
"""


def genre_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled tracks, share and rank per genre."""
    (labels,) = tables(spark, data_dir, "genre_labels")
    return trends.genre_sizes(labels)


GENRE_SIZES_SQL = f"""
WITH s AS (SELECT genre, count(DISTINCT track_id) AS tracks FROM ({_LABELS}) GROUP BY genre)
SELECT genre, tracks, tracks / sum(tracks) OVER () AS share,
       CAST(row_number() OVER (ORDER BY tracks DESC, genre) AS INTEGER) AS rank
FROM s
"""


def genre_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled tracks per genre in ten-degree map cells."""
    tracks, labels = tables(spark, data_dir, "tracks", "genre_labels")
    return trends.genre_density(tracks, labels)


_DENSITY = f"""
SELECT genre, CAST(floor(artist_latitude / 10) AS INTEGER) AS lat_cell,
       CAST(floor(artist_longitude / 10) AS INTEGER) AS lon_cell,
       count(DISTINCT track_id) AS tracks
FROM (SELECT DISTINCT ON (track_id) * FROM tracks) t JOIN ({_LABELS}) g USING (track_id)
WHERE artist_latitude IS NOT NULL AND artist_longitude IS NOT NULL
GROUP BY ALL
"""
GENRE_DENSITY_SQL = _DENSITY


def genre_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three densest map cells of each genre and their share."""
    tracks, labels = tables(spark, data_dir, "tracks", "genre_labels")
    return trends.genre_hotspots(trends.genre_density(tracks, labels))


GENRE_HOTSPOTS_SQL = f"""
SELECT genre, rank, lat_cell, lon_cell, tracks, share FROM (
  SELECT *, tracks / sum(tracks) OVER (PARTITION BY genre) AS share,
         CAST(row_number() OVER (PARTITION BY genre ORDER BY tracks DESC, lat_cell, lon_cell) AS INTEGER) AS rank
  FROM ({_DENSITY})) WHERE rank <= 3
"""


def genre_share_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each genre among the labelled tracks of each decade."""
    tracks, labels = tables(spark, data_dir, "tracks", "genre_labels")
    return trends.genre_share_by_decade(tracks, labels)


GENRE_SHARE_BY_DECADE_SQL = f"""
WITH c AS (
  SELECT CAST(year - year % 10 AS INTEGER) AS decade, genre, count(DISTINCT track_id) AS tracks
  FROM (SELECT DISTINCT track_id, year FROM tracks WHERE year <> 0) t JOIN ({_LABELS}) g USING (track_id)
  GROUP BY ALL)
SELECT decade, genre, tracks, tracks / sum(tracks) OVER (PARTITION BY decade) AS share FROM c
"""


def style_genre_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks per combination of genre label and style label."""
    genres, styles = tables(spark, data_dir, "genre_labels", "style_labels")
    return trends.label_crosstab(genres, styles)


STYLE_GENRE_CROSSTAB_SQL = f"""
SELECT genre, style, count(DISTINCT track_id) AS tracks
FROM ({_LABELS}) g
JOIN (SELECT DISTINCT track_id, style FROM style_labels WHERE style IS NOT NULL) s USING (track_id)
GROUP BY ALL
"""


def hotness_by_genre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean song and artist hotness per genre and release year."""
    tracks, labels = tables(spark, data_dir, "tracks", "genre_labels")
    return trends.hotness_by_genre_year(tracks, labels)


HOTNESS_BY_GENRE_YEAR_SQL = f"""
SELECT genre, year, count(DISTINCT track_id) AS tracks,
       avg(CASE WHEN isfinite(song_hotttnesss) THEN song_hotttnesss END) AS avg_song_hotness,
       avg(CASE WHEN isfinite(artist_hotttnesss) THEN artist_hotttnesss END) AS avg_artist_hotness,
       count(CASE WHEN isfinite(song_hotttnesss) THEN 1 END) AS rated
FROM (SELECT DISTINCT ON (track_id) * FROM tracks WHERE year <> 0) t JOIN ({_LABELS}) g USING (track_id)
GROUP BY genre, year
"""


def artist_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per artist: name, tracks, dominant genre, hotness, usual place."""
    tracks, labels = tables(spark, data_dir, "tracks", "genre_labels")
    return trends.artist_profile(tracks, labels)


ARTIST_PROFILE_SQL = f"""
WITH t AS (SELECT DISTINCT ON (track_id) * FROM tracks),
base AS (SELECT artist_id, min(artist_name) AS artist_name, count(DISTINCT track_id) AS tracks,
                avg(CASE WHEN isfinite(artist_hotttnesss) THEN artist_hotttnesss END) AS avg_hotness
         FROM t GROUP BY artist_id),
gc AS (SELECT artist_id, genre, count(DISTINCT track_id) AS n FROM t JOIN ({_LABELS}) g USING (track_id) GROUP BY ALL),
tg AS (SELECT artist_id, genre AS top_genre FROM (
         SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY n DESC, genre) AS r FROM gc) WHERE r = 1),
lc AS (SELECT artist_id, artist_location, count(*) AS n FROM t WHERE artist_location IS NOT NULL GROUP BY ALL),
tl AS (SELECT artist_id, artist_location AS location FROM (
         SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY n DESC, artist_location) AS r FROM lc) WHERE r = 1)
SELECT base.artist_id, artist_name, tracks, top_genre, avg_hotness, location
FROM base LEFT JOIN tg USING (artist_id) LEFT JOIN tl USING (artist_id)
"""
