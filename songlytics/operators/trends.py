"""Catalogue and label trends: years, decades, styles, places, artists.

All of these group labelled catalogue tracks. Inputs are reduced to the
columns each aggregate needs before any join, so scans read only those
columns and shuffles stay narrow. Rankings use window functions partitioned
by the grouping key, which Spark trims with ``WindowGroupLimit`` before the
sort when a rank filter follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songlytics.functions.features import is_finite
from songlytics.operators.cleaning import distinct_tracks, labels


def genre_by_year(tracks: DataFrame, genre_labels: DataFrame,
                  label_col: str = "genre") -> DataFrame:
    """Labelled catalogue tracks per (year, label); year 0 is its own group."""
    joined = (distinct_tracks(tracks.select("track_id", "year"))
              .join(labels(genre_labels, label_col), "track_id"))
    return (joined.groupBy("year", label_col)
            .agg(F.count_distinct("track_id").alias("tracks"))
            .orderBy(F.desc("year"), F.asc(label_col)))


def genre_locations(tracks: DataFrame, genre_labels: DataFrame) -> DataFrame:
    """Genre and artist coordinates of every labelled track; null places stay."""
    located = distinct_tracks(
        tracks.select("track_id", "artist_latitude", "artist_longitude"))
    return (labels(genre_labels).join(located, "track_id")
            .select("genre", "track_id", "artist_latitude", "artist_longitude"))


def genre_sizes(genre_labels: DataFrame) -> DataFrame:
    """Tracks, share and rank of every genre among labelled tracks."""
    sizes = labels(genre_labels).groupBy("genre").agg(
        F.count_distinct("track_id").alias("tracks"))
    # One row per genre: the global window below runs over a handful of rows.
    everything = Window.partitionBy()
    return (sizes
            .withColumn("share", F.col("tracks") / F.sum("tracks").over(everything))
            .withColumn("rank", F.row_number().over(
                Window.orderBy(F.desc("tracks"), F.asc("genre"))).cast("int")))


def genre_density(tracks: DataFrame, genre_labels: DataFrame,
                  cell_deg: float = 10.0) -> DataFrame:
    """Labelled located tracks per genre and grid cell (floor of degrees / cell)."""
    # Rows sharing a track_id are copies, so filtering before the
    # de-duplication is equivalent and lets the filter reach the scan.
    located = distinct_tracks(
        tracks.select("track_id", "artist_latitude", "artist_longitude")
        .filter(F.col("artist_latitude").isNotNull()
                & F.col("artist_longitude").isNotNull()))
    cells = (labels(genre_labels).join(located, "track_id")
             .withColumn("lat_cell", F.floor(F.col("artist_latitude") / cell_deg).cast("int"))
             .withColumn("lon_cell", F.floor(F.col("artist_longitude") / cell_deg).cast("int")))
    return cells.groupBy("genre", "lat_cell", "lon_cell").agg(
        F.count_distinct("track_id").alias("tracks"))


def genre_hotspots(density: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` densest cells of each genre and their share of its tracks."""
    per_genre = Window.partitionBy("genre")
    ranked = Window.partitionBy("genre").orderBy(
        F.desc("tracks"), F.asc("lat_cell"), F.asc("lon_cell"))
    return (density
            .withColumn("share", F.col("tracks") / F.sum("tracks").over(per_genre))
            .withColumn("rank", F.row_number().over(ranked).cast("int"))
            .filter(F.col("rank") <= top)
            .select("genre", "rank", "lat_cell", "lon_cell", "tracks", "share"))


def decade(year: str = "year"):
    return (F.col(year) - F.pmod(F.col(year), F.lit(10))).cast("int")


def genre_share_by_decade(tracks: DataFrame, genre_labels: DataFrame) -> DataFrame:
    """Share of each genre among the labelled, dated tracks of each decade."""
    dated = (distinct_tracks(tracks.select("track_id", "year").filter(F.col("year") != 0))
             .join(labels(genre_labels), "track_id")
             .withColumn("decade", decade()))
    counts = dated.groupBy("decade", "genre").agg(
        F.count_distinct("track_id").alias("tracks"))
    return counts.withColumn(
        "share", F.col("tracks") / F.sum("tracks").over(Window.partitionBy("decade")))


def label_crosstab(genre_labels: DataFrame, style_labels: DataFrame) -> DataFrame:
    """Tracks per (genre, style) over both label sets; the catalogue is not needed."""
    both = labels(genre_labels).join(labels(style_labels, "style"), "track_id")
    return both.groupBy("genre", "style").agg(
        F.count_distinct("track_id").alias("tracks"))


def hotness_by_genre_year(tracks: DataFrame, genre_labels: DataFrame) -> DataFrame:
    """Mean finite song and artist hotness per (genre, year), year 0 dropped."""
    cols = ["track_id", "year", "song_hotttnesss", "artist_hotttnesss"]
    joined = (distinct_tracks(tracks.select(*cols).filter(F.col("year") != 0))
              .join(labels(genre_labels), "track_id"))
    song = F.when(is_finite("song_hotttnesss"), F.col("song_hotttnesss"))
    artist = F.when(is_finite("artist_hotttnesss"), F.col("artist_hotttnesss"))
    return joined.groupBy("genre", "year").agg(
        F.count_distinct("track_id").alias("tracks"),
        F.avg(song).alias("avg_song_hotness"),
        F.avg(artist).alias("avg_artist_hotness"),
        F.count(song).alias("rated"))


def artist_profile(tracks: DataFrame, genre_labels: DataFrame) -> DataFrame:
    """Per artist: name, track count, dominant genre, mean hotness, usual place.

    Three aggregates keyed by artist (with the genre and the place as second
    keys where a mode is needed) are joined on artist_id. Each is partially
    aggregated before its shuffle, so an artist with a very large share of the
    catalogue does not land whole on one task.
    """
    cat = distinct_tracks(tracks.select(
        "track_id", "artist_id", "artist_name", "artist_location", "artist_hotttnesss"))
    hot = F.when(is_finite("artist_hotttnesss"), F.col("artist_hotttnesss"))
    base = cat.groupBy("artist_id").agg(
        F.min("artist_name").alias("artist_name"),
        F.count_distinct("track_id").alias("tracks"),
        F.avg(hot).alias("avg_hotness"))
    genre_counts = (cat.select("track_id", "artist_id")
                    .join(labels(genre_labels), "track_id")
                    .groupBy("artist_id", "genre").agg(F.count_distinct("track_id").alias("n")))
    top_genre = genre_counts.groupBy("artist_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("genre"))).getField("genre")
        .alias("top_genre"))
    place_counts = (cat.filter(F.col("artist_location").isNotNull())
                    .groupBy("artist_id", "artist_location").agg(F.count("*").alias("n")))
    location = place_counts.groupBy("artist_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("artist_location")))
        .getField("artist_location").alias("location"))
    return (base.join(top_genre, "artist_id", "left")
            .join(location, "artist_id", "left")
            .select("artist_id", "artist_name", "tracks", "top_genre",
                    "avg_hotness", "location"))
