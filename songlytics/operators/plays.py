"""Listening aggregates over play reports.

Reports are the largest input and one hit song can carry a large share of
them. Every job here first reduces reports to one row per (user_id, song_id),
dealt by both keys, and only then joins the catalogue, so the join and its
shuffle see at most one row per listener and song. AQE re-plans the
catalogue join at runtime: a small catalogue side is broadcast, and a skewed
partition of a sort-merge join is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from songlytics.operators.cleaning import (counted_reports, distinct_tracks,
                                           labels)
from songlytics.session import materialize


def user_song_plays(plays: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Counted plays summed per (user_id, song_id), with the report count.

    With ``users`` given, only reports of the listeners in its ``user_id``
    column count; the others are dropped before any shuffle of reports.

    Reports are hash-partitioned once by (user_id, song_id): removing exact
    copies and summing per listener and song both group on a superset of
    those keys, so one exchange serves both. A hit song is spread over its
    listeners, not gathered in one task.
    """
    usable = plays.filter(F.col("play_count") >= 0)
    if users is not None:
        usable = usable.join(users, "user_id", "left_semi")
    reports = usable.repartition("user_id", "song_id").distinct()
    return reports.groupBy("user_id", "song_id").agg(
        F.sum("play_count").alias("plays"), F.count("*").alias("reports"))


def song_genres(tracks: DataFrame, genre_labels: DataFrame) -> DataFrame:
    """(song_id, track_id, year, genre) for every labelled catalogue track."""
    return (distinct_tracks(tracks.select("track_id", "song_id", "year"))
            .join(labels(genre_labels), "track_id"))


def labelled_user_song_plays(plays: DataFrame, tracks: DataFrame,
                             genre_labels: DataFrame) -> DataFrame:
    """Per (user, song) plays joined to each labelled track of the song."""
    return user_song_plays(plays).join(song_genres(tracks, genre_labels), "song_id")


def genre_plays(plays: DataFrame, tracks: DataFrame,
                genre_labels: DataFrame) -> DataFrame:
    """Plays per (user_id, genre): one count per matching labelled track."""
    return (labelled_user_song_plays(plays, tracks, genre_labels)
            .groupBy("user_id", "genre").agg(F.sum("plays").alias("plays")))


def plays_by_release_year(plays: DataFrame, tracks: DataFrame,
                          genre_labels: DataFrame) -> DataFrame:
    """Plays, listeners and songs per (release year, genre)."""
    return (labelled_user_song_plays(plays, tracks, genre_labels)
            .groupBy("year", "genre").agg(
                F.sum("plays").alias("plays"),
                F.count_distinct("user_id").alias("listeners"),
                F.count_distinct("song_id").alias("songs")))


def song_play_totals(plays: DataFrame) -> DataFrame:
    """Plays, reports and distinct listeners per song, catalogue or not."""
    return user_song_plays(plays).groupBy("song_id").agg(
        F.sum("plays").alias("plays"),
        F.sum("reports").alias("reports"),
        F.count("*").alias("listeners"))


def song_titles(tracks: DataFrame, genre_labels: DataFrame) -> DataFrame:
    """Genre and title of each song from its smallest labelled track_id."""
    cat = distinct_tracks(tracks.select("track_id", "song_id", "title"))
    chosen = (cat.join(labels(genre_labels), "track_id")
              .groupBy("song_id")
              .agg(F.min(F.struct("track_id", "genre", "title")).alias("t")))
    return chosen.select("song_id", F.col("t.genre").alias("genre"),
                         F.col("t.title").alias("title"))


def top_songs_by_genre(plays: DataFrame, tracks: DataFrame,
                       genre_labels: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most-played songs of each genre with titles."""
    totals = counted_reports(plays).groupBy("song_id").agg(
        F.sum("play_count").alias("plays"))
    ranked = Window.partitionBy("genre").orderBy(F.desc("plays"), F.asc("song_id"))
    return (totals.join(song_titles(tracks, genre_labels), "song_id")
            .withColumn("rank", F.row_number().over(ranked).cast("int"))
            .filter(F.col("rank") <= top)
            .select("genre", "rank", "song_id", "title", "plays"))


def unknown_song_plays(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Reports of songs carried by no catalogue row, summarised per song.

    The unknown songs are found first, from song ids alone. As they are few as a rule,
    reports are reduced to theirs before any is shuffled, even if the
    catalogue is large. Reports are then summed per (listener, song) and, partially,
    per song, so the reports of one song are never gathered in one task.
    """
    usable = plays.filter(F.col("play_count") >= 0)
    unknown = materialize(plays.sparkSession, usable.select("song_id").distinct().join(
        tracks.select("song_id").distinct(), "song_id", "left_anti"))
    reports = (usable.join(unknown, usable["song_id"].eqNullSafe(unknown["song_id"]), "left_semi")
               .repartition("user_id", "song_id").distinct())
    per_pair = reports.groupBy("user_id", "song_id").agg(
        F.count("*").alias("reports"),
        F.sum("play_count").alias("plays"),
        F.min("reported_at").alias("first_reported"),
        F.max("reported_at").alias("last_reported"))
    return per_pair.groupBy("song_id").agg(
        F.sum("reports").alias("reports"),
        F.sum("plays").alias("plays"),
        F.count("user_id").alias("listeners"),
        F.min("first_reported").alias("first_reported"),
        F.max("last_reported").alias("last_reported"))


def user_taste_profile(genre_play_totals: DataFrame) -> DataFrame:
    """Favourite genre, its share and the number of genres played per user."""
    ranked = genre_play_totals.groupBy("user_id").agg(
        F.min(F.struct((-F.col("plays")).alias("neg"), F.col("genre"))).alias("fav"),
        F.sum("plays").alias("total_plays"),
        F.count(F.when(F.col("plays") > 0, True)).alias("genres"))
    return (ranked.filter(F.col("total_plays") > 0)
            .select("user_id",
                    F.col("fav.genre").alias("favourite"),
                    (-F.col("fav.neg")).alias("favourite_plays"),
                    "total_plays",
                    ((-F.col("fav.neg")) / F.col("total_plays")).alias("share"),
                    "genres"))


def genre_cooccurrence(genre_play_totals: DataFrame, top: int = 3) -> DataFrame:
    """How many listeners have two genres together among their ``top`` genres.

    Each listener gives one row per pair of their top genres and one per single
    genre (a pair with itself), so one count serves both; the counted pairs
    are at most the square of the number of genres.
    """
    order = Window.partitionBy("user_id").orderBy(F.desc("plays"), F.asc("genre"))
    tops = (genre_play_totals.filter(F.col("plays") > 0)
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .groupBy("user_id").agg(F.collect_list("genre").alias("genres")))
    counts = (tops.select("genres", F.explode("genres").alias("genre_a"))
              .select("genre_a", F.explode("genres").alias("genre_b"))
              .filter(F.col("genre_a") <= F.col("genre_b"))
              .groupBy("genre_a", "genre_b").agg(F.count("*").alias("listeners")))
    alone = F.when(F.col("genre_a") == F.col("genre_b"), F.col("listeners"))
    return (counts
            .withColumn("listeners_a", F.max(alone).over(Window.partitionBy("genre_a")))
            .withColumn("listeners_b", F.max(alone).over(Window.partitionBy("genre_b")))
            .filter(F.col("genre_a") < F.col("genre_b")))


def genre_listeners_approx(plays: DataFrame, tracks: DataFrame,
                           genre_labels: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct listeners per genre, exact plays."""
    return (labelled_user_song_plays(plays, tracks, genre_labels)
            .groupBy("genre").agg(
                F.approx_count_distinct("user_id", rsd).alias("listeners_approx"),
                F.sum("plays").alias("plays")))


def artist_plays(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Plays, listeners, songs played and most-played song per artist.

    A song belongs to the artist of its smallest catalogue track_id; reports
    of songs outside the catalogue drop out. Reports are reduced to one row
    per (listener, song) before the catalogue join.
    """
    owner = (distinct_tracks(tracks.select("track_id", "song_id", "artist_id"))
             .groupBy("song_id").agg(F.min(F.struct("track_id", "artist_id")).alias("t"))
             .select("song_id", F.col("t.artist_id").alias("artist_id")))
    pairs = user_song_plays(plays)
    per_song = pairs.groupBy("song_id").agg(F.sum("plays").alias("plays")).join(owner, "song_id")
    per_pair = pairs.join(owner, "song_id")
    top = per_song.groupBy("artist_id").agg(
        F.min(F.struct((-F.col("plays")).alias("neg"), F.col("song_id"))).getField("song_id")
        .alias("top_song"),
        F.count("*").alias("songs"))
    totals = (per_pair.groupBy("artist_id", "user_id").agg(F.sum("plays").alias("plays"))
              .groupBy("artist_id").agg(F.sum("plays").alias("plays"), F.count("user_id").alias("listeners")))
    return totals.join(top, "artist_id").select(
        "artist_id", "plays", "listeners", "songs", "top_song")
