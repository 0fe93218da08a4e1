"""Clustering jobs: k-means on scaled song features, sweeps, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from songlytics.functions.features import SCALED_FEATURES
from songlytics.operators import catalogue as cat
from songlytics.operators import clustering as km
from songlytics.operators import features as feat
from songlytics.operators.cleaning import counted_reports, labels
from songlytics.plans._io import out_folder, tables, write_table
from songlytics.session import materialize
from songlytics.sources import track_files as tf

CENTRE_NAMES = ["c_duration", "c_loudness", "c_hotness", "c_speed"]
SWEEP_KS = list(range(2, 21))
#: Songs whose long-form features one task turns into vectors (about).
SONGS_PER_TASK = 20_000


def song_features(spark: SparkSession, data_dir: str, keep=("title",)) -> DataFrame:
    """Scaled features of every usable song, checkpointed for the fits."""
    (tracks,) = tables(spark, data_dir, "tracks")
    scaled, _ = feat.scaled_features(tracks, keep=list(keep))
    return materialize(spark, scaled)


def clustered_songs(spark: SparkSession, data_dir: str, k: int = 7,
                    keep=("title",)) -> tuple[DataFrame, km.Centres]:
    """(songs with cluster and dist2, centres) for a k-means fit on scaled features."""
    songs = song_features(spark, data_dir, keep)
    centres = km.fit_centres(songs, SCALED_FEATURES, k)
    return km.assign(songs, SCALED_FEATURES, centres), centres


def song_clusters(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Seven clusters of songs by their scaled features; centres and assignments written."""
    path = out_folder(spark, out_dir, "song_clusters")
    clustered, centres = clustered_songs(spark, data_dir)
    write_table(km.centres_frame(spark, centres, CENTRE_NAMES), f"{path}/centres")
    write_table(clustered.select("song_id", "cluster", *SCALED_FEATURES, "dist2"),
                f"{path}/assignments")
    return spark.read.parquet(f"{path}/assignments")


def save_clusters(spark: SparkSession, data_dir: str, path: str, k: int = 7) -> None:
    """Fit the catalogue's songs and write what placing further songs takes: ``centres`` and ``ranges``."""
    (tracks,) = tables(spark, data_dir, "tracks")
    songs = materialize(spark, feat.usable_songs(tracks))
    write_table(feat.feature_ranges(songs), f"{path}/ranges")
    ranges = feat.collect_ranges(spark.read.parquet(f"{path}/ranges"))
    centres = km.fit_centres(feat.scale_songs(songs, ranges), SCALED_FEATURES, k)
    write_table(km.centres_frame(spark, centres, CENTRE_NAMES), f"{path}/centres")


def cluster_new_songs(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      model_dir: str | None = None) -> DataFrame:
    """Delivered songs that the catalogue lacks, each in the nearest of its clusters.

    Centres and ranges are those saved in ``model_dir``; without it, the
    catalogue is fitted first and they are saved below the output folder. Songs
    are scaled with the catalogue's ranges and so may lie outside 1 to 5. A
    song's row does not depend on what else was delivered. Deliveries without a
    song id are ignored.
    """
    tracks, files = tables(spark, data_dir, "tracks", "track_files")
    path = out_folder(spark, out_dir, "cluster_new_songs")
    if model_dir is None:
        model_dir = f"{path}/model"
        save_clusters(spark, data_dir, model_dir)
    ranges = feat.collect_ranges(spark.read.parquet(f"{model_dir}/ranges"))
    centres = [[r[c] for c in CENTRE_NAMES] for r in spark.read.parquet(f"{model_dir}/centres").orderBy("cluster").collect()]
    newest = cat.newest_per_track(tf.deliveries(files).filter(F.col("song_id").isNotNull()))
    songs = feat.usable_songs(newest.join(tracks.select("song_id"), "song_id", "left_anti"))
    placed = km.assign(feat.scale_songs(songs, ranges), SCALED_FEATURES, centres)
    write_table(placed, f"{path}/assignments")
    return spark.read.parquet(f"{path}/assignments")


def elbow_sweep(spark: SparkSession, data_dir: str, ks=SWEEP_KS) -> DataFrame:
    """Centre, size and squared error of every cluster for k = 2 to 20."""
    songs = song_features(spark, data_dir, keep=())
    fits = km.sweep(songs, SCALED_FEATURES, ks)
    centres = None
    for k, c in sorted(fits.items()):
        frame = km.centres_frame(spark, c, CENTRE_NAMES, k=k)
        centres = frame if centres is None else centres.unionByName(frame)
    members = km.sweep_members(songs, SCALED_FEATURES, fits)
    return (centres.join(members, ["k", "cluster"], "left")
            .select("k", "cluster", *CENTRE_NAMES,
                    F.coalesce("members", F.lit(0)).cast("long").alias("members"),
                    F.coalesce("sse", F.lit(0.0)).alias("sse")))


def choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The elbow of the sweep: the k farthest below the chord of its ends."""
    sweep = elbow_sweep(spark, data_dir)
    curve = sweep.groupBy("k").agg(F.sum("sse").alias("wsse"))
    return km.elbow_knee(curve)


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, mean raw features and dominant genre of each of the seven clusters."""
    (genres,) = tables(spark, data_dir, "genre_labels")
    raw = ["duration", "loudness", "artist_hotttnesss", "speed"]
    clustered, _ = clustered_songs(spark, data_dir, keep=tuple(raw))
    with_genre = clustered.join(labels(genres), "track_id", "left")
    base = clustered.groupBy("cluster").agg(
        F.count("*").alias("songs"),
        F.avg("duration").alias("avg_duration"), F.avg("loudness").alias("avg_loudness"),
        F.avg("artist_hotttnesss").alias("avg_hotness"), F.avg("speed").alias("avg_speed"))
    counts = (with_genre.filter(F.col("genre").isNotNull())
              .groupBy("cluster", "genre").agg(F.count_distinct("song_id").alias("n")))
    top = counts.groupBy("cluster").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("genre"))).alias("t"),
        F.sum("n").alias("labelled"))
    return (base.join(top, "cluster", "left")
            .select("cluster", "songs", "avg_duration", "avg_loudness", "avg_hotness",
                    "avg_speed", F.col("t.genre").alias("top_genre"),
                    ((-F.col("t.neg")) / F.col("labelled")).alias("top_share")))


def listener_cluster_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each listener's plays falling in each song cluster."""
    (plays,) = tables(spark, data_dir, "play_counts")
    clustered, _ = clustered_songs(spark, data_dir, keep=())
    per_song = (counted_reports(plays).groupBy("user_id", "song_id")
                .agg(F.sum("play_count").alias("plays")))
    joined = per_song.join(clustered.select("song_id", "cluster"), "song_id")
    per_cluster = joined.groupBy("user_id", "cluster").agg(F.sum("plays").alias("plays"))
    total = F.sum("plays").over(Window.partitionBy("user_id"))
    return per_cluster.withColumn(
        "share", F.when(total > 0, F.col("plays") / total))


def feature_vectors(with_genre: DataFrame, genre_names: list[str], names: list[str]) -> DataFrame:
    """One row per song with its extended features as columns ``names``.

    A song's row becomes dozens on the way, so of many songs a task gets a
    bounded number, with all rows of each.
    """
    tasks = -(-with_genre.count() // SONGS_PER_TASK)
    if tasks > with_genre.sparkSession.sparkContext.defaultParallelism:
        with_genre = with_genre.repartition(tasks, "song_id")
    long = feat.extended_features(with_genre, genre_names)
    return long.groupBy("song_id").pivot("feature", names).agg(F.first("value"))


def cluster_songs_extended(spark: SparkSession, data_dir: str, k: int = 7,
                           out_dir: str | None = None) -> DataFrame:
    """Seven clusters over scaled features plus one-hot mode and genre."""
    (tracks, genres) = tables(spark, data_dir, "tracks", "genre_labels")
    scaled, _ = feat.scaled_features(tracks, keep=["mode"])
    with_genre = materialize(spark, feat.song_genres(scaled, genres))
    genre_names = feat.genre_list(with_genre)
    names = [*SCALED_FEATURES, "mode_0", "mode_1", *[f"genre_{g}" for g in genre_names]]
    wide = materialize(spark, feature_vectors(with_genre, genre_names, names))
    cols = [f"f{i}" for i in range(len(names))]
    wide = wide.select("song_id", *[F.col(f"`{n}`").alias(c) for n, c in zip(names, cols)])
    centres = km.fit_centres(wide, cols, k)
    path = out_folder(spark, out_dir, "cluster_songs_extended")
    write_table(km.centres_frame(spark, centres, names), f"{path}/centres")
    assigned = km.assign(wide, cols, centres).select("song_id", "cluster", "dist2")
    write_table(assigned, f"{path}/assignments")
    return spark.read.parquet(f"{path}/assignments")
