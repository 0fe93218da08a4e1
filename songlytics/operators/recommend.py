"""Content-based recommendations: seeds from play history, neighbours in cluster.

For every listener the most-played songs that have features are the seeds.
Neighbours are computed once per distinct seed (many listeners share the
same hit as a seed), then the short lists are joined back to listeners.
That join is keyed by seed and a hit song is a hot key: the neighbour lists
(at most k rows per distinct seed) are stored first, so Spark broadcasts them
while they are small and otherwise leaves the hot seeds to AQE's skew-join
splitting. Seeds are stored too: reports are summed once, though the search
reads the seeds several times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songlytics.functions.features import SCALED_FEATURES
from songlytics.operators import neighbours
from songlytics.operators.plays import user_song_plays
from songlytics.session import materialize


def top_seeds(plays: DataFrame, songs: DataFrame, n: int = 3,
              users: DataFrame | None = None) -> DataFrame:
    """(user_id, rank, song_id, plays): top ``n`` songs with features per user."""
    per_song = user_song_plays(plays, users).join(songs.select("song_id"), "song_id", "left_semi")
    ranked = Window.partitionBy("user_id").orderBy(F.desc("plays"), F.asc("song_id"))
    return (per_song.withColumn("rank", F.row_number().over(ranked).cast("int"))
            .filter(F.col("rank") <= n)
            .select("user_id", "rank", "song_id", "plays"))


def seed_neighbours(spark: SparkSession, seeds: DataFrame, clustered: DataFrame, k: int,
                    include_seed: bool) -> DataFrame:
    """(seed_id, rank, song_id, score): k nearest songs of each seed in its cluster."""
    distinct = seeds.select(F.col("song_id").alias("qid")).distinct()
    queries = (clustered.withColumnRenamed("song_id", "qid")
               .join(distinct, "qid", "left_semi"))
    points = clustered.withColumnRenamed("song_id", "pid")
    found = neighbours.knn(spark, queries, points, SCALED_FEATURES, k,
                           group="cluster", exclude_self=not include_seed)
    return found.select(F.col("qid").alias("seed_id"), F.col("rank").cast("int"),
                        F.col("pid").alias("song_id"), "score")


def recommend(spark: SparkSession, plays: DataFrame, clustered: DataFrame,
              titles: DataFrame, n_seeds: int = 3, k: int = 4,
              include_seed: bool = True, users: DataFrame | None = None) -> DataFrame:
    """(user_id, seed_rank, rank, seed_id, seed_plays, song_id, score, title).

    ``titles`` maps song_id to the columns to attach (normally ``title``).
    ``users`` (a ``user_id`` column) asks for those listeners only.
    """
    seeds = materialize(spark, top_seeds(plays, clustered, n_seeds, users))
    lists = materialize(spark, seed_neighbours(spark, seeds, clustered, k, include_seed))
    return (seeds.select("user_id", F.col("rank").alias("seed_rank"),
                         F.col("song_id").alias("seed_id"), F.col("plays").alias("seed_plays"))
            .join(lists, "seed_id")
            .join(titles, "song_id", "left")
            .select("user_id", "seed_rank", "rank", "seed_id", "seed_plays", "song_id",
                    "score", *[c for c in titles.columns if c != "song_id"]))


def rerank(spark: SparkSession, plays: DataFrame, clustered: DataFrame,
           song_genres: DataFrame, user_genre_plays: DataFrame, n_seeds: int = 5,
           k: int = 3) -> DataFrame:
    """Pool each user's neighbours (seed excluded), order by favourite genres.

    A song reached from several seeds keeps its smallest score. Order: the
    user's plays of the song's genre (missing = 0) descending, then score,
    then song_id.

    Songs get their genre while they are still one short list per seed, and a
    listener's genre plays come as one map, so a listener's songs are shuffled
    once for all the steps that follow.
    """
    seeds = materialize(spark, top_seeds(plays, clustered, n_seeds))
    lists = materialize(spark, seed_neighbours(spark, seeds, clustered, k, False).join(song_genres, "song_id", "left"))
    pooled = (seeds.select("user_id", F.col("song_id").alias("seed_id"))
              .join(lists.select("seed_id", "song_id", "score", "genre"), "seed_id")
              .select("user_id", "song_id", "score", "genre").repartition("user_id")
              .groupBy("user_id", "song_id", "genre").agg(F.min("score").alias("score")))
    favourites = (user_genre_plays.filter(F.col("genre").isNotNull()).groupBy("user_id")
                  .agg(F.map_from_entries(F.collect_list(F.struct("genre", "plays"))).alias("favourites")))
    with_genre = (pooled.join(favourites, "user_id", "left")
                  .withColumn("genre_plays", F.coalesce(F.element_at("favourites", F.col("genre")), F.lit(0)).cast("long")))
    order = Window.partitionBy("user_id").orderBy(
        F.desc("genre_plays"), F.asc("score"), F.asc("song_id"))
    return (with_genre.withColumn("rank", F.row_number().over(order).cast("int"))
            .select("user_id", "rank", "song_id", "score", "genre", "genre_plays"))
