"""Recommendations learned from play counts alone, by matrix factorisation.

Spark's alternating least squares fits one vector per listener and per song
to the history, with plays as strength of interest. A score is the product of
two vectors, so it cannot exceed the product of their lengths. Songs are cut
into blocks by falling length: every listener meets the block of the longest
vectors first and then only those blocks that can still beat the songs found
there. No song is left out that could enter a listener's list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songlytics.session import checkpoint_root, materialize

#: Songs in a block (at most) and listeners that meet it together.
BLOCK_SONGS = 16_384
PACK_USERS = 1024
#: Copies of each block, so that many tasks share its visitors.
SLICES = 16


def dense_numbers(spark: SparkSession, df: DataFrame, col: str, name: str) -> DataFrame:
    """(``col``, ``name``): the distinct values of ``col`` numbered from 0 without gaps.

    Rows are numbered within their partition, then shifted by the rows of
    the partitions before it.
    """
    rows = materialize(spark, df.select(col).distinct().withColumn("n", F.monotonically_increasing_id()))
    rows = rows.select(col, F.shiftright("n", 33).alias("part"), F.col("n").bitwiseAND((1 << 33) - 1).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("part").count()
              .select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    return materialize(spark, rows.join(starts, "part").select(col, (F.col("n") + F.col("start")).cast("int").alias(name)))


def fit(spark: SparkSession, history: DataFrame, rank: int = 16, seed: int = 42) -> ALSModel:
    """A model of ``history`` (user, song, plays > 0); plays count by their logarithm."""
    checkpoint_root(spark)  # long lineages of the iterations are cut there
    als = ALS(rank=rank, maxIter=10, regParam=0.05, implicitPrefs=True, alpha=10.0, seed=seed,
              userCol="user", itemCol="song", ratingCol="strength")
    return als.fit(history.select("user", "song", F.log1p("plays").cast("float").alias("strength")))


def _best_of_block(n: int):
    """A task that finds the ``n`` best unplayed songs of a block for each of its visitors."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for visitors, songs in zip(batch.column("visitors"), batch.column("songs")):
                user, at, reach, known = visitors.values.flatten()
                song, places = songs.values.flatten()
                song, user, reach = song.to_numpy(), user.to_numpy(), reach.to_numpy()
                order = np.argsort(song)
                song, places = song[order], places.flatten().to_numpy().reshape(len(song), -1)[order].T
                at = at.flatten().to_numpy().reshape(len(user), -1)
                played = known.flatten().to_numpy()
                player = np.repeat(np.arange(len(user)), known.value_lengths().to_numpy())
                for start in range(0, len(user), 128):
                    scores = at[start:start + 128] @ places
                    mine = (player >= start) & (player < start + 128)
                    scores[player[mine] - start, np.searchsorted(song, played[mine])] = -np.inf
                    least = reach[start:start + 128]
                    if len(song) > n and np.isneginf(least).any():
                        least = np.maximum(least, np.partition(scores, len(song) - n, axis=1)[:, len(song) - n])
                    row, place = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
                    score = scores[row, place]
                    order = np.lexsort((place, -score, row))
                    row, place, score = row[order], place[order], score[order]
                    best = np.arange(len(row)) - np.searchsorted(row, row) < n
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(user[start + row[best]]), pa.array(song[place[best]]), pa.array(score[best].astype(np.float64))],
                        ["user", "song", "score"])
    return search


def unplayed(spark: SparkSession, model: ALSModel, history: DataFrame, n: int = 15,
             block_songs: int = BLOCK_SONGS) -> DataFrame:
    """(user, song, score): at least the ``n`` best songs that each listener has not played."""
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    factors = model.itemFactors.select(F.col("id").alias("song"), "features", length.alias("length"))
    ranges = -(-factors.count() // (8 * block_songs)) or 1
    # Numbers are consecutive within a range, so each run of block_songs numbers is a block.
    songs = materialize(spark, factors.repartitionByRange(ranges, F.desc("length"), "song")
                        .sortWithinPartitions(F.desc("length"), "song").withColumn("n", F.monotonically_increasing_id())
                        .select("song", "features", "length", F.shiftright("n", 33).alias("part"),
                                F.floor(F.col("n").bitwiseAND((1 << 33) - 1) / block_songs).alias("place"))
                        .withColumn("block", F.shiftleft("part", 33) + F.col("place")).drop("part", "place"))
    blocks = materialize(spark, songs.groupBy("block").agg(
        F.max("length").alias("most"), F.collect_list(F.struct("song", "features")).alias("songs")))
    played = materialize(spark, history.join(songs.select("song", "block"), "song")
                         .groupBy("user", "block").agg(F.collect_list("song").alias("known")))
    users = model.userFactors.select(F.col("id").alias("user"), "features", length.alias("length"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def visit(visits: DataFrame) -> DataFrame:
        """Hits of the visits (user, features, reach, block)."""
        visitor = F.struct("user", "features", "reach", F.coalesce("known", F.array().cast("array<int>")).alias("known"))
        pack = F.floor(F.col("user") / PACK_USERS)
        packs = (visits.join(played, ["user", "block"], "left").groupBy("block", pack.alias("pack"))
                 .agg(F.collect_list(visitor).alias("visitors")).withColumn("slice", F.pmod("pack", F.lit(SLICES))))
        copies = blocks.select("block", "songs", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SLICES - 1).cast("bigint"))).alias("slice"))
        return (packs.repartition(tasks, "block", "slice").join(copies, ["block", "slice"]).select("visitors", "songs")
                .mapInArrow(_best_of_block(n), "user int, song int, score double"))

    first = materialize(spark, visit(users.withColumn("block", F.lit(0).cast("bigint"))
                                     .withColumn("reach", F.lit(float("-inf")).cast("float"))))
    reached = first.groupBy("user").agg(F.when(F.count("*") >= n, F.min("score")).alias("reach"))
    # A little more than the product of the lengths, as sums are rounded.
    further = (users.join(reached, "user", "left").withColumn("reach", F.coalesce("reach", F.lit(float("-inf"))).cast("float"))
               .join(F.broadcast(blocks.select("block", "most").filter("block > 0")),
                     F.col("length") * F.col("most") * (1 + 1e-5) + 1e-9 >= F.col("reach"))
               .select("user", "features", "reach", "block"))
    return first.union(visit(further))


def recommend(spark: SparkSession, history: DataFrame, n: int = 15) -> tuple[DataFrame, ALSModel | None]:
    """(user_id, rank, song_id, score) for every listener of ``history``, and the fitted model.

    ``history`` has user_id, song_id and plays > 0, one row per pair. An
    empty history gives no rows and no model.
    """
    users = dense_numbers(spark, history, "user_id", "user")
    songs = dense_numbers(spark, history, "song_id", "song")
    numbered = materialize(spark, history.join(users, "user_id").join(songs, "song_id")
                           .select("user", "song", "plays"))
    if numbered.isEmpty():
        return spark.createDataFrame([], "user_id string, rank int, song_id string, score double"), None
    model = fit(spark, numbered)
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("song_id"))
    ranked = (unplayed(spark, model, numbered, n).join(users, "user").join(songs, "song")
              .withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= n))
    return ranked.select("user_id", "rank", "song_id", "score"), model
