"""Songs that share listeners, without comparing all songs of a listener.

The similarity of two songs is the share of their listeners who play both. Two
songs need a common listener to be alike at all, so pairs are made listener by
listener. That is cheap for the many listeners with up to ``LIGHT_SONGS``
songs. A listener of many thousand songs would make the square of that, yet
tells little, so such listeners are treated apart:

* Pairs that already share a light listener have their heavy ones counted by
  looking up those of the song that has fewer.
* Pairs that share heavy listeners only are alike by few listeners in many.
  Songs with the same heavy listeners differ for them only in their number of
  listeners, so the smallest songs of each such group stand for the rest. A
  song meets only those small enough to reach its ``top`` so far.

Both steps are exact. No song, listener or pair is left out that could change
a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from songlytics.session import materialize

LIGHT_SONGS = 500


def _similarity(shared: str = "shared") -> F.Column:
    return F.col(shared) / (F.col("size") + F.col("other_size") - F.col(shared))


def _best(pairs: DataFrame, top: int) -> DataFrame:
    """The ``top`` most similar other songs of every song, ties to the smaller id."""
    order = Window.partitionBy("song_id").orderBy(F.desc("similarity"), "other_id")
    return pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def _pairs_of_light(listens: DataFrame) -> DataFrame:
    """Pairs of songs with the number of light listeners they share, each pair once."""
    other = listens.select("user_id", F.col("song_id").alias("other_id"), F.col("size").alias("other_size"))
    return (listens.select("user_id", "song_id", "size").join(other, "user_id").filter(F.col("song_id") < F.col("other_id"))
            .groupBy("song_id", "other_id", "size", "other_size").agg(F.count("*").alias("shared")))


def _with_heavy(pairs: DataFrame, heavy: DataFrame, groups: DataFrame) -> DataFrame:
    """``pairs`` with the heavy listeners they share added to ``shared``."""
    counts = groups.select("song_id", "heavy")
    both = (pairs.select("song_id", "other_id").join(counts, "song_id")
            .join(counts.select(F.col("song_id").alias("other_id"), F.col("heavy").alias("other_heavy")), "other_id"))
    fewer = F.col("heavy") <= F.col("other_heavy")
    lookups = both.select("song_id", "other_id", F.when(fewer, F.col("song_id")).otherwise(F.col("other_id")).alias("asked"),
                          F.when(fewer, F.col("other_id")).otherwise(F.col("song_id")).alias("found"))
    extra = (lookups.join(heavy.select(F.col("song_id").alias("asked"), "user_id"), "asked")
             .join(heavy.select(F.col("song_id").alias("found"), "user_id"), ["found", "user_id"])
             .groupBy("song_id", "other_id").agg(F.count("*").alias("extra")))
    return (pairs.join(extra, ["song_id", "other_id"], "left")
            .withColumn("shared", F.col("shared") + F.coalesce("extra", F.lit(0))).drop("extra"))


def _pairs_of_heavy(spark: SparkSession, heavy: DataFrame, groups: DataFrame, reached: DataFrame, top: int) -> DataFrame:
    """Pairs (song, other) that share heavy listeners and may enter the song's ``top``.

    ``reached`` holds the similarity of the songs that have ``top`` others already.
    """
    smallest = Window.partitionBy("heavy", "mark_a", "mark_b").orderBy("size", "song_id")
    chosen = (groups.withColumn("place", F.row_number().over(smallest)).filter(F.col("place") <= top + 1)
              .select("song_id"))
    standing = materialize(spark, heavy.join(materialize(spark, chosen), "song_id")
                           .select("user_id", F.col("song_id").alias("other_id"), F.col("size").alias("other_size")))
    # Any heavy listener has more than top + 1 songs standing, so each of its songs reaches at least this much.
    of_user = Window.partitionBy("user_id").orderBy("other_size", "other_id")
    within = (standing.withColumn("place", F.row_number().over(of_user)).filter(F.col("place") <= top + 1)
              .groupBy("user_id").agg(F.max("other_size").alias("within")))
    least = (heavy.join(materialize(spark, within), "user_id").groupBy("song_id", "size").agg(F.min("within").alias("within"))
             .withColumn("least", 1 / (F.col("size") + F.col("within") - 1)))
    needed = F.greatest("least", F.coalesce("similarity", F.lit(0.0)))
    limit = F.floor(F.col("heavy") * (1 + 1 / needed) - F.col("size") + 1e-6)
    limits = (least.join(groups.select("song_id", "heavy"), "song_id").join(reached, "song_id", "left")
              .select("song_id", limit.alias("limit")).filter(F.col("limit") >= 1))
    # A join on the power of two of the size leaves out most songs that are too large.
    power = F.floor(F.log2(F.col("other_size").cast("double")))
    asking = (heavy.join(materialize(spark, limits), "song_id")
              .withColumn("power", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(F.log2(F.col("limit").cast("double")))))))
    return (asking.join(standing.withColumn("power", power), ["user_id", "power"])
            .filter((F.col("other_size") <= F.col("limit")) & (F.col("song_id") != F.col("other_id")))
            .groupBy("song_id", "other_id", "size", "other_size").agg(F.count("*").alias("shared")))


def played_together(spark: SparkSession, plays: DataFrame, top: int = 5, light_songs: int = LIGHT_SONGS) -> DataFrame:
    """For every song the ``top`` songs whose listeners overlap most with its own.

    Only reports with a positive count make a listener. Returns song_id, rank,
    other_id, shared (listeners of both) and similarity (their share among the
    listeners of either). ``light_songs`` must be greater than ``top``.
    """
    listens = materialize(spark, plays.filter(F.col("play_count") > 0).select("user_id", "song_id").distinct())
    # Pairs hold numbers in the order of the song ids, which take a fraction of the room.
    number = F.monotonically_increasing_id()
    sizes = materialize(spark, listens.groupBy("song_id").agg(F.count("*").alias("size")).orderBy("song_id").withColumn("song", number))
    songs = materialize(spark, listens.groupBy("user_id").agg(F.count("*").alias("songs")).withColumn("user", number))
    listens = materialize(spark, listens.join(sizes, "song_id").join(songs, "user_id")
                          .select(F.col("user").alias("user_id"), F.col("song").alias("song_id"), "size", "songs"))
    heavy = listens.filter(F.col("songs") > light_songs).select("user_id", "song_id", "size")
    pairs = _pairs_of_light(listens.filter(F.col("songs") <= light_songs))
    has_heavy = not songs.filter(F.col("songs") > light_songs).isEmpty()
    if has_heavy:
        mark = F.xxhash64("user_id")
        groups = materialize(spark, heavy.groupBy("song_id", "size").agg(
            F.count("*").alias("heavy"), F.bit_xor(mark).alias("mark_a"), F.sum(mark.cast("decimal(20,0)")).alias("mark_b")))
        pairs = _with_heavy(materialize(spark, pairs), heavy, groups)
    mirrored = F.explode(F.array(
        F.struct("song_id", "other_id", "size", "other_size"),
        F.struct(F.col("other_id").alias("song_id"), F.col("song_id").alias("other_id"),
                 F.col("other_size").alias("size"), F.col("size").alias("other_size"))))
    found = _best(pairs.select("shared", mirrored.alias("pair")).select("pair.*", "shared").withColumn("similarity", _similarity()), top)
    if has_heavy:
        found = materialize(spark, found)
        reached = found.filter(F.col("rank") == top).select("song_id", "similarity")
        more = _pairs_of_heavy(spark, heavy, groups, reached, top)
        # A pair found both ways has all its listeners in the first count.
        either = found.select("song_id", "other_id", "size", "other_size", "shared").union(more)
        counted = either.groupBy("song_id", "other_id", "size", "other_size").agg(F.max("shared").alias("shared"))
        found = _best(counted.withColumn("similarity", _similarity()), top)
    names = sizes.select(F.col("song_id").alias("name"), "song")
    found = found.withColumnsRenamed({"song_id": "song", "other_id": "other"}).join(names.withColumnRenamed("name", "song_id"), "song")
    found = found.join(names.select(F.col("name").alias("other_id"), F.col("song").alias("other")), "other")
    return found.select("song_id", F.col("rank").cast("int").alias("rank"), "other_id", "shared", "similarity")
