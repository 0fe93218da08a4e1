"""Clusters, sweeps, re-ranking and approximate jobs, recomputed from what they return."""

import json
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from songlytics.functions.features import SCALED_FEATURES
from songlytics.operators import clustering
from songlytics.operators import recommend as rec_ops
from songlytics.plans import clusters, lyrics, plays
from songlytics.sources.tables import read_table

CENTRE = clusters.CENTRE_NAMES


def coordinates(rows, names):
    return np.array([[r[n] for n in names] for r in rows])


def test_songs_join_the_nearest_written_centre(spark, small_dir, tmp_path):
    got = clusters.song_clusters(spark, small_dir, out_dir=str(tmp_path)).collect()
    centres = spark.read.parquet(str(tmp_path / "centres")).orderBy("cluster").collect()
    away = ((coordinates(got, SCALED_FEATURES)[:, None] - coordinates(centres, CENTRE)) ** 2).sum(axis=2)
    own = np.array([r["cluster"] for r in got])
    assert np.allclose(away[np.arange(len(got)), own], away.min(axis=1))
    assert np.allclose([r["dist2"] for r in got], away.min(axis=1))


def test_equally_near_centres_give_the_lower_cluster(spark):
    points = spark.createDataFrame([(0.0, 0.0), (3.0, 0.0)], "x double, y double")
    rows = clustering.assign(points, ["x", "y"], [[1.0, 0.0], [-1.0, 0.0], [5.0, 0.0]]).orderBy("x").collect()
    assert [r["cluster"] for r in rows] == [0, 0]


def test_sweep_sizes_and_errors_follow_from_the_centres(spark, small_dir):
    rows = clusters.elbow_sweep(spark, small_dir, ks=[2, 5]).collect()
    points = coordinates(clusters.song_features(spark, small_dir).collect(), SCALED_FEATURES)
    for k in (2, 5):
        own = sorted((r for r in rows if r["k"] == k), key=lambda r: r["cluster"])
        away = ((points[:, None] - coordinates(own, CENTRE)) ** 2).sum(axis=2)
        nearest = away.argmin(axis=1)
        assert [r["members"] for r in own] == np.bincount(nearest, minlength=len(own)).tolist()
        assert np.allclose([r["sse"] for r in own], np.bincount(nearest, away.min(axis=1), minlength=len(own)))


def test_elbow_is_farthest_below_the_chord(spark):
    curve = spark.createDataFrame([(2, 100.0), (3, 40.0), (4, 30.0), (5, 25.0), (6, 20.0)], "k int, wsse double")
    assert clustering.elbow_knee(curve).first()["k"] == 3


def test_cluster_shares_and_profiles_cover_all(spark, small_dir):
    shares = clusters.listener_cluster_affinity(spark, small_dir).groupBy("user_id").agg(
        F.sum("share").alias("all"), F.sum("plays").alias("plays"))
    assert shares.filter((F.col("plays") > 0) & (F.abs(F.col("all") - 1) > 1e-9)).isEmpty()
    profile = clusters.cluster_profile(spark, small_dir).collect()
    assert sum(r["songs"] for r in profile) == clusters.song_features(spark, small_dir).count()
    extended = clusters.cluster_songs_extended(spark, small_dir)
    assert extended.count() == extended.select("song_id").distinct().count() > 0


def test_approximate_jobs_stay_near_exact_counts(spark, sf_dir):
    tables = [read_table(spark, sf_dir, t) for t in ("play_counts", "tracks", "genre_labels")]
    exact = {r[0]: r[1] for r in plays.ops.labelled_user_song_plays(*tables)
             .groupBy("genre").agg(F.count_distinct("user_id")).collect()}
    got = {r["genre"]: r["listeners_approx"] for r in plays.genre_listeners_approx(spark, sf_dir).collect()}
    assert got.keys() == exact.keys() and all(abs(got[g] - n) <= 1 + 0.04 * n for g, n in exact.items())
    top = {(r["genre"], r["rank"], r["word"], r["count_approx"]) for r in lyrics.top_words_approx(spark, sf_dir).collect()}
    ranked = lyrics.genre_words(spark, sf_dir).filter("rank <= 50").collect()
    assert top == {(r["genre"], r["rank"], r["word"], r["count"]) for r in ranked}


def test_exported_bags_hold_the_decoded_words(spark, small_dir):
    bags = defaultdict(dict)
    for r in lyrics.src.track_bags(read_table(spark, small_dir, "lyric_lines")).collect():
        bags[r["track_id"]].update({r["word"]: r["count"]} if r["word"] is not None else {})
    got = {r["track_id"]: json.loads(r["bag"]) for r in lyrics.export_lyric_bags(spark, small_dir).collect()}
    assert got == bags


def test_vectors_of_many_songs_are_made_by_many_tasks(spark, monkeypatch):
    """Made-up songs of two genres."""
    monkeypatch.setattr(clusters, "SONGS_PER_TASK", 10)
    songs = spark.range(200).select(F.concat(F.lit("S"), "id").alias("song_id"), *[F.lit(2.0).alias(c) for c in SCALED_FEATURES],
                                    F.lit(1).alias("mode"), F.when(F.col("id") < 50, "Jazz").otherwise("Rock").alias("genre"))
    made = clusters.feature_vectors(songs, ["Jazz", "Rock"], [*SCALED_FEATURES, "mode_0", "mode_1", "genre_Jazz", "genre_Rock"])
    assert made.select(F.spark_partition_id()).distinct().count() > 10
    assert made.count() == 200 and made.filter("genre_Jazz = 5 AND genre_Rock = 1 AND mode_1 = 5 AND mode_0 = 1").count() == 50


def test_reranking_shuffles_the_songs_of_a_listener_once(spark):
    plays = spark.createDataFrame([("u", "a", 3, None, None)], "user_id string, song_id string, play_count bigint, reported_at timestamp, received_at timestamp")
    songs = spark.createDataFrame([(s, 0, x, x, x, x) for s, x in (("a", 0.1), ("b", 0.2), ("c", 0.5))],
                                  ["song_id", "cluster", *SCALED_FEATURES])
    genres = spark.createDataFrame([("b", "Rock"), ("c", "Folk")], "song_id string, genre string")
    likes = spark.createDataFrame([("u", "Folk", 7)], "user_id string, genre string, plays bigint")
    got = rec_ops.rerank(spark, plays, songs, genres, likes)
    assert [(r["rank"], r["song_id"], r["genre_plays"]) for r in got.orderBy("rank").collect()] == [(1, "c", 7), (2, "b", 0)]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(user_id#\d+, (song_id|genre)#", plan)
