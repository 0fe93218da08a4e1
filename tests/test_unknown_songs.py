"""Plays of songs that the catalogue lacks."""

from datetime import datetime

from songlytics.operators.plays import unknown_song_plays
from songlytics.sources.tables import PLAY_COUNTS


def test_reports_are_reduced_to_unknown_songs_before_they_are_summed(spark, tmp_path):
    day = datetime(2020, 1, 1)
    rows = [("u1", "known", 1), ("u1", "new", 2), ("u1", "new", 2), ("u2", "new", 3), ("u2", "new", -1), ("u3", None, 4), ("u3", "off", None)]
    plays = spark.createDataFrame([(*r, day, day) for r in rows], PLAY_COUNTS)
    spark.createDataFrame([("known",), (None,)], "song_id string").write.parquet(str(tmp_path / "catalogue"))
    got = unknown_song_plays(plays, spark.read.parquet(str(tmp_path / "catalogue")))
    assert {r[:4] for r in map(tuple, got.collect())} == {("new", 2, 5, 2), (None, 1, 4, 1)}
    assert not [f for f in got.inputFiles() if "catalogue" in f]
