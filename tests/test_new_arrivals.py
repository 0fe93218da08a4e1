"""Jobs for tracks that other jobs cannot reach: new songs, songs without words, remembered lines."""

import math
import random

import pandas as pd
import pytest

from songlytics.functions.features import SCALED_FEATURES
from songlytics.operators import sound
from songlytics.plans import clusters
from songlytics.sources.tables import read_table


def usable(row):
    return all(row[c] is not None and math.isfinite(row[c]) for c in ("duration", "loudness", "artist_hotttnesss", "speed"))


def test_new_songs_join_the_saved_clusters(spark, sf_dir, tmp_path):
    got = {r["song_id"]: r for r in clusters.cluster_new_songs(spark, sf_dir, out_dir=str(tmp_path)).collect()}
    centres = {r["cluster"]: [r[c] for c in clusters.CENTRE_NAMES] for r in spark.read.parquet(str(tmp_path / "model/centres")).collect()}
    ranges = spark.read.parquet(str(tmp_path / "model/ranges")).first()
    known = {r["song_id"] for r in read_table(spark, sf_dir, "tracks").select("song_id").collect()}
    newest = {}
    for f in read_table(spark, sf_dir, "track_files").collect():
        row = {**(f["analysis"][0].asDict() if f["analysis"] else {}), **(f["metadata"][0].asDict() if f["metadata"] else {})}
        if row.get("track_id") and row.get("song_id"):
            newest[row["track_id"]] = max(newest.get(row["track_id"], ()), (f["modified_at"], f["path"], row), key=lambda x: x[:2])
    want = {}
    for track_id, (_, _, row) in sorted(newest.items()):
        confidence = row["time_signature_confidence"]
        signature = 4 if confidence is not None and confidence < 0.5 else row["time_signature"]
        row["speed"] = row["tempo"] / signature if signature and row["tempo"] is not None else None
        if row["song_id"] not in known and usable(row):
            want.setdefault(row["song_id"], row)
    assert got.keys() == want.keys() and want
    for song, row in want.items():
        assert got[song]["track_id"] == row["track_id"]
        raw = {"duration": "duration", "loudness": "loudness", "hotness": "artist_hotttnesss", "speed": "speed"}
        point = [4 * (row[c] - ranges[f"min_{n}"]) / (ranges[f"max_{n}"] - ranges[f"min_{n}"]) + 1 for n, c in raw.items()]
        assert [got[song][c] for c in SCALED_FEATURES] == pytest.approx(point)
        away = {c: sum((a - b) ** 2 for a, b in zip(point, centre)) for c, centre in centres.items()}
        assert got[song]["dist2"] == pytest.approx(min(away.values())) == pytest.approx(away[got[song]["cluster"]])
    again = clusters.cluster_new_songs(spark, sf_dir, model_dir=str(tmp_path / "model"))
    assert {r["song_id"]: r for r in again.collect()} == got


def test_genres_that_sound_different_are_told_apart(spark):
    """Made-up songs: one genre lies in two places, on either side of another."""
    rng = random.Random(5)
    places = [("calm", 100, -20), ("loud", 200, -5), ("calm", 300, -20), ("long", 600, -10)]
    rows = [(f"t{i}", rng.gauss(d, 15), rng.gauss(l, 1), rng.random(), rng.uniform(20, 40), g)
            for i, (g, d, l) in enumerate(places * 100)]
    songs = spark.createDataFrame(pd.DataFrame(rows, columns=["track_id", "duration", "loudness", "artist_hotttnesss", "speed", "genre"]))
    training, test = songs.filter("hash(track_id) % 3 <> 0"), songs.filter("hash(track_id) % 3 = 0")
    report = sound.held_out_accuracy(sound.fit(training), training, test).first()
    assert report["accuracy"] > 95 and report["majority_accuracy"] < 65
    one = training.filter("genre = 'loud'")
    assert {(r["predicted"], r["probability"]) for r in sound.predict(sound.fit(one), test).collect()} == {("loud", 1.0)}
    assert sound.fit(songs.limit(0)) is None
