"""Small hand-built tables with answers worked out by hand.

All rows are made up for the tests. Eight tracks cover: confidence below,
at and without a value; a zero signature; a missing hotness; unknown year;
missing coordinates; an unlabelled track; plays of a song with no features
and of a song outside the catalogue.
"""

import math
import os

import pytest

from songlytics.functions.features import SCALED_FEATURES
from songlytics.plans import features, lyrics, plays, trends
from songlytics.sources import lyrics as src
from songlytics.sources.tables import SCHEMAS, TRACK_COLUMNS

SONGS = [
    # track, song, title, duration, loudness, hotness, tempo, sig, conf, year, lat, lon
    ("T1", "S1", "Alpha", 100.0, -20.0, 0.0, 80.0, 4, 0.9, 1999, 30.0, -90.0),
    ("T2", "S2", "Bravo", 150.0, -20.0, 0.25, 120.0, 3, 0.4, 1999, 36.0, -87.0),
    ("T3", "S3", "Chime", 100.0, -15.0, 0.0, 60.0, 3, 0.5, 2005, None, None),
    ("T4", "S4", "Delta", 300.0, 0.0, 1.0, 180.0, 3, None, 2005, 52.5, 13.4),
    ("T5", "S5", "Echo", 250.0, -5.0, 1.0, 200.0, 0, 0.0, 0, 51.5, -0.1),
    ("T6", "S6", "Fox", 300.0, -5.0, 0.75, 240.0, 4, 1.0, 2005, 52.5, 13.4),
    ("T7", "S7", "Golf", 200.0, -10.0, None, 120.0, 4, 0.9, 2005, 18.0, -77.0),
    ("T8", "S8", "Hotel", 200.0, -10.0, 0.5, 120.0, 0, 0.9, 1999, None, None),
]
GENRES = [("T1", "Country"), ("T2", "Country"), ("T3", "Religious"), ("T4", "Electronic"),
          ("T5", "Electronic"), ("T6", "Electronic"), ("T7", "Reggae")]
PLAYS = [("U1", "S7", 20), ("U1", "S1", 10), ("U1", "S4", 7), ("U1", "S9", 1),
         ("U2", "S2", 5), ("U2", "S3", 5)]
LYRICS = ["# raw lyrics", "%i,the,love,lord,beat,road", "T1,101,1:2,3:1,6:4",
          "T2,102,2:3,3:2,6:1", "T3,103,1:1,3:1,4:5", "T4,104,2:1,5:6", "T5,105"]


@pytest.fixture(scope="module")
def fixture_dir(spark, tmp_path_factory):
    import datetime as dt
    folder = str(tmp_path_factory.mktemp("worked"))
    rows = []
    for t, s, title, dur, loud, hot, tempo, sig, conf, year, lat, lon in SONGS:
        rec = dict.fromkeys(TRACK_COLUMNS)
        rec.update(track_id=t, song_id=s, title=title, artist_id="A", artist_name="Band",
                   duration=dur, loudness=loud, artist_hotttnesss=hot, tempo=tempo,
                   time_signature=sig, time_signature_confidence=conf, year=year,
                   artist_latitude=lat, artist_longitude=lon, key=0, mode=1)
        rows.append(tuple(rec[c] for c in TRACK_COLUMNS))
    t0 = dt.datetime(2011, 1, 1)
    tables = {
        "tracks": rows,
        "genre_labels": GENRES,
        "style_labels": [("T1", "Style_1")],
        "play_counts": [(u, s, n, t0, t0) for u, s, n in PLAYS],
        "lyric_lines": [("lyrics/f-train.txt", i + 1, line) for i, line in enumerate(LYRICS)],
        "stop_words": [("i",), ("the",)],
    }
    for name, data in tables.items():
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_speed_repairs_signature(spark, fixture_dir):
    got = {r["track_id"]: r["speed"] for r in features.song_speed(spark, fixture_dir).collect()}
    assert got == {"T1": 20.0, "T2": 30.0, "T3": 20.0, "T4": 60.0, "T5": 50.0,
                   "T6": 60.0, "T7": 30.0, "T8": None}


def test_scaling_drops_incomplete_songs(spark, fixture_dir):
    got = {r["song_id"]: tuple(r[c] for c in SCALED_FEATURES)
           for r in features.scaled_features(spark, fixture_dir).collect()}
    assert got == {"S1": (1, 1, 1, 1), "S2": (2, 1, 2, 2), "S3": (1, 2, 1, 1),
                   "S4": (5, 5, 5, 5), "S5": (4, 4, 5, 4), "S6": (5, 4, 4, 5)}


def test_genre_plays_and_year_trend(spark, fixture_dir):
    gp = {(r["user_id"], r["genre"]): r["plays"] for r in plays.genre_plays(spark, fixture_dir).collect()}
    assert gp == {("U1", "Reggae"): 20, ("U1", "Country"): 10, ("U1", "Electronic"): 7,
                  ("U2", "Country"): 5, ("U2", "Religious"): 5}
    gy = [(r["year"], r["genre"], r["tracks"]) for r in trends.genre_by_year(spark, fixture_dir).collect()]
    assert gy == [(2005, "Electronic", 2), (2005, "Reggae", 1), (2005, "Religious", 1),
                  (1999, "Country", 2), (0, "Electronic", 1)]


def test_density_cells_round_down(spark, fixture_dir):
    got = {(r["genre"], r["lat_cell"], r["lon_cell"]): r["tracks"]
           for r in trends.genre_density(spark, fixture_dir).collect()}
    assert got == {("Country", 3, -9): 2, ("Electronic", 5, 1): 2, ("Electronic", 5, -1): 1,
                   ("Reggae", 1, -8): 1}


def test_genre_words_remove_stop_words(spark, fixture_dir):
    got = {(r["genre"], r["word"]): (r["count"], r["rank"])
           for r in lyrics.genre_words(spark, fixture_dir).collect() if r["genre"] == "Country"}
    assert got == {("Country", "road"): (5, 1), ("Country", "love"): (3, 2)}


def test_idf_counts_the_empty_bag(spark, fixture_dir):
    got = {r["word"]: r["idf"] for r in lyrics.document_frequency(spark, fixture_dir).collect()}
    assert math.isclose(got["lord"], 2.098612, abs_tol=1e-6)
    assert math.isclose(got["love"], 1.405465, abs_tol=1e-6)
