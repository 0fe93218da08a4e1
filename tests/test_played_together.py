"""Songs that share listeners, against reference SQL and with very active listeners."""

import random

import pytest

from songlytics.operators import together
from songlytics.operators.together import played_together
from songlytics.plans import plays
from tests.oracle import assert_same, duck

REPORTS = "user_id string, song_id string, play_count bigint"


def reference(listens):
    con = duck("")
    con.execute("CREATE TABLE play_counts (user_id VARCHAR, song_id VARCHAR, play_count BIGINT)")
    con.executemany("INSERT INTO play_counts VALUES (?, ?, ?)", listens)
    return con


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(plays.songs_played_together(spark, data_dir), duck(data_dir), plays.SONGS_PLAYED_TOGETHER_SQL)


@pytest.mark.parametrize("light_songs", [5, 9, 1000])
def test_any_limit_of_light_listeners_gives_the_same(spark, light_songs):
    """Made-up listeners, some of whom play nearly everything."""
    rng = random.Random(light_songs)
    songs = [f"s{i:03d}" for i in range(120)]
    listens = [(f"u{u:02d}", s, rng.choice([1, 1, 2, 0, -1, None])) for u in range(60)
               for s in rng.sample(songs, min(120, int(rng.paretovariate(0.8)) + 1))]
    listens += [("most", s, 3) for s in songs[:100]] + [("many", s, 3) for s in songs[60:]] + [("only", "alone", 1)]
    assert_same(played_together(spark, spark.createDataFrame(listens, REPORTS), light_songs=light_songs),
                reference(listens), plays.SONGS_PLAYED_TOGETHER_SQL)


def test_a_listener_of_fifty_thousand_songs(spark):
    """Pairs of all these songs would be over a billion."""
    listens = [("collector", f"s{i:05d}", 1) for i in range(50_000)] + [("other", "s00009", 1), ("other", "s40000", 1)]
    got = played_together(spark, spark.createDataFrame(listens, REPORTS)).cache()
    assert got.count() == 250_000
    of = {s: [(r["other_id"], r["shared"], r["similarity"]) for r in got.filter(f"song_id = '{s}'").orderBy("rank").collect()]
          for s in ("s00000", "s40000")}
    assert of["s00000"] == [(f"s0000{i}", 1, 1.0) for i in range(1, 6)]
    assert of["s40000"] == [("s00009", 2, 1.0)] + [(f"s0000{i}", 1, 0.5) for i in range(4)]


def test_pairs_hold_numbers_and_not_song_ids(spark, monkeypatch):
    """Made-up listeners; text ids would make up most of what is shuffled."""
    kinds, pairs = [], together._pairs_of_light
    monkeypatch.setattr(together, "_pairs_of_light", lambda listens: kinds.append(dict(listens.dtypes)) or pairs(listens))
    listens = [("u", "b", 1), ("u", "a", 1), ("v", "b", 1), ("v", "c", 1)]
    got = played_together(spark, spark.createDataFrame(listens, REPORTS)).filter("song_id = 'b'").orderBy("rank").collect()
    assert [(r["other_id"], r["shared"], r["similarity"]) for r in got] == [("a", 1, 0.5), ("c", 1, 0.5)]
    assert kinds[0]["user_id"] == kinds[0]["song_id"] == "bigint"
