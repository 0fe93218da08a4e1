"""Loading raw text and CSV files, and recommendations for chosen or similar listeners."""

import csv
import io
import os
import re

import numpy as np
import pytest

from songlytics.operators import collaborative
from songlytics.operators.recommend import top_seeds
from songlytics.plans import ingest, lyrics
from songlytics.sources.tables import TRACK_COLUMNS, TRACKS, read_table


def test_csv_parts_equal_a_plain_reader(spark, odd_dir, tmp_path):
    out = str(tmp_path / "catalogue")
    got = ingest.load_catalogue_csv(spark, odd_dir, out_dir=out)
    kept = sorted((r["path"], r["track_id"], r["title"] or "", r["year"]) for r in got.collect())
    want, bad = [], 0
    for file in read_table(spark, odd_dir, "catalogue_csv").collect():
        header, *records = [r for r in csv.reader(io.StringIO(file["content"], newline="")) if r]
        for r in records:
            row = dict(zip(header, r))
            try:
                assert len(r) == len(header) and row["track_id"]
                for name in TRACK_COLUMNS:
                    kind = TRACKS[name].dataType.simpleString()
                    if row.get(name) and kind != "string":
                        {"int": int, "double": float}[kind](row[name])
                want.append((file["path"], row["track_id"], row.get("title", ""), int(row["year"]) if row.get("year") else None))
            except (AssertionError, ValueError):
                bad += 1
    assert kept == sorted(want)
    assert spark.read.parquet(f"{out}/rejects").count() == bad


def plain_records(spark, data_dir, table):
    """(path, record by column name) of every record of a table of CSV files; None if its cells are too many or few."""
    for file in read_table(spark, data_dir, table).collect():
        header, *records = [r for r in csv.reader(io.StringIO(file["content"], newline="")) if r]
        for r in records:
            yield file["path"], dict(zip(header, r)) if len(r) == len(header) else None


@pytest.mark.parametrize("folder", ["odd_dir", "sf_dir"])
def test_label_files_equal_a_plain_reader(spark, request, tmp_path, folder):
    data_dir, out = request.getfixturevalue(folder), str(tmp_path / "labels")
    got = sorted((r["path"], r["track_id"], r["kind"], r["label"] or "") for r in ingest.load_label_csv(spark, data_dir, out).collect())
    records = list(plain_records(spark, data_dir, "label_csv"))
    good = [(path, r) for path, r in records if r and r["track_id"]]
    assert got == sorted((path, r["track_id"], kind, r[kind]) for path, r in good for kind in ("genre", "style") if kind in r)
    assert spark.read.parquet(f"{out}/rejects").count() == len(records) - len(good) > 0


@pytest.mark.parametrize("folder", ["odd_dir", "sf_dir"])
def test_history_files_equal_a_plain_reader(spark, request, tmp_path, folder):
    data_dir, out = request.getfixturevalue(folder), str(tmp_path / "histories")
    got = sorted((r["path"], r["user_id"], r["song_id"], str(r["play_count"])) for r in ingest.load_play_histories(spark, data_dir, out).collect())
    records = list(plain_records(spark, data_dir, "history_csv"))
    good = [(path, r) for path, r in records if r and r["SongId"] and re.fullmatch(r"([+-]?[0-9]+)?", r["PlayCount"])]
    assert got == sorted((path, os.path.basename(path)[:-4], r["SongId"], str(int(r["PlayCount"]) if r["PlayCount"] else None))
                         for path, r in good)
    assert spark.read.parquet(f"{out}/rejects").count() == len(records) - len(good)


def test_one_long_history_loads_whole(spark, tmp_path):
    # A made-up listener with many songs: kept per row, the file's records would take 100 GB.
    lines = "".join(f"S{i},{i}\n" for i in range(100_000))
    history = spark.createDataFrame([("h/u1.csv", "SongId,PlayCount\n" + lines)], "path string, content string")
    history.write.parquet(str(tmp_path / "history_csv.parquet"))
    got = ingest.load_play_histories(spark, str(tmp_path), str(tmp_path / "out"))
    assert got.selectExpr("count(*)", "sum(play_count)", "max(user_id)").first() == (100_000, 4_999_950_000, "u1")


def test_lyric_folder_equals_the_table(spark, sf_dir, tmp_path):
    for i, file in enumerate(read_table(spark, sf_dir, "lyric_files").collect()):
        os.makedirs(tmp_path / "raw" / str(i))
        (tmp_path / "raw" / str(i) / "lyrics.txt").write_bytes(file["content"].replace("\n", "\r\n").encode())
    columns = ["line_no", "track_id", "lyrics_id", "word", "count"]
    table = lyrics.load_lyric_files(spark, sf_dir).select(columns)
    folder = lyrics.load_lyric_files(spark, sf_dir, folder=str(tmp_path / "raw")).select(columns)
    assert table.count() > 0 and table.exceptAll(folder).isEmpty() and folder.exceptAll(table).isEmpty()


def test_seeds_of_chosen_listeners_are_those_of_everyone(spark, sf_dir):
    plays = read_table(spark, sf_dir, "play_counts")
    songs = read_table(spark, sf_dir, "tracks").select("song_id").distinct()
    users = plays.select("user_id").distinct().orderBy("user_id").limit(7)
    some = {tuple(r) for r in top_seeds(plays, songs, 3, users).collect()}
    chosen = {r["user_id"] for r in users.collect()}
    assert some == {tuple(r) for r in top_seeds(plays, songs, 3).collect() if r["user_id"] in chosen}


def test_similar_listeners_recommend_songs_of_their_own_group(spark):
    # Made-up listeners in three groups; each plays about half of its group's songs.
    rows = [(f"u{g}-{u}", f"s{g}-{s}", 1 + (u * s) % 5)
            for g in range(3) for u in range(100) for s in range(40) if (u * 7919 + s * 104729 + u * s * 31) % 97 < 48]
    history = spark.createDataFrame(rows, "user_id string, song_id string, plays long")
    out, _ = collaborative.recommend(spark, history)
    got = out.collect()
    played = {(u, s) for u, s, _ in rows}
    assert not any((r["user_id"], r["song_id"]) in played for r in got)
    assert len(got) == 15 * len({u for u, _, _ in rows})
    own = sum(r["user_id"][1] == r["song_id"][1] for r in got)
    assert own / len(got) >= 0.9
    scores = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        assert scores.get(r["user_id"], 99) >= r["score"]
        scores[r["user_id"]] = r["score"]


def test_songs_of_every_block_can_be_recommended(spark):
    # Made-up plays; blocks of 8 songs, so that most lists draw on several of them.
    rows = [(u, s, 1 + (u * s) % 5) for u in range(60) for s in range(90) if (u * 31 + s * 17 + u * s) % 7 < 2]
    history = spark.createDataFrame(rows, "user int, song int, plays long")
    model = collaborative.fit(spark, history)
    users, songs = ({r["id"]: np.array(r["features"]) for r in f.collect()} for f in (model.userFactors, model.itemFactors))
    found = {}
    for r in collaborative.unplayed(spark, model, history, 15, block_songs=8).collect():
        found.setdefault(r["user"], {})[r["song"]] = r["score"]
    played = {(u, s) for u, s, _ in rows}
    for u, at in users.items():
        want = sorted((float(at @ v) for s, v in songs.items() if (u, s) not in played), reverse=True)[:15]
        assert sorted(found[u].values(), reverse=True)[:15] == pytest.approx(want, abs=1e-5)
        assert not any((u, s) in played for s in found[u])
