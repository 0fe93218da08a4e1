"""The tables and files jobs write beside their returned result."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from songlytics.plans import features, lyrics, plays, trends
from songlytics.sources.tables import SCHEMAS, TRACK_COLUMNS


def test_sparse_tracks_side_table(spark, sf_dir, tmp_path):
    out = str(tmp_path / "sparse")
    kept = features.drop_sparse_tracks(spark, sf_dir, out_dir=out)
    split = spark.read.parquet(out)
    dropped = split.filter(F.col("status") == "dropped")
    assert dropped.filter(F.col("missing") <= 2).count() == 0
    assert kept.count() + dropped.count() == split.count()


def test_play_quality_splits_every_report(spark, sf_dir, tmp_path):
    out = str(tmp_path / "quality")
    quarantined = plays.play_quality(spark, sf_dir, out_dir=out)
    clean = plays.clean_reports(spark, out)
    total = spark.read.parquet(os.path.join(sf_dir, "play_counts.parquet")).count()
    assert quarantined.count() + clean.count() == total
    assert clean.filter(F.col("play_count").isNull() | (F.col("play_count") < 0)).count() == 0


def test_locations_export_is_one_csv_replaced_on_rerun(spark, sf_dir, tmp_path):
    out = str(tmp_path / "locations")
    first = trends.genre_locations(spark, sf_dir, out_dir=out).count()
    again = trends.genre_locations(spark, sf_dir, out_dir=out).count()
    parts = glob.glob(os.path.join(out, "part-*.csv"))
    assert first == again and len(parts) == 1
    with open(parts[0], encoding="utf-8") as f:
        assert f.readline().strip() == "genre,track_id,artist_latitude,artist_longitude"


def test_word_files_one_per_genre_largest_first(spark, sf_dir, tmp_path):
    out = str(tmp_path / "words")
    ranked = lyrics.genre_words(spark, sf_dir, out_dir=out)
    genres = {r["genre"] for r in ranked.select("genre").distinct().collect()}
    folders = glob.glob(os.path.join(out, "files", "genre=*"))
    assert len(folders) == len(genres)
    for folder in folders:
        files = glob.glob(os.path.join(folder, "part-*.csv"))
        assert len(files) == 1
        with open(files[0], encoding="utf-8") as f:
            rows = [line.strip().rsplit(",", 1) for line in f.readlines()[1:]]
        counts = [int(c) for _, c in rows]
        assert counts == sorted(counts, reverse=True)


def test_missing_track_id_fails_the_load(spark, tmp_path):
    # Made-up catalogue with one row lacking its track_id.
    folder = str(tmp_path / "bad")
    row = dict.fromkeys(TRACK_COLUMNS)
    row.update(song_id="S1", artist_id="A", artist_name="X", key=0, mode=0, year=0)
    spark.createDataFrame([tuple(row[c] for c in TRACK_COLUMNS)], SCHEMAS["tracks"]) \
        .write.parquet(os.path.join(folder, "tracks.parquet"))
    with pytest.raises(ValueError, match="without track_id"):
        plays.catalogue_quality(spark, folder, out_dir=str(tmp_path / "report"))
