"""Ingest jobs: flatten delivered track files and merge them into the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songlytics.operators import catalogue as cat
from songlytics.plans._io import out_folder, tables, write_table
from songlytics.session import materialize
from songlytics.sources import csv
from songlytics.sources import track_files as tf
from songlytics.sources.tables import TRACK_COLUMNS, TRACKS
from songlytics.sources.text_files import scan_files


#: Columns of label files; a file has one of the labels or both.
LABEL_FILE = T.StructType().add("track_id", "string").add("genre", "string").add("style", "string")
#: Columns of a listener's history file.
HISTORY_FILE = T.StructType().add("SongId", "string").add("PlayCount", "long")


def _load_csv(spark: SparkSession, files: DataFrame, schema: T.StructType, key: str, path: str) -> DataFrame:
    """Usable records of whole CSV files; the others are written to ``<path>/rejects`` with a reason."""
    records = materialize(spark, csv.parse_files(files, schema, key))
    good = F.col("reason").isNull()
    write_table(records.filter(~good).select("path", "record", "reason"), f"{path}/rejects")
    return records.filter(good)


def _csv_source(spark: SparkSession, data_dir: str, table: str, folder: str | None) -> DataFrame:
    return scan_files(spark, folder, "*.csv") if folder else tables(spark, data_dir, table)[0]


def load_catalogue_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       folder: str | None = None) -> DataFrame:
    """Catalogue rows of CSV part files whose headers may differ in order and columns.

    Files come from the table ``catalogue_csv`` or, if given, from
    ``folder``. Records that cannot be used are written to ``<out>/rejects``
    with a reason, the others to ``<out>/catalogue``, which is returned.
    """
    path = out_folder(spark, out_dir, "load_catalogue_csv")
    good = _load_csv(spark, _csv_source(spark, data_dir, "catalogue_csv", folder), TRACKS, "track_id", path)
    write_table(good.select("path", *TRACK_COLUMNS), f"{path}/catalogue")
    return spark.read.parquet(f"{path}/catalogue")


def load_label_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   folder: str | None = None) -> DataFrame:
    """Genre and style labels of CSV files, one row per record and label column of its file.

    Files come from the table ``label_csv`` or, if given, from ``folder``.
    Returns path, track_id, kind (genre or style) and label, as written to
    ``<out>/labels``; unusable records go to ``<out>/rejects``.
    """
    path = out_folder(spark, out_dir, "load_label_csv")
    good = _load_csv(spark, _csv_source(spark, data_dir, "label_csv", folder), LABEL_FILE, "track_id", path)
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("label")) for k in ("genre", "style")])
    present = F.filter(kinds, lambda k: F.array_contains("header", k["kind"]))
    write_table(good.select("path", "track_id", F.inline(present)), f"{path}/labels")
    return spark.read.parquet(f"{path}/labels")


def load_play_histories(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        folder: str | None = None) -> DataFrame:
    """Songs and play counts of listeners' CSV files, each named after its listener.

    Files come from the table ``history_csv`` or, if given, from ``folder``.
    Returns path, user_id, song_id and play_count, as written to
    ``<out>/histories``; unusable records go to ``<out>/rejects``.
    """
    path = out_folder(spark, out_dir, "load_play_histories")
    good = _load_csv(spark, _csv_source(spark, data_dir, "history_csv", folder), HISTORY_FILE, "SongId", path)
    user = F.regexp_replace(F.substring_index("path", "/", -1), r"\.csv\z", "")
    write_table(good.select("path", user.alias("user_id"), F.col("SongId").alias("song_id"),
                            F.col("PlayCount").alias("play_count")), f"{path}/histories")
    return spark.read.parquet(f"{path}/histories")


def ingest_track_files(spark: SparkSession, data_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Flatten delivered files into catalogue rows; files without rows are rejected.

    Rows are appended to ``<out>/rows`` and rejects to ``<out>/rejects``,
    each keyed so that a rerun or a resumed run adds nothing twice. The
    returned frame is the stored rows table.
    """
    (files,) = tables(spark, data_dir, "track_files")
    path = out_folder(spark, out_dir, "ingest_track_files")
    tf.append_new(spark, tf.rejected_files(files), f"{path}/rejects", ["path", "modified_at"])
    tf.append_new(spark, tf.flatten(files), f"{path}/rows", ["path", "modified_at", "row_index"])
    return spark.read.parquet(f"{path}/rows")


INGEST_TRACK_FILES_SQL = """
SELECT path, modified_at, CAST(i - 1 AS INTEGER) AS row_index,
       analysis[i].track_id AS track_id,
       metadata[i].song_id AS song_id, metadata[i].title AS title, metadata[i].artist_id AS artist_id,
       metadata[i].artist_name AS artist_name, metadata[i].artist_location AS artist_location,
       metadata[i].artist_latitude AS artist_latitude, metadata[i].artist_longitude AS artist_longitude,
       metadata[i].artist_hotttnesss AS artist_hotttnesss, metadata[i].song_hotttnesss AS song_hotttnesss,
       analysis[i].duration AS duration, analysis[i].loudness AS loudness, analysis[i].tempo AS tempo,
       analysis[i].time_signature AS time_signature,
       analysis[i].time_signature_confidence AS time_signature_confidence,
       analysis[i]."key" AS "key", analysis[i]."mode" AS "mode", musicbrainz[i]."year" AS "year"
FROM (SELECT *, unnest(generate_series(1, len(analysis))) AS i FROM track_files WHERE len(analysis) > 0)
"""


def catalogue_upsert(spark: SparkSession, data_dir: str,
                     out_dir: str | None = None) -> DataFrame:
    """The catalogue after merging every delivery, newest delivery per track winning.

    The merged catalogue is written to its own folder (the input table is
    never overwritten while it is read) and returned.
    """
    tracks, files = tables(spark, data_dir, "tracks", "track_files")
    path = out_folder(spark, out_dir, "catalogue_upsert")
    write_table(cat.upsert(tracks, tf.deliveries(files)), f"{path}/catalogue")
    return spark.read.parquet(f"{path}/catalogue")


CATALOGUE_UPSERT_SQL = """
WITH d AS (
  SELECT analysis[1].track_id AS track_id, metadata[1].song_id AS song_id, metadata[1].title AS title,
         metadata[1].artist_id AS artist_id, metadata[1].artist_name AS artist_name,
         metadata[1].artist_location AS artist_location, metadata[1].artist_latitude AS artist_latitude,
         metadata[1].artist_longitude AS artist_longitude, metadata[1].artist_hotttnesss AS artist_hotttnesss,
         metadata[1].song_hotttnesss AS song_hotttnesss, analysis[1].duration AS duration,
         analysis[1].loudness AS loudness, analysis[1].tempo AS tempo,
         analysis[1].time_signature AS time_signature,
         analysis[1].time_signature_confidence AS time_signature_confidence,
         analysis[1]."key" AS "key", analysis[1]."mode" AS "mode", musicbrainz[1]."year" AS "year",
         modified_at, path
  FROM track_files WHERE len(analysis) > 0 AND analysis[1].track_id IS NOT NULL),
w AS (SELECT * EXCLUDE (modified_at, path, r) FROM (
        SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY modified_at DESC, path DESC) AS r FROM d)
      WHERE r = 1)
SELECT * FROM (SELECT DISTINCT ON (track_id) * FROM tracks) t WHERE track_id NOT IN (SELECT track_id FROM w)
UNION ALL SELECT * FROM w
"""
