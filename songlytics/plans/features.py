"""Feature jobs: signature repair, sparse records, usable songs and scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlytics.operators import features as ops
from songlytics.plans._io import out_folder, tables, write_table
from songlytics.session import materialize

# Distinct tracks with the repaired signature and speed, in DuckDB.
_SPEED = """
SELECT *, CASE WHEN ts IS NULL OR ts = 0 THEN NULL ELSE tempo / ts END AS speed
FROM (SELECT * EXCLUDE (time_signature),
             CAST(CASE WHEN time_signature_confidence < 0.5 THEN 4 ELSE time_signature END AS INTEGER) AS ts
      FROM (SELECT DISTINCT ON (track_id) * FROM tracks))
"""
_USABLE = f"""
SELECT * FROM ({_SPEED})
WHERE isfinite(duration) AND isfinite(loudness) AND isfinite(artist_hotttnesss) AND isfinite(speed)
"""
SONGS_SQL = f"""
SELECT song_id, arg_min(track_id, track_id) AS track_id,
       arg_min(duration, track_id) AS duration, arg_min(loudness, track_id) AS loudness,
       arg_min(artist_hotttnesss, track_id) AS artist_hotttnesss, arg_min(speed, track_id) AS speed,
       arg_min(mode, track_id) AS mode, arg_min(title, track_id) AS title
FROM ({_USABLE}) GROUP BY song_id
"""
RANGES_SQL = f"""
SELECT min(duration) AS min_duration, max(duration) AS max_duration,
       min(loudness) AS min_loudness, max(loudness) AS max_loudness,
       min(artist_hotttnesss) AS min_hotness, max(artist_hotttnesss) AS max_hotness,
       min(speed) AS min_speed, max(speed) AS max_speed, count(*) AS songs
FROM ({SONGS_SQL})
"""


def _scale_sql(x: str, lo: str, hi: str) -> str:
    return f"CASE WHEN {hi} = {lo} THEN 3.0 ELSE 4 * (({x} - {lo}) / ({hi} - {lo})) + 1 END"


SCALED_SQL = f"""
SELECT song_id, track_id,
  {_scale_sql('duration', 'min_duration', 'max_duration')} AS s_duration,
  {_scale_sql('loudness', 'min_loudness', 'max_loudness')} AS s_loudness,
  {_scale_sql('artist_hotttnesss', 'min_hotness', 'max_hotness')} AS s_hotness,
  {_scale_sql('speed', 'min_speed', 'max_speed')} AS s_speed
FROM ({SONGS_SQL}) s, ({RANGES_SQL}) r
"""


def song_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired time signature and speed (measures per minute) of every track."""
    (tracks,) = tables(spark, data_dir, "tracks")
    return ops.song_speed(tracks)


SONG_SPEED_SQL = f"SELECT track_id, song_id, ts AS time_signature, speed FROM ({_SPEED})"


def drop_low_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks kept when signature confidence is null or at least one half."""
    (tracks,) = tables(spark, data_dir, "tracks")
    return ops.drop_low_confidence(tracks)


DROP_LOW_CONFIDENCE_SQL = """
SELECT track_id, song_id, time_signature, time_signature_confidence,
       CASE WHEN time_signature IS NULL OR time_signature = 0 THEN NULL ELSE tempo / time_signature END AS speed
FROM (SELECT DISTINCT ON (track_id) * FROM tracks)
WHERE time_signature_confidence IS NULL
   OR (NOT isnan(time_signature_confidence) AND time_signature_confidence >= 0.5)
"""


def drop_sparse_tracks(spark: SparkSession, data_dir: str, max_missing: int = 2,
                       out_dir: str | None = None) -> DataFrame:
    """Tracks with at most ``max_missing`` empty features; the rest go to a side table.

    Both outputs come from one pass written as a table partitioned by
    ``status``; the 'kept' partition is returned and 'dropped' is the side
    table of removed track_ids with their missing count.
    """
    (tracks,) = tables(spark, data_dir, "tracks")
    path = out_folder(spark, out_dir, "drop_sparse_tracks")
    write_table(ops.split_sparse(tracks, max_missing), path, partition_by=["status"])
    split = spark.read.parquet(path)
    return split.filter(F.col("status") == "kept").select("track_id", "song_id", "missing")


def _missing_sql(f: str) -> str:
    return f"CASE WHEN isfinite(CAST({f} AS DOUBLE)) THEN 0 ELSE 1 END"


DROP_SPARSE_TRACKS_SQL = f"""
SELECT * FROM (
  SELECT track_id, song_id, CAST({' + '.join(_missing_sql(f) for f in ops.SPARSE_FIELDS)} AS INTEGER) AS missing
  FROM (SELECT DISTINCT ON (track_id) * FROM tracks)) WHERE missing <= 2
"""


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of the four clustering features over usable songs."""
    (tracks,) = tables(spark, data_dir, "tracks")
    return ops.feature_ranges(ops.usable_songs(tracks))


FEATURE_RANGES_SQL = RANGES_SQL


def scaled_features(spark: SparkSession, data_dir: str,
                    out_dir: str | None = None) -> DataFrame:
    """Usable songs with the four features scaled to [1, 5].

    The scaled table and the ranges that produced it are written side by
    side, so a later run can scale new songs the same way.
    """
    (tracks,) = tables(spark, data_dir, "tracks")
    path = out_folder(spark, out_dir, "scaled_features")
    scaled, ranges = ops.scaled_features(tracks)
    write_table(ranges, f"{path}/ranges")
    write_table(scaled, f"{path}/songs")
    return spark.read.parquet(f"{path}/songs")


SCALED_FEATURES_SQL = SCALED_SQL


def song_representative(spark: SparkSession, data_dir: str) -> DataFrame:
    """The track chosen for each song, and how many tracks carry it."""
    (tracks,) = tables(spark, data_dir, "tracks")
    return ops.song_representative(tracks)


SONG_REPRESENTATIVE_SQL = f"""
SELECT song_id,
       min(CASE WHEN usable THEN track_id END) AS track_id,
       count(*) AS tracks, count(CASE WHEN usable THEN 1 END) AS usable
FROM (SELECT *, coalesce(isfinite(duration) AND isfinite(loudness) AND isfinite(artist_hotttnesss)
                         AND isfinite(speed), false) AS usable FROM ({_SPEED}))
GROUP BY song_id HAVING count(CASE WHEN usable THEN 1 END) > 0
"""


def feature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs whose raw features fall outside the quartile fences.

    The songs are written once, since the exact quartiles read them in a few
    passes before the final filter.
    """
    (tracks,) = tables(spark, data_dir, "tracks")
    return ops.feature_outliers(materialize(spark, ops.usable_songs(tracks)))


def _fence(x: str) -> str:
    return (f"NOT ({x} BETWEEN quantile_cont({x}, 0.25) OVER () - 1.5 * (quantile_cont({x}, 0.75) OVER () "
            f"- quantile_cont({x}, 0.25) OVER ()) AND quantile_cont({x}, 0.75) OVER () + 1.5 * "
            f"(quantile_cont({x}, 0.75) OVER () - quantile_cont({x}, 0.25) OVER ()))")


FEATURE_OUTLIERS_SQL = f"""
SELECT * FROM (
  SELECT song_id, track_id, {_fence('duration')} AS out_duration, {_fence('loudness')} AS out_loudness,
         {_fence('artist_hotttnesss')} AS out_hotness, {_fence('speed')} AS out_speed
  FROM ({SONGS_SQL}))
WHERE out_duration OR out_loudness OR out_hotness OR out_speed
"""


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of each raw audio feature over the catalogue."""
    (tracks,) = tables(spark, data_dir, "tracks")
    return ops.feature_quantiles_approx(tracks)


def extended_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled features plus one-hot mode and genre, one row per song and feature."""
    tracks, labels = tables(spark, data_dir, "tracks", "genre_labels")
    scaled, _ = ops.scaled_features(tracks, keep=["mode"])
    with_genre = materialize(spark, ops.song_genres(scaled, labels))
    out = ops.extended_features(with_genre, ops.genre_list(with_genre))
    return out


EXTENDED_FEATURES_SQL = f"""
WITH s AS (SELECT sc.*, so.mode, g.genre FROM ({SCALED_SQL}) sc JOIN ({SONGS_SQL}) so USING (song_id, track_id)
           JOIN (SELECT DISTINCT track_id, genre FROM genre_labels WHERE genre IS NOT NULL) g USING (track_id)),
gs AS (SELECT DISTINCT genre AS g FROM s)
SELECT song_id, 's_duration' AS feature, s_duration AS value FROM s
UNION ALL SELECT song_id, 's_loudness', s_loudness FROM s
UNION ALL SELECT song_id, 's_hotness', s_hotness FROM s
UNION ALL SELECT song_id, 's_speed', s_speed FROM s
UNION ALL SELECT song_id, 'mode_0', CASE WHEN mode = 0 THEN 5.0 ELSE 1.0 END FROM s
UNION ALL SELECT song_id, 'mode_1', CASE WHEN mode = 1 THEN 5.0 ELSE 1.0 END FROM s
UNION ALL SELECT song_id, 'genre_' || g, CASE WHEN genre = g THEN 5.0 ELSE 1.0 END FROM s, gs
"""
