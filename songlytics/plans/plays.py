"""Listening jobs over play reports, and the validation jobs of the inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlytics.operators import plays as ops
from songlytics.operators import quality, together
from songlytics.plans._io import out_folder, tables, write_table

_REPORTS = ("SELECT user_id, song_id, play_count FROM (SELECT DISTINCT * FROM play_counts) "
            "WHERE play_count >= 0")
_LABELS = "SELECT DISTINCT track_id, genre FROM genre_labels WHERE genre IS NOT NULL"
_JOINED = f"""
SELECT r.user_id, r.song_id, r.play_count, t.track_id, t.year, g.genre
FROM ({_REPORTS}) r
JOIN (SELECT DISTINCT track_id, song_id, year FROM tracks) t USING (song_id)
JOIN ({_LABELS}) g USING (track_id)
"""


def genre_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total plays per listener and genre."""
    plays, tracks, labels = tables(spark, data_dir, "play_counts", "tracks", "genre_labels")
    return ops.genre_plays(plays, tracks, labels)


GENRE_PLAYS_SQL = f"""
SELECT user_id, genre, CAST(sum(play_count) AS BIGINT) AS plays FROM ({_JOINED}) GROUP BY ALL
"""


def plays_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, listeners and songs per release year and genre."""
    plays, tracks, labels = tables(spark, data_dir, "play_counts", "tracks", "genre_labels")
    return ops.plays_by_release_year(plays, tracks, labels)


PLAYS_BY_RELEASE_YEAR_SQL = f"""
SELECT year, genre, CAST(sum(play_count) AS BIGINT) AS plays,
       count(DISTINCT user_id) AS listeners, count(DISTINCT song_id) AS songs
FROM ({_JOINED}) GROUP BY ALL
"""


def song_play_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, reports and distinct listeners per song."""
    (plays,) = tables(spark, data_dir, "play_counts")
    return ops.song_play_totals(plays)


SONG_PLAY_TOTALS_SQL = f"""
SELECT song_id, CAST(sum(play_count) AS BIGINT) AS plays, count(*) AS reports,
       count(DISTINCT user_id) AS listeners
FROM ({_REPORTS}) GROUP BY song_id
"""


def top_songs_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most-played songs of each genre with titles."""
    plays, tracks, labels = tables(spark, data_dir, "play_counts", "tracks", "genre_labels")
    return ops.top_songs_by_genre(plays, tracks, labels)


TOP_SONGS_BY_GENRE_SQL = f"""
WITH s AS (
  SELECT song_id, arg_min(genre, track_id) AS genre, arg_min(title, track_id) AS title
  FROM (SELECT DISTINCT ON (track_id) * FROM tracks) t JOIN ({_LABELS}) g USING (track_id)
  GROUP BY song_id),
p AS (SELECT song_id, CAST(sum(play_count) AS BIGINT) AS plays FROM ({_REPORTS}) GROUP BY song_id)
SELECT genre, rank, song_id, title, plays FROM (
  SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY plays DESC, song_id) AS INTEGER) AS rank,
         song_id, title, plays
  FROM p JOIN s USING (song_id)) WHERE rank <= 10
"""


def unknown_song_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports of songs that no catalogue track carries."""
    plays, tracks = tables(spark, data_dir, "play_counts", "tracks")
    return ops.unknown_song_plays(plays, tracks)


UNKNOWN_SONG_PLAYS_SQL = """
SELECT song_id, count(*) AS reports, CAST(sum(play_count) AS BIGINT) AS plays,
       count(DISTINCT user_id) AS listeners,
       min(reported_at) AS first_reported, max(reported_at) AS last_reported
FROM (SELECT DISTINCT * FROM play_counts) r
WHERE play_count >= 0 AND song_id NOT IN (SELECT song_id FROM tracks WHERE song_id IS NOT NULL)
GROUP BY song_id
"""


def user_taste_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's favourite genre, its share and the genres played."""
    plays, tracks, labels = tables(spark, data_dir, "play_counts", "tracks", "genre_labels")
    return ops.user_taste_profile(ops.genre_plays(plays, tracks, labels))


USER_TASTE_PROFILE_SQL = f"""
WITH gp AS ({GENRE_PLAYS_SQL})
SELECT user_id, arg_min(genre, (-plays, genre)) AS favourite,
       max(plays) AS favourite_plays, CAST(sum(plays) AS BIGINT) AS total_plays,
       max(plays) / sum(plays) AS share, count(CASE WHEN plays > 0 THEN 1 END) AS genres
FROM gp GROUP BY user_id HAVING sum(plays) > 0
"""


def genre_listeners_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listeners and exact plays per genre."""
    plays, tracks, labels = tables(spark, data_dir, "play_counts", "tracks", "genre_labels")
    return ops.genre_listeners_approx(plays, tracks, labels)


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many listeners have two genres together among their three top genres."""
    plays, tracks, labels = tables(spark, data_dir, "play_counts", "tracks", "genre_labels")
    return ops.genre_cooccurrence(ops.genre_plays(plays, tracks, labels))


GENRE_COOCCURRENCE_SQL = f"""
WITH t AS (SELECT user_id, genre FROM ({GENRE_PLAYS_SQL}) WHERE plays > 0
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, genre) <= 3),
n AS (SELECT genre, count(*) AS n FROM t GROUP BY genre)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS listeners,
       any_value(na.n) AS listeners_a, any_value(nb.n) AS listeners_b
FROM t a JOIN t b ON a.user_id = b.user_id AND a.genre < b.genre
JOIN n na ON na.genre = a.genre JOIN n nb ON nb.genre = b.genre GROUP BY a.genre, b.genre
"""


def artist_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, listeners, songs played and most-played song of every artist."""
    plays, tracks = tables(spark, data_dir, "play_counts", "tracks")
    return ops.artist_plays(plays, tracks)


ARTIST_PLAYS_SQL = f"""
WITH o AS (SELECT song_id, arg_min(artist_id, track_id) AS artist_id
           FROM (SELECT DISTINCT track_id, song_id, artist_id FROM tracks) GROUP BY song_id),
r AS (SELECT user_id, song_id, play_count, artist_id FROM ({_REPORTS}) JOIN o USING (song_id)),
s AS (SELECT artist_id, song_id, sum(play_count) AS plays FROM r GROUP BY ALL)
SELECT artist_id, CAST(sum(play_count) AS BIGINT) AS plays, count(DISTINCT user_id) AS listeners,
       (SELECT count(*) FROM s WHERE s.artist_id = r.artist_id) AS songs,
       (SELECT arg_min(song_id, (-plays, song_id)) FROM s WHERE s.artist_id = r.artist_id) AS top_song
FROM r GROUP BY artist_id
"""


def catalogue_quality(spark: SparkSession, data_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Null, non-finite and rule-violation counts per catalogue field.

    The report is written as a table; the load fails when any track has no
    track_id, since every downstream join keys on it.
    """
    (tracks,) = tables(spark, data_dir, "tracks")
    path = out_folder(spark, out_dir, "catalogue_quality")
    write_table(quality.catalogue_quality(tracks), path)
    report = spark.read.parquet(path)
    missing_ids = (report.filter((F.col("field") == "track_id") & (F.col("check") == "null"))
                   .select("rows").first())
    if missing_ids is not None and missing_ids["rows"] > 0:
        raise ValueError(f"catalogue load failed: {missing_ids['rows']} rows without track_id")
    return report


def _catalogue_checks() -> str:
    from songlytics.operators.quality import _OUT_OF_RANGE, _ZERO_CHECKED
    from songlytics.sources.tables import TRACKS
    from pyspark.sql import types as T
    parts = []
    for f in TRACKS.fields:
        parts.append(f"SELECT '{f.name}' AS field, 'null' AS \"check\", count(*) FILTER (WHERE {f.name} IS NULL) AS rows FROM tracks")
        if isinstance(f.dataType, T.DoubleType):
            parts.append(f"SELECT '{f.name}', 'nan', count(*) FILTER (WHERE isnan({f.name})) FROM tracks")
            parts.append(f"SELECT '{f.name}', 'infinite', count(*) FILTER (WHERE isinf({f.name})) FROM tracks")
    for name in _ZERO_CHECKED:
        parts.append(f"SELECT '{name}', 'zero', count(*) FILTER (WHERE {name} = 0) FROM tracks")
    for name, (lo, hi) in _OUT_OF_RANGE.items():
        parts.append(f"SELECT '{name}', 'out_of_range', count(*) FILTER (WHERE NOT ({name} BETWEEN {lo} AND {hi})) FROM tracks")
    parts.append("SELECT 'track_id', 'repeated', coalesce(sum(n), 0) FROM "
                 "(SELECT track_id, count(*) AS n FROM tracks GROUP BY track_id HAVING count(*) > 1)")
    parts.append("SELECT 'song_id', 'shared_song', coalesce(sum(n), 0) FROM "
                 "(SELECT song_id, count(*) AS n FROM (SELECT DISTINCT song_id, track_id FROM tracks) "
                 "GROUP BY song_id HAVING count(*) > 1)")
    return "\nUNION ALL ".join(parts)


CATALOGUE_QUALITY_SQL = _catalogue_checks()


def label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats, null labels, unknown and unlabelled tracks per label source."""
    genres, styles, tracks = tables(spark, data_dir, "genre_labels", "style_labels", "tracks")
    return quality.label_quality(genres, styles, tracks)


LABEL_QUALITY_SQL = """
WITH cat AS (SELECT DISTINCT track_id FROM tracks),
src AS (SELECT 'genre' AS source, track_id, genre AS label FROM genre_labels
        UNION ALL SELECT 'style', track_id, style FROM style_labels),
good AS (SELECT DISTINCT source, track_id, label FROM src WHERE label IS NOT NULL),
sources AS (SELECT * FROM (VALUES ('genre'), ('style')) v(source))
SELECT source, 'repeated' AS "check",
       (SELECT count(*) FROM src s WHERE s.source = sources.source)
       - (SELECT count(*) FROM (SELECT DISTINCT track_id, label FROM src s WHERE s.source = sources.source)) AS rows
FROM sources
UNION ALL SELECT source, 'null_label', (SELECT count(*) FROM src s WHERE s.source = sources.source AND label IS NULL) FROM sources
UNION ALL SELECT source, 'unknown_track', (SELECT count(DISTINCT track_id) FROM src s WHERE s.source = sources.source
                                           AND track_id NOT IN (SELECT track_id FROM cat)) FROM sources
UNION ALL SELECT source, 'unlabelled_track', (SELECT count(*) FROM cat WHERE track_id NOT IN
                                              (SELECT track_id FROM good WHERE good.source = sources.source)) FROM sources
UNION ALL SELECT source, 'conflict', (SELECT count(*) FROM (SELECT track_id FROM good WHERE good.source = sources.source
                                      GROUP BY track_id HAVING count(*) > 1)) FROM sources
"""


def play_quality(spark: SparkSession, data_dir: str,
                 out_dir: str | None = None) -> DataFrame:
    """Quarantined play reports with the first failing check as the reason.

    One classification pass writes every report into a table partitioned by
    status ('clean' or 'quarantine'); both outputs are partitions of it, read
    with partition pruning. The quarantine partition is returned.
    """
    plays, tracks = tables(spark, data_dir, "play_counts", "tracks")
    path = out_folder(spark, out_dir, "play_quality")
    checked = quality.classify_reports(plays, tracks).withColumn(
        "status", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    write_table(checked, path, partition_by=["status"])
    return (spark.read.parquet(path).filter(F.col("status") == "quarantine")
            .drop("status"))


def clean_reports(spark: SparkSession, quality_dir: str) -> DataFrame:
    """The clean reports written by :func:`play_quality` into ``quality_dir``."""
    return (spark.read.parquet(quality_dir).filter(F.col("status") == "clean")
            .drop("status", "reason"))


PLAY_QUALITY_SQL = """
WITH g AS (SELECT user_id, song_id, play_count, reported_at, received_at, count(*) AS copies
           FROM play_counts GROUP BY ALL),
c AS (SELECT g.*, CASE WHEN play_count IS NULL THEN 'null count'
                       WHEN play_count < 0 THEN 'negative count'
                       WHEN song_id NOT IN (SELECT song_id FROM tracks WHERE song_id IS NOT NULL) THEN 'unknown song'
                       WHEN received_at > reported_at + INTERVAL 24 HOUR THEN 'late' END AS reason
      FROM g)
SELECT user_id, song_id, play_count, reported_at, received_at, reason FROM c WHERE reason IS NOT NULL
UNION ALL
SELECT user_id, song_id, play_count, reported_at, received_at, 'duplicate'
FROM c, range(1, copies) r
"""


def songs_played_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every song the five songs whose listeners overlap most with its own."""
    (plays,) = tables(spark, data_dir, "play_counts")
    return together.played_together(spark, plays)


SONGS_PLAYED_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT user_id, song_id FROM play_counts WHERE play_count > 0),
n AS (SELECT song_id, count(*) AS listeners FROM l GROUP BY song_id),
p AS (SELECT a.song_id, b.song_id AS other_id, count(*) AS shared
      FROM l a JOIN l b ON a.user_id = b.user_id AND a.song_id <> b.song_id GROUP BY ALL),
s AS (SELECT p.*, shared / (n.listeners + o.listeners - shared) AS similarity
      FROM p JOIN n ON n.song_id = p.song_id JOIN n o ON o.song_id = p.other_id)
SELECT song_id, CAST(rank AS INTEGER) AS rank, other_id, shared, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY similarity DESC, other_id) AS rank FROM s)
WHERE rank <= 5
"""
