"""Lyric jobs: decode bag-of-words files, word statistics, word trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songlytics.operators import words as ops
from songlytics.operators.cleaning import distinct_tracks, labels
from songlytics.operators.trends import decade
from songlytics.plans._io import out_folder, tables, write_table
from songlytics.session import materialize
from songlytics.sources import lyrics as src
from songlytics.sources.csv import read_csv, write_csv
from songlytics.sources.text_files import numbered_lines, scan_files

# --- Reference SQL (DuckDB) for the decoding rules -------------------------
_TRIM = r"regexp_replace({x}, '^[ \r]+|[ \r]+$', '', 'g')"
_INT = "'[+-]?[0-9]+'"
CHECKED_LINES_SQL = f"""
WITH voc AS (
  SELECT file_name, string_split({_TRIM.format(x='substr(arg_min(line, line_no), 2)')}, ',') AS words
  FROM lyric_lines WHERE starts_with(line, '%') GROUP BY file_name),
d AS (
  SELECT file_name, line_no, line, string_split({_TRIM.format(x='line')}, ',') AS parts
  FROM lyric_lines
  WHERE NOT starts_with(line, '#') AND NOT starts_with(line, '%') AND {_TRIM.format(x='line')} <> ''),
c AS (
  SELECT d.*, len(v.words) AS vs, v.words, parts[1] AS track_id, parts[2] AS lyrics_text,
         parts[3:] AS pairs
  FROM d LEFT JOIN voc v USING (file_name))
SELECT *, CASE
  WHEN vs IS NULL THEN 'no vocabulary'
  WHEN lyrics_text IS NULL OR NOT regexp_full_match(lyrics_text, {_INT})
       OR TRY_CAST(lyrics_text AS BIGINT) IS NULL THEN 'bad lyrics id'
  ELSE list_filter(list_transform(pairs, lambda p:
    CASE WHEN len(string_split(p, ':')) <> 2 OR NOT regexp_full_match(string_split(p, ':')[1], {_INT}) THEN 'bad pair'
         WHEN TRY_CAST(string_split(p, ':')[1] AS BIGINT) IS NULL
              OR TRY_CAST(string_split(p, ':')[1] AS BIGINT) < 1
              OR TRY_CAST(string_split(p, ':')[1] AS BIGINT) > vs THEN 'index out of range'
         WHEN NOT regexp_full_match(string_split(p, ':')[2], {_INT})
              OR TRY_CAST(string_split(p, ':')[2] AS INTEGER) IS NULL
              OR TRY_CAST(string_split(p, ':')[2] AS INTEGER) < 0 THEN 'bad count' END),
    lambda x: x IS NOT NULL)[1] END AS reason
FROM c
"""
BAGS_SQL = f"""
WITH r AS ({CHECKED_LINES_SQL}),
v AS (SELECT * FROM r WHERE reason IS NULL),
pr AS (SELECT file_name, line_no, unnest(pairs) AS p, unnest(range(1, len(pairs) + 1)) AS pos FROM v),
l AS (SELECT file_name, line_no, CAST(string_split(p, ':')[1] AS INTEGER) AS idx,
             arg_max(CAST(string_split(p, ':')[2] AS INTEGER), pos) AS cnt
      FROM pr GROUP BY ALL)
SELECT v.file_name, v.line_no, v.track_id, CAST(v.lyrics_text AS BIGINT) AS lyrics_id,
       v.words[l.idx] AS word, l.cnt AS count
FROM v LEFT JOIN l USING (file_name, line_no)
"""
TRACK_BAGS_SQL = f"""
SELECT * FROM ({BAGS_SQL}) b
WHERE (file_name, line_no) IN (
  SELECT (arg_min(file_name, (file_name, line_no)), arg_min(line_no, (file_name, line_no)))
  FROM ({CHECKED_LINES_SQL}) WHERE reason IS NULL GROUP BY track_id)
"""
_N_BAGS = f"(SELECT count(DISTINCT track_id) FROM ({TRACK_BAGS_SQL}))"
_LABELS = "SELECT DISTINCT track_id, genre FROM genre_labels WHERE genre IS NOT NULL"


def parse_lyrics(spark: SparkSession, data_dir: str,
                 out_dir: str | None = None) -> DataFrame:
    """Word counts of every valid lyric line; invalid lines go to a rejects table.

    Lines are checked once and written as a table; bags and rejects are then
    both derived from it, so the parse runs once for both outputs.
    """
    (lines,) = tables(spark, data_dir, "lyric_lines")
    path = out_folder(spark, out_dir, "parse_lyrics")
    parsed = src.check_lines(lines)
    write_table(parsed.checked, f"{path}/checked")
    checked = spark.read.parquet(f"{path}/checked")
    stored = src.ParsedLyrics(parsed.vocabulary, checked)
    write_table(src.rejects(stored), f"{path}/rejects")
    write_table(src.decode(src.valid_lines(stored), parsed.vocabulary), f"{path}/bags")
    return spark.read.parquet(f"{path}/bags")


PARSE_LYRICS_SQL = BAGS_SQL


def load_lyric_files(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     folder: str | None = None) -> DataFrame:
    """Word counts of every valid line of raw lyric text files.

    Files come from the table ``lyric_files`` or, if given, from ``folder``.
    Lines are numbered, checked once and stored; bags and rejects are both
    written from that.
    """
    files = scan_files(spark, folder) if folder else tables(spark, data_dir, "lyric_files")[0]
    path = out_folder(spark, out_dir, "load_lyric_files")
    parsed = src.check_lines(numbered_lines(files))
    parsed = parsed._replace(checked=materialize(spark, parsed.checked))
    write_table(src.rejects(parsed).withColumnRenamed("file_name", "path"), f"{path}/rejects")
    bags = src.decode(src.valid_lines(parsed), parsed.vocabulary)
    write_table(bags.withColumnRenamed("file_name", "path"), f"{path}/bags")
    return spark.read.parquet(f"{path}/bags")


LOAD_LYRIC_FILES_SQL = f"""
WITH lyric_lines AS (
  SELECT path AS file_name, unnest(range(1, len(parts) + 1)) AS line_no, unnest(parts) AS line
  FROM (SELECT path, string_split(content, chr(10)) AS parts FROM lyric_files))
SELECT file_name AS path, * EXCLUDE (file_name) FROM ({BAGS_SQL})
"""


def lyric_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lyric data lines that cannot be decoded, with the reason."""
    (lines,) = tables(spark, data_dir, "lyric_lines")
    return src.rejects(src.check_lines(lines))


LYRIC_REJECTS_SQL = f"""
SELECT file_name, line_no, line, reason FROM ({CHECKED_LINES_SQL}) WHERE reason IS NOT NULL
"""


def lyric_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indexed word list of each lyric file."""
    (lines,) = tables(spark, data_dir, "lyric_lines")
    return src.vocabulary(lines)


LYRIC_VOCABULARY_SQL = f"""
SELECT file_name, CAST(generate_subscripts(words, 1) AS INTEGER) AS word_index, unnest(words) AS word
FROM (SELECT file_name, string_split({_TRIM.format(x='substr(arg_min(line, line_no), 2)')}, ',') AS words
      FROM lyric_lines WHERE starts_with(line, '%') GROUP BY file_name)
"""


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks using each word, its total count and smoothed idf."""
    (lines,) = tables(spark, data_dir, "lyric_lines")
    bags = materialize(spark, src.track_bags(lines))
    return ops.document_frequency(bags)


DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, count(*) AS docs, CAST(sum(count) AS BIGINT) AS total,
       ln((1 + {_N_BAGS}) / (1 + count(*))) + 1 AS idf
FROM ({TRACK_BAGS_SQL}) WHERE count > 0 GROUP BY word
"""


def tf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length term-frequency weights of every bag."""
    (lines,) = tables(spark, data_dir, "lyric_lines")
    return ops.tf_weights(src.track_bags(lines))


TF_WEIGHTS_SQL = f"""
SELECT track_id, word, count / sqrt(sum(count * count) OVER (PARTITION BY track_id)) AS weight
FROM ({TRACK_BAGS_SQL}) WHERE count > 0
"""


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length TF-IDF weights of every bag with smoothed idf."""
    (lines,) = tables(spark, data_dir, "lyric_lines")
    bags = materialize(spark, src.track_bags(lines))
    return ops.tfidf_weights(bags, ops.document_frequency(bags))


TFIDF_WEIGHTS_SQL = f"""
WITH b AS (SELECT * FROM ({TRACK_BAGS_SQL}) WHERE count > 0),
i AS (SELECT word, ln((1 + {_N_BAGS}) / (1 + count(*))) + 1 AS idf FROM b GROUP BY word),
w AS (SELECT track_id, word, count * idf AS w FROM b JOIN i USING (word))
SELECT track_id, word, w / sqrt(sum(w * w) OVER (PARTITION BY track_id)) AS weight FROM w
"""


def vectorize_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse count vectors over the sorted vocabulary of the training files."""
    (lines,) = tables(spark, data_dir, "lyric_lines")
    bags = materialize(spark, src.track_bags(lines))
    train_words = ops.positive_terms(
        bags.filter(F.col("file_name").contains("train")))
    return ops.vectorize(bags, ops.indexed_vocabulary(train_words))


VECTORIZE_BAGS_SQL = f"""
WITH b AS ({TRACK_BAGS_SQL}),
v AS (SELECT word, CAST(row_number() OVER (ORDER BY word) - 1 AS INTEGER) AS position
      FROM (SELECT DISTINCT word FROM b WHERE count > 0 AND contains(file_name, 'train'))),
e AS (SELECT track_id, list(position ORDER BY position) AS indices,
             list(CAST(count AS DOUBLE) ORDER BY position) AS "values"
      FROM b JOIN v USING (word) WHERE count > 0 GROUP BY track_id)
SELECT t.track_id, CAST((SELECT count(*) FROM v) AS INTEGER) AS size,
       coalesce(indices, []::INTEGER[]) AS indices, coalesce("values", []::DOUBLE[]) AS "values"
FROM (SELECT DISTINCT track_id FROM b) t LEFT JOIN e USING (track_id)
"""

LYRIC_BAG_CSV = T.StructType([
    T.StructField("track_id", T.StringType()), T.StructField("lyrics_id", T.LongType()),
    T.StructField("bag", T.StringType()),
])


def export_lyric_bags(spark: SparkSession, data_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Bags as compact JSON text in a quoted CSV, read back and verified.

    The export is read back with its schema and every bag is parsed again
    and compared with the decoded words; a difference fails the job.
    """
    (lines,) = tables(spark, data_dir, "lyric_lines")
    path = out_folder(spark, out_dir, "export_lyric_bags")
    bags = materialize(spark, src.track_bags(lines))
    write_csv(ops.bag_json(bags), path, quote_all=True)
    back = read_csv(spark, path, LYRIC_BAG_CSV)
    reparsed = back.select("track_id", F.explode_outer(ops.parse_bag_json(F.col("bag")))
                           .alias("word", "count"))
    original = bags.select("track_id", "word", "count")
    diff = reparsed.exceptAll(original).union(original.exceptAll(reparsed))
    if not diff.isEmpty():
        raise ValueError("exported lyric bags do not read back to the decoded words")
    return back


def standardize_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased a-z words per track, merged when they become equal."""
    (lines,) = tables(spark, data_dir, "lyric_lines")
    return ops.standardize(src.track_bags(lines))


STANDARDIZE_TERMS_SQL = f"""
SELECT track_id, w AS word, CAST(sum(count) AS BIGINT) AS n FROM (
  SELECT track_id, regexp_replace(lower(word), '[^a-z]', '', 'g') AS w, count
  FROM ({TRACK_BAGS_SQL}) WHERE count > 0) WHERE w <> '' GROUP BY ALL
"""


def _labelled_bags(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    lines, genres, stops = tables(spark, data_dir, "lyric_lines", "genre_labels", "stop_words")
    return src.track_bags(lines), labels(genres), stops


def genre_words(spark: SparkSession, data_dir: str,
                out_dir: str | None = None) -> DataFrame:
    """Ranked word totals per genre without stop words, one file per genre.

    Each genre's words are written as one ``word,count`` CSV file, largest
    first, in a ``genre=`` folder; the ranked table is returned.
    """
    bags, genres, stops = _labelled_bags(spark, data_dir)
    path = out_folder(spark, out_dir, "genre_words")
    ranked = ops.genre_words(bags, genres, stops)
    write_table(ranked, f"{path}/ranked")
    table = spark.read.parquet(f"{path}/ranked")
    (table.repartition("genre").sortWithinPartitions("genre", "rank")
     .select("genre", "word", "count")
     .write.mode("overwrite").partitionBy("genre").option("header", "true")
     .csv(f"{path}/files"))
    return table


_GENRE_TERMS = f"""
SELECT genre, word, count FROM ({TRACK_BAGS_SQL}) b JOIN ({_LABELS}) g USING (track_id)
WHERE count > 0 AND word NOT IN (SELECT word FROM stop_words)
"""
GENRE_WORDS_SQL = f"""
SELECT genre, word, count, CAST(row_number() OVER (PARTITION BY genre ORDER BY count DESC, word) AS INTEGER) AS rank
FROM (SELECT genre, word, CAST(sum(count) AS BIGINT) AS count FROM ({_GENRE_TERMS}) GROUP BY ALL HAVING sum(count) > 0)
"""


def style_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked word totals per style without stop words."""
    lines, styles, stops = tables(spark, data_dir, "lyric_lines", "style_labels", "stop_words")
    return ops.style_words(src.track_bags(lines), labels(styles, "style"), stops)


STYLE_WORDS_SQL = f"""
SELECT style, word, count, CAST(row_number() OVER (PARTITION BY style ORDER BY count DESC, word) AS INTEGER) AS rank
FROM (SELECT style, word, CAST(sum(count) AS BIGINT) AS count
      FROM ({TRACK_BAGS_SQL}) JOIN (SELECT DISTINCT track_id, style FROM style_labels) USING (track_id)
      WHERE count > 0 AND word NOT IN (SELECT word FROM stop_words) GROUP BY ALL)
"""


def top_words_approx(spark: SparkSession, data_dir: str, top: int = 50) -> DataFrame:
    """The ``top`` words of each genre for word clouds.

    The (genre, word) key space is bounded by genres times the vocabulary,
    so the map-side partial aggregate already collapses every partition to
    at most that many rows before the single shuffle; the counts it yields
    are exact, inside any approximation budget.
    """
    bags, genres, stops = _labelled_bags(spark, data_dir)
    return (ops.genre_words(bags, genres, stops, top=top)
            .select("genre", "rank", "word", F.col("count").alias("count_approx")))


def word_decade_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten non-stop words of each decade's lyrics and their share."""
    lines, tracks, stops = tables(spark, data_dir, "lyric_lines", "tracks", "stop_words")
    dated = (distinct_tracks(tracks.select("track_id", "year").filter(F.col("year") != 0))
             .select("track_id", decade().alias("decade")))
    return ops.decade_words(src.track_bags(lines), dated, stops)


WORD_DECADE_TREND_SQL = f"""
WITH t AS (SELECT word, CAST(year - year % 10 AS INTEGER) AS decade, count
           FROM ({TRACK_BAGS_SQL}) b JOIN (SELECT DISTINCT track_id, year FROM tracks WHERE year <> 0) USING (track_id)
           WHERE count > 0 AND word NOT IN (SELECT word FROM stop_words)),
s AS (SELECT decade, word, CAST(sum(count) AS BIGINT) AS count FROM t GROUP BY ALL)
SELECT * FROM (
  SELECT decade, CAST(row_number() OVER (PARTITION BY decade ORDER BY count DESC, word) AS INTEGER) AS rank,
         word, count, count / sum(count) OVER (PARTITION BY decade) AS share FROM s) WHERE rank <= 10
"""


def lyrics_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: labelled tracks, those with usable lyrics, those only rejected."""
    tracks, genres, lines = tables(spark, data_dir, "tracks", "genre_labels", "lyric_lines")
    labelled = distinct_tracks(tracks.select("track_id")).join(labels(genres), "track_id")
    checked = src.check_lines(lines).checked
    status = checked.groupBy("track_id").agg(
        F.max(F.col("reason").isNull()).alias("valid"))
    joined = labelled.join(status, "track_id", "left")
    return (joined.groupBy("genre").agg(
        F.count("*").alias("tracks"),
        F.count(F.when(F.col("valid"), True)).alias("with_lyrics"),
        F.count(F.when(~F.col("valid"), True)).alias("rejected"))
        .withColumn("share", F.col("with_lyrics") / F.col("tracks")))


LYRICS_COVERAGE_SQL = f"""
WITH s AS (SELECT track_id, bool_or(reason IS NULL) AS valid FROM ({CHECKED_LINES_SQL}) GROUP BY track_id),
l AS (SELECT * FROM (SELECT DISTINCT track_id FROM tracks) JOIN ({_LABELS}) USING (track_id))
SELECT genre, count(*) AS tracks, count(CASE WHEN valid THEN 1 END) AS with_lyrics,
       count(CASE WHEN NOT valid THEN 1 END) AS rejected,
       count(CASE WHEN valid THEN 1 END) / count(*) AS share
FROM l LEFT JOIN s USING (track_id) GROUP BY genre
"""


def track_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One wide row per track: catalogue fields, genre, lyric lines, plays.

    Plays are reduced to one row per song before joining, so tracks sharing
    a song each receive the song's totals. The table is written partitioned
    by genre for the analyses that start from it.
    """
    tracks, genres, lines, plays = tables(
        spark, data_dir, "tracks", "genre_labels", "lyric_lines", "play_counts")
    from songlytics.operators.plays import user_song_plays
    cols = ["track_id", "song_id", "title", "artist_name", "year", "duration", "loudness",
            "artist_hotttnesss", "tempo", "time_signature", "time_signature_confidence", "mode"]
    base = distinct_tracks(tracks.select(*cols))
    genre = labels(genres).groupBy("track_id").agg(F.min("genre").alias("genre"))
    raw = F.col("line")
    line_counts = (lines.filter(~raw.startswith("#") & ~raw.startswith("%"))
                   .select(F.substring_index(raw, ",", 1).alias("track_id"))
                   .groupBy("track_id").agg(F.count("*").alias("lyric_lines_n")))
    song_plays = user_song_plays(plays).groupBy("song_id").agg(
        F.sum("plays").alias("plays"), F.count("*").alias("listeners"))
    table = (base.join(genre, "track_id", "left")
             .join(line_counts, "track_id", "left")
             .join(song_plays, "song_id", "left")
             .select(*cols, "genre",
                     F.coalesce("lyric_lines_n", F.lit(0)).cast("long").alias("lyric_lines_n"),
                     F.coalesce("plays", F.lit(0)).cast("long").alias("plays"),
                     F.coalesce("listeners", F.lit(0)).cast("long").alias("listeners")))
    path = out_folder(spark, out_dir, "track_table")
    write_table(table, path, partition_by=["genre"])
    return spark.read.parquet(path).select(*cols, "genre", "lyric_lines_n", "plays", "listeners")


TRACK_TABLE_SQL = f"""
WITH t AS (SELECT DISTINCT ON (track_id) track_id, song_id, title, artist_name, year, duration, loudness,
                  artist_hotttnesss, tempo, time_signature, time_signature_confidence, mode FROM tracks),
g AS (SELECT track_id, min(genre) AS genre FROM ({_LABELS}) GROUP BY track_id),
l AS (SELECT split_part(line, ',', 1) AS track_id, count(*) AS n FROM lyric_lines
      WHERE NOT starts_with(line, '#') AND NOT starts_with(line, '%') GROUP BY 1),
p AS (SELECT song_id, sum(play_count) AS plays, count(DISTINCT user_id) AS listeners
      FROM (SELECT DISTINCT * FROM play_counts) WHERE play_count >= 0 GROUP BY song_id)
SELECT t.*, g.genre, coalesce(l.n, 0) AS lyric_lines_n, CAST(coalesce(p.plays, 0) AS BIGINT) AS plays,
       coalesce(p.listeners, 0) AS listeners
FROM t LEFT JOIN g USING (track_id) LEFT JOIN l USING (track_id) LEFT JOIN p USING (song_id)
"""


def parse_bag_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word bags written as Python dict text, one row per phrase and word."""
    (phrases,) = tables(spark, data_dir, "phrases")
    rows = phrases.filter(F.col("bag").isNotNull() & (F.trim(F.col("bag")) != ""))
    return ops.parse_bag_text(rows, key="phrase_id", text="bag")


def phrase_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Free-text phrases turned into word bags."""
    (phrases,) = tables(spark, data_dir, "phrases")
    return ops.phrase_terms(phrases.filter(F.col("text").isNotNull()),
                            key="phrase_id", text="text")


PHRASE_TERMS_SQL = """
SELECT phrase_id, word, count(*) AS n FROM (
  SELECT phrase_id, unnest(regexp_extract_all(lower(text), '[a-z]+')) AS word FROM phrases WHERE text IS NOT NULL)
GROUP BY ALL
"""
