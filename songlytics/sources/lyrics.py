"""Bag-of-words lyric files read as text lines.

A lyric file holds ``#`` comment lines, one vocabulary line ``%w1,w2,...``
(words indexed from 1) and one data line per track:
``track_id,lyrics_id,index:count,index:count,...``.

Parsing runs line by line with built-in string and array functions, so it
stays inside generated code:

* the vocabulary of a file is its first ``%`` line (smallest line_no);
* each data line is checked (lyrics id, then its pairs left to right) and
  either rejected with a reason or decoded;
* decoding keeps the last count of an index repeated within a line, then
  looks the index up in the file's vocabulary with an equi-join on
  (vocabulary_id, word_index). Files usually share one word list, and each
  distinct list is stored once, so that side stays small however many files
  there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlytics.session import materialize

INTEGER = r"^[+-]?[0-9]+$"
# A pair list made of unsigned index:count pairs only (or nothing). The possessive
# repeat is matched in a loop; a plain one would recurse once per pair.
PLAIN_PAIRS = r"^(?:[0-9]+:[0-9]+(?:,[0-9]++:[0-9]++)*+)?$"
# Blanks and carriage returns around a line are not part of its content.
EDGE_BLANKS = r"^[ \r]+|[ \r]+$"

#: Lyric lines that one task decodes (about).
LINES_PER_TASK = 10_000

REASONS = ["no vocabulary", "bad lyrics id", "bad pair", "index out of range", "bad count"]


class ParsedLyrics(NamedTuple):
    vocabulary: DataFrame  # vocabulary_id, word_index, word: each distinct word list once
    checked: DataFrame     # data lines: file_name, line_no, line, track_id, lyrics_id, pairs, vocabulary_id, reason


def trim_edges(c: F.Column) -> F.Column:
    return F.regexp_replace(c, EDGE_BLANKS, "")


def vocabulary_lines(lines: DataFrame) -> DataFrame:
    """(file_name, words): the first ``%`` line of each file, split on commas."""
    first = (lines.filter(F.col("line").startswith("%"))
             .groupBy("file_name")
             .agg(F.min_by("line", "line_no").alias("line")))
    text = trim_edges(F.expr("substr(line, 2)"))
    return first.select("file_name", F.split(text, ",", -1).alias("words"))


def vocabulary(lines: DataFrame) -> DataFrame:
    """(file_name, word_index, word) with word_index from 1, empty items kept."""
    return _indexed_words(vocabulary_lines(lines), "file_name")


def _indexed_words(lists: DataFrame, key: str) -> DataFrame:
    return (lists.select(key, F.posexplode("words").alias("pos", "word"))
            .select(key, (F.col("pos") + 1).cast("int").alias("word_index"), "word"))


def _pair_reason(pair: F.Column, vocab_size: F.Column) -> F.Column:
    kv = F.split(pair, ":", -1)
    index_text, count_text = F.get(kv, 0), F.get(kv, 1)
    index = index_text.try_cast("bigint")
    count = count_text.try_cast("int")
    bad_pair = (F.size(kv) != 2) | ~index_text.rlike(INTEGER)
    out_of_range = index.isNull() | (index < 1) | (index > vocab_size)
    bad_count = ~F.coalesce(count_text.rlike(INTEGER), F.lit(False)) | count.isNull() | (count < 0)
    return (F.when(bad_pair, "bad pair").when(out_of_range, "index out of range")
            .when(bad_count, "bad count"))


def check_lines(lines: DataFrame) -> ParsedLyrics:
    """Split data lines from the rest and give each a rejection reason or null."""
    spark = lines.sparkSession
    lists = materialize(spark, vocabulary_lines(lines).withColumn(
        "vocabulary_id", F.md5(F.array_join("words", ","))))
    sizes = materialize(spark, lists.select(
        "file_name", "vocabulary_id", F.size("words").alias("vocab_size")))
    distinct_lists = lists.groupBy("vocabulary_id").agg(F.first("words").alias("words"))
    raw = F.col("line")
    data = lines.filter(~raw.startswith("#") & ~raw.startswith("%")
                        & (trim_edges(raw) != ""))
    parts = F.split(trim_edges(raw), ",", -1)
    lyrics_text = F.get(parts, 1)
    split = data.select(
        "file_name", "line_no", "line",
        F.get(parts, 0).alias("track_id"),
        lyrics_text.alias("lyrics_text"),
        F.slice(parts, 3, F.greatest(F.size(parts) - 2, F.lit(0))).alias("pairs"))
    joined = split.join(sizes, "file_name", "left")
    lyrics_id = F.col("lyrics_text").try_cast("bigint")
    # Fast path for the common case: all pairs are plain digits:digits and
    # every index is inside the vocabulary. Only lines failing it pay for the
    # pair-by-pair reasons below.
    pairs_text = F.array_join("pairs", ",")
    indexes = F.transform("pairs", lambda p: F.substring_index(p, ":", 1).try_cast("bigint"))
    plain = (F.coalesce(pairs_text.rlike(PLAIN_PAIRS), F.lit(False))
             & (F.coalesce(F.array_max(indexes), F.lit(1)) <= F.col("vocab_size"))
             & (F.coalesce(F.array_min(indexes), F.lit(1)) >= 1)
             & F.forall(F.transform("pairs", lambda p: F.substring_index(p, ":", -1)
                                    .try_cast("int").isNotNull()), lambda ok: ok))
    first_bad_pair = F.when(plain, F.lit(None).cast("string")).otherwise(F.get(
        F.filter(F.transform("pairs", lambda p: _pair_reason(p, F.col("vocab_size"))),
                 lambda r: r.isNotNull()), 0))
    reason = (F.when(F.col("vocab_size").isNull(), "no vocabulary")
              .when(~F.coalesce(F.col("lyrics_text").rlike(INTEGER), F.lit(False))
                    | lyrics_id.isNull(), "bad lyrics id")
              .otherwise(first_bad_pair))
    checked = joined.select("file_name", "line_no", "line", "track_id",
                            lyrics_id.alias("lyrics_id"), "pairs", "vocabulary_id",
                            reason.alias("reason"))
    return ParsedLyrics(_indexed_words(distinct_lists, "vocabulary_id"), checked)


def rejects(parsed: ParsedLyrics) -> DataFrame:
    """Invalid data lines: file_name, line_no, line as stored, reason."""
    return (parsed.checked.filter(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))


def valid_lines(parsed: ParsedLyrics) -> DataFrame:
    return parsed.checked.filter(F.col("reason").isNull()).drop("reason")


def decode(valid: DataFrame, vocab: DataFrame) -> DataFrame:
    """Valid lines to one row per distinct index; an empty line gives one null row.

    Pairs are parsed in the row, sorted by (index, position) and reduced to
    the last entry of each index, so a repeated index keeps its last count
    without a shuffle. Only then are rows exploded and joined to the words.
    """
    return _decode_text(valid.withColumn("pairs", F.array_join("pairs", ",")), vocab)


def _decode_text(valid: DataFrame, vocab: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """As :func:`decode`, with the pairs of a line still one text; columns in ``keep`` stay."""
    text = F.col("pairs")
    idx = F.regexp_extract_all(text, F.lit(r"(?:^|,)([+-]?[0-9]+):"), 1).cast("array<int>")
    cnt = F.regexp_extract_all(text, F.lit(r":([+-]?[0-9]+)(?:,|$)"), 1).cast("array<int>")
    staged = valid.select(
        "file_name", "line_no", "track_id", "lyrics_id", "vocabulary_id", *keep,
        F.arrays_zip(idx.alias("idx"),
                     F.when(F.size(idx) > 0, F.sequence(F.lit(0), F.size(idx) - 1))
                     .otherwise(F.array().cast("array<int>")).alias("pos"),
                     cnt.alias("cnt")).alias("entries"),
        (F.size(F.array_distinct(idx)) == F.size(idx)).alias("distinct"))
    # Lines that repeat an index sort their entries by (index, position) into
    # a column of their own, and the lambda keeps the last of each index.
    staged = staged.withColumn(
        "sorted", F.when(~F.col("distinct"), F.array_sort("entries")))
    s = F.col("sorted")
    last = F.filter(s, lambda x, i: (i == F.size(s) - 1)
                    | (F.get(s, i + 1).getField("idx") != x.getField("idx")))
    kept = F.when(F.col("distinct"), F.col("entries")).otherwise(last)
    exploded = staged.select("file_name", "line_no", "track_id", "lyrics_id", "vocabulary_id", *keep,
                             F.explode_outer(kept).alias("e"))
    words = materialize(valid.sparkSession, vocab)
    return (exploded
            .select("file_name", "line_no", "track_id", "lyrics_id", "vocabulary_id", *keep,
                    F.col("e.idx").alias("word_index"), F.col("e.cnt").alias("count"))
            .join(words, ["vocabulary_id", "word_index"], "left")
            .select("file_name", "line_no", "track_id", "lyrics_id", "word",
                    F.col("count").cast("int").alias("count"), *keep))


def parse_lyrics(lines: DataFrame) -> DataFrame:
    """Decoded word counts of every valid data line."""
    parsed = check_lines(lines)
    return decode(valid_lines(parsed), parsed.vocabulary)


def track_bags(lines: DataFrame, about: DataFrame | None = None) -> DataFrame:
    """One bag per track: its valid line with the smallest (file_name, line_no).

    The choice is a partially aggregated ``min`` of rows that carry their
    pairs as text, so lines are parsed once and a track repeated on many lines
    never gathers in one task. Lines are spread before they are checked and
    tracks before they are decoded, over more tasks the more lines there are:
    the words of a task's bags take many times the memory of its lines. Empty
    bags keep one row with word and count null.

    With ``about`` (``track_id`` and other columns) only the tracks in it get a
    bag, with those columns. They are joined while a bag is still one line, as
    sorting its words for a join takes many times the memory.
    """
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, -(-lines.count() // LINES_PER_TASK))
    parsed = check_lines(lines.repartition(tasks, "file_name", "line_no"))
    line = F.struct("file_name", "line_no", "lyrics_id", "vocabulary_id", F.array_join("pairs", ",").alias("pairs"))
    picked = (valid_lines(parsed).groupBy("track_id").agg(F.min(line).alias("first"))
              .select("track_id", "first.*"))
    if about is not None:
        picked = picked.join(about, "track_id")
    keep = [c for c in about.columns if c != "track_id"] if about is not None else []
    return _decode_text(picked.repartition(tasks, "track_id"), parsed.vocabulary, keep)
