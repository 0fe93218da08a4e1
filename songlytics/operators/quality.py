"""Validation reports and quarantine for the raw inputs.

Each report is one pass of conditional counts (one aggregate row, turned to
long form with ``unpivot``) plus the few checks that need a grouping key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songlytics.functions.features import INF
from songlytics.operators.cleaning import labels

_OUT_OF_RANGE = {
    "time_signature_confidence": (0.0, 1.0),
    "artist_latitude": (-90.0, 90.0),
    "artist_longitude": (-180.0, 180.0),
    "key": (0, 11),
    "mode": (0, 1),
}
_ZERO_CHECKED = ["time_signature", "tempo", "year"]


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def catalogue_quality(tracks: DataFrame) -> DataFrame:
    """(field, check, rows) for every rule, zero counts included.

    Counts run over all rows, copies included, except ``shared_song``, which
    counts distinct track_ids whose song_id is carried by another track.
    """
    exprs = []
    for f in tracks.schema.fields:
        c = F.col(f.name)
        exprs.append(_count_if(c.isNull()).alias(f"{f.name}|null"))
        if isinstance(f.dataType, T.DoubleType):
            exprs.append(_count_if(F.isnan(c)).alias(f"{f.name}|nan"))
            exprs.append(_count_if(F.abs(c) == INF).alias(f"{f.name}|infinite"))
    for name in _ZERO_CHECKED:
        exprs.append(_count_if(F.col(name) == 0).alias(f"{name}|zero"))
    for name, (lo, hi) in _OUT_OF_RANGE.items():
        exprs.append(_count_if(~F.col(name).between(lo, hi)).alias(f"{name}|out_of_range"))
    wide = tracks.agg(*exprs)
    long = (wide.unpivot([], wide.columns, "name", "rows")
            .select(F.split("name", r"\|").getItem(0).alias("field"),
                    F.split("name", r"\|").getItem(1).alias("check"), "rows"))

    repeated = (tracks.groupBy("track_id").count().filter("count > 1")
                .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("rows"))
                .select(F.lit("track_id").alias("field"), F.lit("repeated").alias("check"), "rows"))
    pairs = tracks.select("song_id", "track_id").distinct()
    shared = (pairs.groupBy("song_id").agg(F.count("*").alias("n"))
              .filter("n > 1")
              .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"))
              .select(F.lit("song_id").alias("field"), F.lit("shared_song").alias("check"), "rows"))
    return long.unionByName(repeated).unionByName(shared)


def _check(frame: DataFrame, source: str, check: str, rows) -> DataFrame:
    return frame.agg(rows.cast("long").alias("rows")).select(
        F.lit(source).alias("source"), F.lit(check).alias("check"), "rows")


def label_quality(genre_labels: DataFrame, style_labels: DataFrame,
                  tracks: DataFrame) -> DataFrame:
    """(source, check, rows) for the genre and the style labels."""
    catalogue = tracks.select("track_id").distinct()
    parts = []
    for source, table, col in (("genre", genre_labels, "genre"),
                               ("style", style_labels, "style")):
        t = table.select("track_id", col)
        good = labels(t, col)
        ids = t.select("track_id").distinct()
        parts += [
            _check(t, source, "repeated",
                   F.count("*") - F.count_distinct(F.struct("track_id", col))),
            _check(t, source, "null_label", _count_if(F.col(col).isNull())),
            _check(ids.join(catalogue, "track_id", "left_anti"), source,
                   "unknown_track", F.count("*")),
            _check(catalogue.join(good.select("track_id"), "track_id", "left_anti"),
                   source, "unlabelled_track", F.count("*")),
            _check(good.groupBy("track_id").agg(F.count_distinct(col).alias("n"))
                   .filter("n > 1"), source, "conflict", F.count("*")),
        ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def classify_reports(plays: DataFrame, tracks: DataFrame,
                     late_after_hours: int = 24) -> DataFrame:
    """Every report with ``reason``: the first failing check, or null if clean.

    Identical rows are grouped once; beyond the first copy each one comes back
    as a 'duplicate' row, so the output has exactly as many rows as the input.
    """
    cols = ["user_id", "song_id", "play_count", "reported_at", "received_at"]
    groups = plays.groupBy(*cols).agg(F.count("*").alias("copies"))
    known = tracks.select("song_id").distinct().withColumn("known", F.lit(True))
    checked = groups.join(known, "song_id", "left")
    late = F.col("received_at") > F.col("reported_at") + F.expr(
        f"INTERVAL {late_after_hours} HOURS")
    reason = (F.when(F.col("play_count").isNull(), "null count")
              .when(F.col("play_count") < 0, "negative count")
              .when(F.col("known").isNull(), "unknown song")
              .when(late, "late"))
    # The first copy carries the row's own outcome; the rest are duplicates.
    outcomes = F.concat(F.array(reason),
                        F.array_repeat(F.lit("duplicate"), (F.col("copies") - 1).cast("int")))
    return checked.select(*cols, F.explode(outcomes).alias("reason"))
