"""Song features: repair, usability, one track per song, ranges, scaling.

The clustering features of a song are duration, loudness, artist hotness and
speed (tempo over the repaired time signature). A track is *usable* when all
four are finite; a song is represented by its smallest usable track_id.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlytics.functions.features import (RAW_FEATURES, SCALED_FEATURES,
                                           is_finite, is_missing,
                                           repaired_signature, scaled, speed)
from songlytics.operators.cleaning import distinct_tracks, labels

SPARSE_FIELDS = ["duration", "loudness", "tempo", "time_signature",
                 "time_signature_confidence", "artist_hotttnesss",
                 "song_hotttnesss", "artist_latitude", "artist_longitude"]


def with_speed(tracks: DataFrame, threshold: float = 0.5, default: int = 4) -> DataFrame:
    """Repair low-confidence signatures, then derive speed from the repair."""
    return (tracks.withColumn("time_signature", repaired_signature(threshold, default))
            .withColumn("speed", speed()))


def song_speed(tracks: DataFrame) -> DataFrame:
    """Repaired signature and speed of every distinct track; nothing dropped."""
    cols = ["track_id", "song_id", "tempo", "time_signature", "time_signature_confidence"]
    return (with_speed(distinct_tracks(tracks.select(*cols)))
            .select("track_id", "song_id", "time_signature", "speed"))


def drop_low_confidence(tracks: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Drop tracks whose signature confidence is below ``threshold`` (NaN too)."""
    conf = F.col("time_signature_confidence")
    keep = conf.isNull() | (~F.isnan(conf) & (conf >= threshold))
    cols = ["track_id", "song_id", "tempo", "time_signature", "time_signature_confidence"]
    return (distinct_tracks(tracks.select(*cols).filter(keep))
            .withColumn("speed", speed())
            .select("track_id", "song_id", "time_signature",
                    "time_signature_confidence", "speed"))


def missing_fields(fields: Sequence[str] = SPARSE_FIELDS) -> F.Column:
    """Number of the given fields that are null, NaN or infinite."""
    total = F.lit(0)
    for f in fields:
        total = total + is_missing(f).cast("int")
    return total


def split_sparse(tracks: DataFrame, max_missing: int = 2,
                 fields: Sequence[str] = SPARSE_FIELDS) -> DataFrame:
    """Distinct tracks with ``missing`` and ``status``: 'kept' or 'dropped'."""
    return (distinct_tracks(tracks.select("track_id", "song_id", *fields))
            .select("track_id", "song_id", missing_fields(fields).alias("missing"))
            .withColumn("status", F.when(F.col("missing") <= max_missing, "kept")
                        .otherwise("dropped")))


def song_candidates(tracks: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Distinct tracks with repaired speed and a ``usable`` flag."""
    cols = ["track_id", "song_id", "duration", "loudness", "artist_hotttnesss",
            "tempo", "time_signature", "time_signature_confidence", *extra]
    feats = with_speed(distinct_tracks(tracks.select(*dict.fromkeys(cols))))
    usable = F.lit(True)
    for f in RAW_FEATURES:
        usable = usable & is_finite(f)
    return feats.withColumn("usable", usable)


def usable_songs(tracks: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per song: its smallest usable track and that track's features.

    ``min`` over a struct led by track_id picks the representative in one
    partially aggregated pass, so a song carried by many tracks never has to
    sit whole in one task.
    """
    carried = ["track_id", *RAW_FEATURES, *extra]
    cand = song_candidates(tracks, extra).filter("usable")
    chosen = cand.groupBy("song_id").agg(F.min(F.struct(*carried)).alias("t"))
    return chosen.select("song_id", *[F.col(f"t.{c}").alias(c) for c in carried])


def song_representative(tracks: DataFrame) -> DataFrame:
    """Per song with a usable track: the chosen track, all tracks and usable ones."""
    cand = song_candidates(tracks)
    return (cand.groupBy("song_id").agg(
        F.min(F.when(F.col("usable"), F.col("track_id"))).alias("track_id"),
        F.count("*").alias("tracks"),
        F.count(F.when(F.col("usable"), True)).alias("usable"))
        .filter(F.col("usable") > 0))


def feature_ranges(songs: DataFrame) -> DataFrame:
    """One row: min and max of every clustering feature, and the song count."""
    names = {"duration": "duration", "loudness": "loudness",
             "artist_hotttnesss": "hotness", "speed": "speed"}
    aggs = []
    for raw, short in names.items():
        aggs += [F.min(raw).alias(f"min_{short}"), F.max(raw).alias(f"max_{short}")]
    return songs.agg(*aggs, F.count("*").alias("songs"))


def scale_songs(songs: DataFrame, ranges: dict[str, float],
                keep: Sequence[str] = ()) -> DataFrame:
    """Scale the four features to [1, 5] with the given ranges.

    ``ranges`` is the single row of :func:`feature_ranges` as a dict: eight
    numbers, so they enter the plan as literals and the scaling stays a
    projection inside generated code.
    """
    shorts = ["duration", "loudness", "hotness", "speed"]
    scaled_cols = [scaled(raw, ranges[f"min_{s}"], ranges[f"max_{s}"]).alias(out)
                   for raw, s, out in zip(RAW_FEATURES, shorts, SCALED_FEATURES)]
    return songs.select("song_id", "track_id", *keep, *scaled_cols)


def collect_ranges(ranges: DataFrame) -> dict[str, float]:
    """The one-row range table as a dict (eight doubles and a count)."""
    row = ranges.first()
    if row is None or row["songs"] == 0:
        raise ValueError("no usable songs to scale")
    return row.asDict()


def scaled_features(tracks: DataFrame, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(scaled songs, ranges) for the usable songs of ``tracks``."""
    songs = usable_songs(tracks, extra=[k for k in keep if k not in RAW_FEATURES])
    ranges = feature_ranges(songs)
    return scale_songs(songs, collect_ranges(ranges), keep), ranges


#: Bits of a double that each pass of the percentile search settles.
DIGIT_BITS = (12, 13, 13, 13, 13)


def _ordered_bits(values: np.ndarray) -> np.ndarray:
    """Doubles as unsigned numbers of the same order."""
    bits = (values + 0.0).view(np.int64)
    return np.where(bits < 0, ~bits, bits ^ np.int64(-2**63)).view(np.uint64)


def _from_ordered_bits(bits: int) -> float:
    bits = bits ^ 2**63 if bits >= 2**63 else bits ^ (2**64 - 1)
    return float(np.array([bits], np.uint64).view(np.float64)[0])


def _digit_counts(df: DataFrame, cols: Sequence[str], prefixes: dict[str, set[int]], shift: int, bits: int) -> DataFrame:
    """How many values of each column continue one of its ``prefixes`` with which next digit."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {(i, p): np.zeros(2**bits, np.int64) for i, c in enumerate(cols) for p in prefixes[c]}
        for batch in batches:
            for i, c in enumerate(cols):
                rest = _ordered_bits(batch.column(i).to_numpy()) >> np.uint64(shift)
                lead = rest >> np.uint64(bits)
                for p in prefixes[c]:
                    totals[i, p] += np.bincount((rest[lead == np.uint64(p)] & np.uint64(2**bits - 1)).astype(np.int64), minlength=2**bits)
        for (i, p), found in totals.items():
            digits = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(digits), i)), pa.array(np.full(len(digits), p, np.int64)),
                                              pa.array(digits), pa.array(found[digits])], ["col", "prefix", "digit", "n"])

    return (df.select(*[F.col(c).cast("double") for c in cols]).mapInArrow(count, "col bigint, prefix bigint, digit bigint, n bigint")
            .groupBy("col", "prefix", "digit").agg(F.sum("n").alias("n")))


def exact_percentiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict[str, list[float]]:
    """Exact percentiles with linear interpolation at position p * (n - 1).

    The order statistics on either side of a position are found digit by digit:
    each pass counts how the values continue what is known of them so far. A
    pass returns at most 2**13 counts for each, so neither tasks nor the driver
    hold more for a billion rows than for a thousand. Columns must hold no nulls.
    """
    n = df.count()
    if n == 0:
        return {c: [float("nan")] * len(probs) for c in cols}
    positions = [p * (n - 1) for p in probs]
    ranks = {r for p in positions for r in (int(p), min(int(p) + 1, n - 1))}
    # Per column and rank: the leading bits of the value and its rank among those that share them.
    known = {(c, r): (0, r) for c in cols for r in ranks}
    shift = 64
    for bits in DIGIT_BITS:
        shift -= bits
        prefixes = {c: {known[c, r][0] for r in ranks} for c in cols}
        counts: dict[tuple, list] = {}
        for row in _digit_counts(df, cols, prefixes, shift, bits).collect():
            counts.setdefault((cols[row["col"]], row["prefix"]), []).append((row["digit"], row["n"]))
        for (c, r), (prefix, place) in known.items():
            for digit, found in sorted(counts[c, prefix]):
                if place < found:
                    known[c, r] = (prefix << bits | digit, place)
                    break
                place -= found
    value = {key: _from_ordered_bits(bits) for key, (bits, _) in known.items()}
    out = {}
    for c in cols:
        ends = [(value[c, int(p)], value[c, min(int(p) + 1, n - 1)], p - int(p)) for p in positions]
        out[c] = [low if part == 0 else low + part * (high - low) for low, high, part in ends]
    return out


def quartile_fences(songs: DataFrame, k: float = 1.5) -> dict[str, tuple[float, float]]:
    """Inclusive Tukey fences of each raw feature from exact quartiles."""
    q = exact_percentiles(songs.select(*RAW_FEATURES), RAW_FEATURES, [0.25, 0.75])
    fences = {}
    for f in RAW_FEATURES:
        q1, q3 = q[f]
        fences[f] = (q1 - k * (q3 - q1), q3 + k * (q3 - q1))
    return fences


def feature_outliers(songs: DataFrame, k: float = 1.5) -> DataFrame:
    """Songs with any raw feature outside its quartile fences."""
    fences = quartile_fences(songs, k)
    flags = {
        "out_duration": "duration", "out_loudness": "loudness",
        "out_hotness": "artist_hotttnesss", "out_speed": "speed",
    }
    cols = [(~F.col(f).between(*fences[f])).alias(name) for name, f in flags.items()]
    flagged = songs.select("song_id", "track_id", *cols)
    any_out = F.lit(False)
    for name in flags:
        any_out = any_out | F.col(name)
    return flagged.filter(any_out)


QUANTILE_FEATURES = ["duration", "loudness", "tempo", "artist_hotttnesss", "song_hotttnesss"]
QUANTILE_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def feature_quantiles_approx(tracks: DataFrame, probs: Sequence[float] = QUANTILE_PROBS,
                             features: Sequence[str] = QUANTILE_FEATURES,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of raw features with Greenwald-Khanna sketches.

    The features are unpivoted to (feature, value) so one grouped aggregate
    builds all sketches; the sketches merge map-side, so no task holds the
    values themselves. Rank error is about 1 / accuracy.
    """
    long = (distinct_tracks(tracks.select("track_id", *features))
            .unpivot("track_id", list(features), "feature", "value")
            .filter(is_finite("value")))
    agg = long.groupBy("feature").agg(
        F.percentile_approx("value", list(probs), accuracy).alias("values"),
        F.count("*").alias("n"))
    return (agg.select("feature", "n", F.posexplode("values").alias("i", "value"))
            .withColumn("p", F.element_at(F.array(*[F.lit(float(p)) for p in probs]),
                                          F.col("i") + 1))
            .select("feature", "p", "value", "n"))


def song_genres(scaled: DataFrame, genre_labels: DataFrame) -> DataFrame:
    """Scaled songs with the genre of their chosen track; unlabelled ones dropped."""
    return scaled.join(labels(genre_labels), "track_id")


def extended_features(songs_with_genre: DataFrame, genres: Sequence[str]) -> DataFrame:
    """Long-form six-part feature rows: four scaled values plus one-hot mode and genre.

    ``genres`` is the label set (a few dozen names at most); each becomes one
    indicator column on the 1 to 5 scale, 5.0 for the song's genre.
    """
    parts = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
             for f in SCALED_FEATURES]
    for m in (0, 1):
        parts.append(F.struct(F.lit(f"mode_{m}").alias("feature"),
                              F.when(F.col("mode") == m, 5.0).otherwise(1.0).alias("value")))
    for g in genres:
        parts.append(F.struct(F.lit(f"genre_{g}").alias("feature"),
                              F.when(F.col("genre") == g, 5.0).otherwise(1.0).alias("value")))
    return (songs_with_genre.select("song_id", F.explode(F.array(*parts)).alias("f"))
            .select("song_id", "f.feature", "f.value"))


def genre_list(songs_with_genre: DataFrame) -> list[str]:
    """The distinct genres of the kept songs, sorted: the one-hot columns."""
    return [r["genre"] for r in songs_with_genre.select("genre").distinct().orderBy("genre").collect()]
