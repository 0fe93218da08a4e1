"""Audio-feature expressions: repair, speed, finiteness, scaling, distance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four clustering features, in the order every vector uses.
RAW_FEATURES = ["duration", "loudness", "artist_hotttnesss", "speed"]
SCALED_FEATURES = ["s_duration", "s_loudness", "s_hotness", "s_speed"]

INF = float("inf")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True when the value is neither null, NaN nor infinite.

    Spark orders NaN above every number, so NaN fails the comparison below.
    """
    c = col(c)
    return F.coalesce((c > -INF) & (c < INF), F.lit(False))


def is_missing(c: str | Column) -> Column:
    """Null, NaN or infinite."""
    return ~is_finite(c)


def repaired_signature(threshold: float = 0.5, default: int = 4) -> Column:
    """Time signature, replaced by ``default`` where confidence < threshold.

    A null confidence, or one exactly at the threshold, keeps the signature.
    """
    conf = F.col("time_signature_confidence")
    return (F.when(conf < threshold, F.lit(default))
            .otherwise(F.col("time_signature")).cast("int"))


def speed(tempo: str | Column = "tempo",
          signature: str | Column = "time_signature") -> Column:
    """Measures per minute: tempo / time signature, null for 0 or null."""
    return F.try_divide(col(tempo).cast("double"), col(signature))


def scaled(c: str | Column, lo: float, hi: float,
           new_min: float = 1.0, new_max: float = 5.0) -> Column:
    """Min-max scaling to [new_min, new_max]; a constant feature gives the midpoint."""
    c = col(c)
    if hi == lo:
        return F.lit((new_min + new_max) / 2.0)
    return F.lit(new_max - new_min) * ((c - F.lit(lo)) / F.lit(hi - lo)) + F.lit(new_min)


def manhattan(a: Sequence[str | Column], b: Sequence[str | Column]) -> Column:
    """Unweighted L1 distance, summed left to right."""
    terms = [F.abs(col(x) - col(y)) for x, y in zip(a, b)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def squared_euclidean(a: Sequence[str | Column], b: Sequence[str | Column]) -> Column:
    """Squared L2 distance, summed left to right."""
    terms = [(col(x) - col(y)) * (col(x) - col(y)) for x, y in zip(a, b)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def utc_day(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))
