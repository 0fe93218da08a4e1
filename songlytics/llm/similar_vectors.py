"""Vectors that point in nearly the same direction, found with spherical caps.

Many fixed directions cover the sphere, and each vector is listed under all
directions whose cap holds it. Vectors at a small angle share such a cap with
near certainty, others hardly ever. The directions are products of short random
codewords: a vector is split into ``PARTS``, the codewords of each part are
scored once, and only combinations that can still reach the threshold are
followed. ``CODES`` independent codes even out luck, and a vector that few caps
hold is looked up again with wider ones. The number of codewords
grows with the number of vectors, so that a vector meets about as many unrelated
ones in a large table as in a small one.

Large groups of copies never meet pair by pair. Equal vectors are one class.
Classes within half the link angle of the mean of their fullest cap form a ball,
all of whose members are linked. Balls and the remaining single vectors are
then joined on their caps. Centres and radii settle most pairs of them; vectors
are compared one by one only where these leave it open. Every link is thus
certain, by geometry or by its cosine in double precision.

Nulls and odd rows: vectors that are null, empty, zero or hold null or
non-finite entries link with nothing, nor do vectors of different length.
Repeated rows are links like any others. A null ``id`` is ignored by the
smallest id of a component.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songlytics.llm.components import connected_components
from songlytics.llm.tables import corpus_table
from songlytics.session import materialize

MIN_COSINE = 0.95
PARTS, CODES = 3, 24
#: Caps that hold a vector, on average and at least.
CAPS_PER_VECTOR, LEAST_CAPS = 50, 30
#: By how much caps grow for vectors that are in too few.
WIDEN = 0.02
#: Angles are this much short of certain before geometry settles a pair.
MARGIN = 1e-6
_ROWS_AT_ONCE = 512


def codewords_for(vectors: int) -> int:
    """Codewords per part with which a vector meets about one unrelated one."""
    return max(32, math.ceil((vectors * CAPS_PER_VECTOR**2 / CODES) ** (1 / PARTS)))


def cap_shares(dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Cosines from 1 to -1 and the share of the sphere that lies within each of them of a point."""
    angles = np.linspace(0, math.pi, 200_001)
    rings = np.sin(angles) ** max(dimension - 2, 0)
    shares = np.cumsum(rings)
    return np.cos(angles), shares / shares[-1]


class CapCode:
    """Product codes for vectors of one dimension; equal arguments give equal codes.

    Caps reach at least twice as far as links do. In few dimensions, fewer
    codewords are enough for that.
    """

    def __init__(self, dimension: int, codewords: int, min_cosine: float) -> None:
        rng = np.random.default_rng(dimension)
        self.parts = np.array_split(np.arange(dimension), min(PARTS, max(1, dimension // 2)))
        cosines, shares = cap_shares(dimension)
        least = shares[np.searchsorted(-cosines, 1 - 2 * min_cosine**2)]
        codewords = min(codewords, math.ceil((CAPS_PER_VECTOR / CODES / least) ** (1 / len(self.parts))))
        directions = CODES * codewords ** len(self.parts)
        self.codewords = codewords
        self.threshold = float(cosines[np.searchsorted(shares, max(least, CAPS_PER_VECTOR / directions))])
        self.codes = []
        for _ in range(CODES):
            turn = np.linalg.qr(rng.normal(size=(dimension, dimension)))[0]
            books = []
            for part in self.parts:
                words = rng.normal(size=(codewords, len(part)))
                words *= math.sqrt(len(part) / dimension) / np.linalg.norm(words, axis=1)[:, None]
                books.append(turn[:, part] @ words.T)
            self.codes.append(books)

    def caps(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and cap number of every cap that holds a row of ``units``, by row."""
        rows, caps = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        left, threshold = np.arange(len(units)), self.threshold
        while len(left):
            row, cap = self._holding(units[left], threshold)
            enough = np.bincount(row, minlength=len(left)) >= LEAST_CAPS if threshold > -1 else np.ones(len(left), bool)
            rows.append(left[row[enough[row]]])
            caps.append(cap[enough[row]])
            left, threshold = left[~enough], threshold - WIDEN
        row, cap = np.concatenate(rows), np.concatenate(caps)
        order = np.argsort(row, kind="stable")
        return row[order], cap[order]

    def _holding(self, units: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Row and number of the caps whose centre is within ``threshold`` of a row, as a cosine."""
        rows, caps = [], []
        for number, books in enumerate(self.codes):
            scores = [units @ book for book in books]
            best = np.array([s.max(axis=1) for s in scores])
            still_to_come = np.cumsum(best[::-1], axis=0)[::-1] - best
            row, cap, total = np.arange(len(units)), np.full(len(units), number), np.zeros(len(units))
            for score, rest in zip(scores, still_to_come):
                reached = total[:, None] + score[row]
                at, word = np.nonzero(reached >= (threshold - rest[row])[:, None])
                row, cap, total = row[at], cap[at] * self.codewords + word, reached[at, word]
            rows.append(row)
            caps.append(cap)
        return np.concatenate(rows), np.concatenate(caps)


@functools.cache
def _code(dimension: int, codewords: int, min_cosine: float) -> CapCode:
    return CapCode(dimension, codewords, min_cosine)


def _with_caps(classes: DataFrame, codewords: int, min_cosine: float) -> DataFrame:
    """``classes`` with the unit vector and caps of each instead of its ``vector``."""
    kept = [c for c in classes.columns if c != "vector"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
                rows = batch.slice(start, _ROWS_AT_ONCE)
                vectors = rows.column("vector")
                sizes = vectors.value_lengths().to_numpy()
                for size in np.unique(sizes):  # almost always one
                    same = rows.filter(pa.array(sizes == size))
                    values = same.column("vector").flatten().to_numpy().reshape(-1, size)
                    units = values / np.abs(values).max(axis=1)[:, None]
                    units /= np.linalg.norm(units, axis=1)[:, None]
                    row, cap = _code(int(size), codewords, min_cosine).caps(units)
                    ends = np.append(0, np.cumsum(np.bincount(row, minlength=len(units)))).astype(np.int32)
                    places = np.arange(0, units.size + 1, size, dtype=np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [*[same.column(c) for c in kept], pa.ListArray.from_arrays(pa.array(places), pa.array(units.ravel())),
                         pa.ListArray.from_arrays(pa.array(ends), pa.array(cap))], [*kept, "unit", "caps"])

    types = {f.name: f.dataType.simpleString() for f in classes.schema}
    schema = ", ".join([*[f"{c} {types[c]}" for c in kept], "unit array<double>", "caps array<bigint>"])
    return classes.mapInArrow(scan, schema)


def _cosine(a: str, b: str) -> Column:
    """The product of two unit vectors, -1 where their lengths differ."""
    product = F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    return F.when(F.size(a) == F.size(b), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), product))).otherwise(F.lit(-1.0))


def _balls(spark: SparkSession, classes: DataFrame, listed: DataFrame, angle: float) -> DataFrame:
    """Every class with its ``ball`` and its angle to the ball's centre.

    Balls of several classes have the number of their cap; a class on its own
    has a negative number.
    """
    fullest = listed.groupBy("node").agg(F.max(F.struct("members", "cap")).alias("top")).select("node", F.col("top.cap").alias("cap"))
    near = materialize(spark, classes.select("node", "unit").join(fullest, "node"))
    size = F.size("unit").alias("size")
    means = (near.groupBy("cap", size).agg(Summarizer.mean(array_to_vector("unit")).alias("mean"), F.count("*").alias("members"))
             .where("members > 1").select("cap", "size", vector_to_array("mean").alias("mean")))
    length = F.sqrt(F.aggregate("mean", F.lit(0.0), lambda total, x: total + x * x))
    means = means.withColumn("length", length).where("length > 0")
    means = materialize(spark, means.select("cap", "size", F.transform("mean", lambda x: x / F.col("length")).alias("centre")))
    inside = (near.withColumn("size", size).join(means, ["cap", "size"]).withColumn("off", F.acos(_cosine("unit", "centre")))
              .where(F.col("off") <= angle / 2 - MARGIN).select("node", F.col("cap").alias("of_cap"), "off", "centre"))
    placed = classes.select("node", "copies", "lowest", "unit").join(inside, "node", "left")
    return materialize(spark, placed.select(
        "node", "copies", "lowest", "unit", F.coalesce("of_cap", -1 - F.col("node")).alias("ball"),
        F.coalesce("off", F.lit(0.0)).alias("off"), F.coalesce("centre", "unit").alias("centre")))


def _ball_pairs(spark: SparkSession, placed: DataFrame, balls: DataFrame, listed: DataFrame, angle: float) -> DataFrame:
    """Pairs of balls that share a cap and may hold links; ``whole`` if all their members are linked."""
    caps = materialize(spark, listed.select("node", "cap").join(placed.select("node", "ball"), "node").select("cap", "ball").distinct())
    pairs = (caps.withColumnRenamed("ball", "a").join(caps.withColumnRenamed("ball", "b"), "cap").where("a < b")
             .select("a", "b").distinct())
    for side in ("a", "b"):
        about = balls.select(F.col("ball").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in ("centre", "radius", "size")])
        pairs = pairs.join(about, side)
    apart = F.acos(_cosine("centre_a", "centre_b"))
    spread = F.col("radius_a") + F.col("radius_b")
    measured = pairs.select("a", "b", "size_a", "size_b", apart.alias("apart"), spread.alias("spread")).where(
        F.col("apart") - F.col("spread") <= angle + MARGIN)
    return materialize(spark, measured.withColumn("whole", F.col("apart") + F.col("spread") <= angle - MARGIN))


def _both_ways(pairs: DataFrame, a: str, b: str, weight_a: str, weight_b: str, name: str) -> DataFrame:
    """Sum for either end of a pair of the weights at its other ends."""
    ends = pairs.select(F.col(a).alias(name), F.col(weight_b).alias("weight")).union(pairs.select(F.col(b), F.col(weight_a)))
    return ends.groupBy(name).agg(F.sum("weight").alias(f"{name}_links"))


def similar_vectors(spark: SparkSession, df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    min_cosine: float = MIN_COSINE) -> DataFrame:
    """Per row of ``df``: its id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows at ``min_cosine`` or more, ``component_id``
    is the smallest id reachable over links, and ``kept`` marks the rows that
    carry it.
    """
    angle = math.acos(min_cosine)
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists(vector, lambda x: x != 0)
    rows = df.select(F.col(id_col).alias("row_id"), F.when(usable, vector).alias("vector"))
    keys = [F.xxhash64("vector").alias("key_a"), F.xxhash64(F.lit(1), "vector").alias("key_b")]
    rows = rows.select("row_id", "vector", *[F.when(F.col("vector").isNotNull(), k).alias(n) for k, n in zip(keys, ("key_a", "key_b"))])
    distinct = materialize(spark, rows.where("vector IS NOT NULL").groupBy("key_a", "key_b").agg(
        F.count("*").alias("copies"), F.min("row_id").alias("lowest"), F.first("vector").alias("vector")))
    numbered = _with_caps(distinct, codewords_for(distinct.count()), min_cosine).withColumn("node", F.monotonically_increasing_id())
    classes = materialize(spark, numbered)

    entries = classes.select("node", F.explode("caps").alias("cap"))
    shared = entries.groupBy("cap").agg(F.count("*").alias("members")).where("members > 1")
    listed = materialize(spark, entries.join(shared, "cap"))
    placed = _balls(spark, classes, listed, angle)
    balls = materialize(spark, placed.groupBy("ball").agg(
        F.sum("copies").alias("size"), F.min("lowest").alias("smallest"), F.max("off").alias("radius"), F.first("centre").alias("centre")))
    pairs = _ball_pairs(spark, placed, balls, listed, angle)

    open_pairs = pairs.where("NOT whole").select("a", "b")
    for side in ("a", "b"):
        members = placed.select(F.col("ball").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in ("node", "copies", "unit")])
        open_pairs = open_pairs.join(members, side)
    compared = materialize(spark, open_pairs.where(_cosine("unit_a", "unit_b") >= min_cosine)
                           .select("a", "b", "node_a", "node_b", "copies_a", "copies_b"))
    whole = pairs.where("whole")
    groups = connected_components(spark, whole.select("a", "b").union(compared.select("a", "b")))
    grouped = balls.select("ball", "size", "smallest").join(groups.withColumnRenamed("node", "ball"), "ball", "left")
    grouped = materialize(spark, grouped.withColumn("component", F.coalesce("component", "ball")))
    lowest = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    about = (grouped.join(lowest, "component").join(_both_ways(whole, "a", "b", "size_a", "size_b", "ball"), "ball", "left")
             .select("ball", "component_id", (F.col("size") - 1 + F.coalesce("ball_links", F.lit(0))).alias("shared_links")))
    singly = _both_ways(compared, "node_a", "node_b", "copies_a", "copies_b", "node")
    links = F.col("shared_links") + F.coalesce("node_links", F.lit(0))
    found = materialize(spark, placed.select("node", "ball").join(materialize(spark, about), "ball").join(singly, "node", "left")
                        .select("node", links.alias("links"), "component_id"))
    found = materialize(spark, classes.select("node", "key_a", "key_b").join(found, "node").drop("node"))
    component = F.when(F.col("key_a").isNull(), F.col("row_id")).otherwise(F.col("component_id"))
    return (rows.drop("vector").join(found, ["key_a", "key_b"], "left")
            .select(F.col("row_id").alias(id_col), F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
                    component.alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all embeddings, to keep one vector of each."""
    return similar_vectors(spark, corpus_table(spark, data_dir, "embeddings"))
