"""k-means over song feature vectors, with exact assignment to written centres.

MLlib fits the centres. Assignment is then recomputed as a plain column
expression: the centres (k vectors, a model parameter, not data) become
literals and each row takes ``array_min`` over (squared distance, cluster)
structs, so a song always lands on its nearest written centre and ties go
to the lower cluster number. No join with the centres is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from songlytics.functions.features import squared_euclidean

Centres = list[list[float]]
#: Songs on which the models of a sweep start; all songs take part after that.
SAMPLE_SONGS = 20_000


def fit_centres(features: DataFrame, cols: Sequence[str], k: int,
                max_iter: int = 20, seed: int = 42) -> Centres:
    """Fit Euclidean k-means (k-means|| start) and return the centres."""
    vectors = VectorAssembler(inputCols=list(cols), outputCol="features").transform(
        features.select(*cols))
    model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features").fit(vectors)
    return [[float(v) for v in c] for c in model.clusterCenters()]


def nearest_centre(cols: Sequence[str], centres: Centres) -> F.Column:
    """struct(dist2, cluster) of the nearest centre, ties to the lower cluster."""
    options = [F.struct(squared_euclidean(cols, [F.lit(v) for v in c]).alias("dist2"),
                        F.lit(i).alias("cluster"))
               for i, c in enumerate(centres)]
    return F.array_min(F.array(*options))


def assign(features: DataFrame, cols: Sequence[str], centres: Centres) -> DataFrame:
    """Add ``cluster`` and ``dist2`` (squared distance to its centre)."""
    best = nearest_centre(cols, centres)
    return (features.withColumn("_best", best)
            .withColumn("cluster", F.col("_best.cluster").cast("int"))
            .withColumn("dist2", F.col("_best.dist2"))
            .drop("_best"))


def centres_frame(spark: SparkSession, centres: Centres, names: Sequence[str],
                  k: int | None = None) -> DataFrame:
    """(k?, cluster, one column per coordinate) for writing the centres table."""
    fields = ([T.StructField("k", T.IntegerType())] if k is not None else []) + [
        T.StructField("cluster", T.IntegerType())] + [
        T.StructField(n, T.DoubleType()) for n in names]
    rows = [([k] if k is not None else []) + [i] + list(c) for i, c in enumerate(centres)]
    return spark.createDataFrame(rows, T.StructType(fields))


def _assigned(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centre of every point and the squared distance to it."""
    squared = (points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1)
    nearest = squared.argmin(axis=1)
    return nearest, np.maximum(squared[np.arange(len(points)), nearest], 0)


def _sums(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Per centre the number of its points and the sum of each coordinate."""
    nearest, _ = _assigned(points, centres)
    columns = [None, *points.T]
    return np.column_stack([np.bincount(nearest, c, len(centres)) for c in columns]).astype(np.float64)


def _moved(centres: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Every centre at the mean of its points; one without points stays."""
    counts = sums[:, :1]
    return np.where(counts > 0, sums[:, 1:] / np.maximum(counts, 1), centres)


def starting_centres(sample: np.ndarray, k: int, rng: np.random.Generator, tries: int = 3, rounds: int = 15) -> np.ndarray:
    """Centres fitted to a sample: drawn far apart (k-means++), improved, the best of some tries."""
    best, least = None, np.inf
    for _ in range(tries):
        centres = sample[rng.integers(len(sample), size=1)]
        while len(centres) < k:
            far = _assigned(sample, centres)[1]
            chance = far / far.sum() if far.sum() > 0 else None
            centres = np.concatenate([centres, sample[rng.choice(len(sample), 1, p=chance)]])
        for _ in range(rounds):
            centres = _moved(centres, _sums(sample, centres))
        error = _assigned(sample, centres)[1].sum()
        if error < least:
            best, least = centres, error
    return best


def sweep(features: DataFrame, cols: Sequence[str], ks: Sequence[int],
          max_iter: int = 20, seed: int = 42, tolerance: float = 1e-4) -> dict[int, Centres]:
    """Fit k-means for every k at once, in at most ``max_iter`` passes over the songs.

    Each pass assigns every song to its nearest centre in all models and
    returns one sum per centre, so the models share the reading of the songs.
    Models start from centres fitted to a sample of about ``SAMPLE_SONGS``
    songs and stop when no centre moves more than ``tolerance``.
    ``features`` is read once per pass and should be a stored table.
    """
    points = features.select(*[F.col(c).cast("double") for c in cols])
    count = points.count()
    if not count:
        return {k: [] for k in ks}
    sample = points.sample(min(1.0, SAMPLE_SONGS / count), seed=seed).toArrow() if count > SAMPLE_SONGS else points.toArrow()
    sample = np.column_stack([sample.column(c).to_numpy() for c in cols])
    rng = np.random.default_rng(seed)
    models = {k: starting_centres(sample, k, rng) for k in ks}
    moving = list(ks)
    for _ in range(max_iter):
        current = {k: models[k] for k in moving}

        def add_up(batches: Iterator[pa.RecordBatch], current=current) -> Iterator[pa.RecordBatch]:
            totals = {k: np.zeros((k, len(cols) + 1)) for k in current}
            for batch in batches:
                if batch.num_rows:
                    rows = np.column_stack([c.to_numpy() for c in batch.columns])
                    for k, centres in current.items():
                        totals[k] += _sums(rows, centres)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(list(totals), [t.size for t in totals.values()])),
                 pa.array(np.concatenate([np.arange(t.size) for t in totals.values()])),
                 pa.array(np.concatenate([t.ravel() for t in totals.values()]))], ["k", "place", "total"])

        added = points.mapInArrow(add_up, "k bigint, place bigint, total double").groupBy("k", "place").agg(F.sum("total").alias("total"))
        added = added.toPandas().sort_values(["k", "place"])
        for k, totals in added.groupby("k")["total"]:
            before = models[k]
            models[k] = _moved(before, totals.to_numpy().reshape(k, -1))
            if ((models[k] - before) ** 2).sum(axis=1).max() <= tolerance**2:
                moving.remove(k)
        if not moving:
            break
    return {k: centres.tolist() for k, centres in models.items()}


def nearest_in(cols: Sequence[str], centres: F.Column) -> F.Column:
    """struct(dist2, cluster) of the nearest of ``centres`` (array<array<double>>).

    Same arithmetic as :func:`nearest_centre`, evaluated by a higher-order
    function so the generated code does not grow with the number of centres.
    """
    point = [F.col(c) for c in cols]

    def dist2(c: F.Column) -> F.Column:
        terms = [(p - c[i]) * (p - c[i]) for i, p in enumerate(point)]
        out = terms[0]
        for t in terms[1:]:
            out = out + t
        return out

    return F.array_min(F.transform(
        centres, lambda c, i: F.struct(dist2(c).alias("dist2"), i.alias("cluster"))))


def sweep_members(features: DataFrame, cols: Sequence[str],
                  fits: dict[int, Centres]) -> DataFrame:
    """(k, cluster, members, sse) for every fit in one pass over the songs.

    Each song is repeated once per k, finds its nearest centre among that
    fit's centres (looked up from a literal map k -> centres), and the rows
    are aggregated; partial aggregation keeps the shuffle at one row per
    (k, cluster) per partition.
    """
    table = F.create_map(*[x for k, c in sorted(fits.items()) for x in (
        F.lit(k), F.array(*[F.array(*[F.lit(float(v)) for v in centre]) for centre in c]))])
    rows = (features.select(*cols, F.explode(F.array(*[F.lit(k) for k in sorted(fits)])).alias("k"))
            .withColumn("best", nearest_in(cols, F.element_at(table, F.col("k"))))
            .select("k", F.col("best.cluster").cast("int").alias("cluster"),
                    F.col("best.dist2").alias("dist2")))
    return rows.groupBy("k", "cluster").agg(
        F.count("*").alias("members"), F.sum("dist2").alias("sse"))


def elbow_knee(curve: DataFrame) -> DataFrame:
    """The k farthest below the chord joining the curve's ends, ties to smaller k."""
    ends = curve.agg(F.min("k").alias("k0"), F.max("k").alias("k1"))
    first = curve.select(F.col("k").alias("k0"), F.col("wsse").alias("w0"))
    last = curve.select(F.col("k").alias("k1"), F.col("wsse").alias("w1"))
    chord = ends.join(first, "k0").join(last, "k1")
    # The chord table is one row; a broadcast join on a constant key attaches it.
    with_chord = curve.withColumn("_one", F.lit(1)).join(
        F.broadcast(chord.withColumn("_one", F.lit(1))), "_one")
    gap = (F.col("w0") + (F.col("w1") - F.col("w0")) * (F.col("k") - F.col("k0"))
           / (F.col("k1") - F.col("k0")) - F.col("wsse"))
    best = with_chord.select("k", "wsse", gap.alias("gap")).agg(
        F.min(F.struct((-F.col("gap")).alias("neg"), F.col("k"), F.col("wsse"))).alias("b"))
    return best.select(F.col("b.k").cast("int").alias("k"), F.col("b.wsse").alias("wsse"),
                       (-F.col("b.neg")).alias("gap"))
