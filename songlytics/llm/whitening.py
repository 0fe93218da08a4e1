"""Whitening of embeddings with distributed block matrices.

Whitened vectors have no correlated components and equal variance in each, so
that distances are not ruled by a few dominant directions. The centred vectors
become the rows of an MLlib ``BlockMatrix``. Its transpose times itself is the
scatter matrix, which is as small as the number of dimensions squared and is
decomposed on Spark's driver. The blocks times the whitening matrix give the
projected vectors.

Means are taken first and subtracted before anything is multiplied, so a large
common offset costs no digits. ``identity_error`` is measured on the projected
vectors themselves.

Nulls and odd rows: vectors that are null, empty or hold null or non-finite
entries are left out, as are vectors whose length is not the most common one.
Repeated rows count as often as they occur. Components without variance have
null instead of a number. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from songlytics.llm.ranks import numbered
from songlytics.llm.tables import corpus_table
from songlytics.session import materialize

COMPONENTS = 32
ROWS_PER_BLOCK = 4096
#: Variance below this share of the greatest is rounding error.
NO_VARIANCE = 1e-12
#: Steps per unit and offset of the grid on which embeddings are whitened, so that their sums are exact.
GRID_STEPS, GRID_OFFSET = 64, 1_000_000


@dataclass(frozen=True)
class Whitened:
    """Projected vectors and what they were made with.

    ``rows`` holds the id, the ``vector`` it was made from and ``whitened``.
    ``sums`` are exact where all entries are whole numbers and their sums stay
    below 2**53.
    """

    rows: DataFrame
    count: int
    sums: np.ndarray
    explained: np.ndarray
    identity_error: float


def _scatter(matrix: BlockMatrix, tasks: int) -> np.ndarray:
    """``matrix`` transposed times itself.

    The long side is cut into ``tasks`` groups of blocks, which are multiplied
    and summed where they lie, instead of sending all blocks to one task.
    """
    left, right = matrix.transpose()._java_matrix_wrapper, matrix._java_matrix_wrapper
    product = left.call("multiply", right._java_model, tasks)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _row_blocks(rows: DataFrame, width: int) -> BlockMatrix:
    """A block matrix with the ``vector`` of each row at its ``index``."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector("vector").alias("vector")), "vector")
    return IndexedRowMatrix(vectors, numCols=width).toBlockMatrix(ROWS_PER_BLOCK, width)


def _usable(spark: SparkSession, df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Numbered rows with a finite ``vector`` of the most common length."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select(F.col(id_col).alias("row_id"), F.when(finite & (F.size(vector) > 0), vector).alias("vector")).where("vector IS NOT NULL")
    rows = materialize(spark, rows.withColumn("width", F.size("vector")))
    common = rows.groupBy("width").count().orderBy(F.desc("count"), F.desc("width")).first()
    rows = rows.where(F.col("width") == (common["width"] if common else 0))
    return materialize(spark, numbered(spark, rows, "width", ["row_id", "vector"], "index").drop("width"))


def whiten(spark: SparkSession, df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = COMPONENTS) -> Whitened:
    """Project the vectors of ``df`` on their ``components`` strongest components, each scaled to variance 1."""
    rows = _usable(spark, df, id_col, vector_col)
    totals = rows.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.count("*").alias("n"), F.sum("x").alias("sum")).orderBy("at").collect()
    if not totals:
        empty = rows.select(F.col("row_id").alias(id_col), "vector", F.col("vector").alias("whitened"))
        return Whitened(empty, 0, np.zeros(0), np.zeros(0), 0.0)
    count, sums = totals[0]["n"], np.array([t["sum"] for t in totals])
    width, tasks = len(sums), max(1, min(math.ceil(count / ROWS_PER_BLOCK), int(spark.conf.get("spark.sql.shuffle.partitions"))))
    means = F.array(*[F.lit(float(m)) for m in sums / count])
    centred = _row_blocks(rows.select("index", F.zip_with("vector", means, lambda x, m: x - m).alias("vector")), width)
    variances, axes = np.linalg.eigh(_scatter(centred, tasks) / count)
    variances, axes = variances[::-1], axes[:, ::-1]
    varied = int((variances > max(variances[0], 0) * NO_VARIANCE).sum())
    chosen = min(components, width)
    scale = np.zeros(chosen)
    scale[:varied] = 1 / np.sqrt(variances[:min(varied, chosen)])
    matrix = Matrices.dense(width, chosen, (axes[:, :chosen] * scale).ravel(order="F"))
    projected = centred.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), matrix)], 1), width, chosen))
    by_index = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    by_index = materialize(spark, by_index.select("index", vector_to_array("vector").alias("vector")))
    covariance = _scatter(_row_blocks(by_index, chosen), tasks) / count
    error = np.abs(covariance - np.diag(scale > 0)).max()
    some = F.transform("whitened", lambda x, i: F.when(i < varied, x))
    found = rows.join(by_index.withColumnRenamed("vector", "whitened"), "index")
    total = variances.sum()
    explained = np.maximum(variances[:chosen], 0) / total if total > 0 else np.zeros(chosen)
    return Whitened(found.select(F.col("row_id").alias(id_col), "vector", some.alias("whitened")), count, sums, explained, float(error))


def on_grid(vector: Column) -> Column:
    """Entries as whole numbers of grid steps; an array with a null or non-finite entry becomes null."""
    vector = vector.cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(GRID_STEPS * x) + GRID_OFFSET))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the strongest components, one row per component.

    ``deviation`` is the exact squared distance of the embedding from the mean, times the squared number of rows.
    """
    embeddings = corpus_table(spark, data_dir, "embeddings").select("vec_id", on_grid(F.col("embedding")).alias("grid"))
    made = whiten(spark, embeddings, "vec_id", "grid")
    sums = F.array(*[F.lit(int(s)) for s in made.sums]).cast("array<bigint>")
    offsets = F.zip_with(F.col("vector").cast("array<bigint>"), sums, lambda x, s: made.count * x - s)
    deviation = F.aggregate(offsets, F.lit(0).cast("bigint"), lambda total, x: total + x * x)
    shares = F.array(*[F.lit(float(e)) for e in made.explained]).cast("array<double>")
    return (made.rows.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(made.count).cast("bigint").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("at")).alias("explained"), F.lit(made.identity_error).alias("identity_error")))
