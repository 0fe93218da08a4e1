"""Exact percentiles against Spark's single-buffer exact percentile."""

import math

import pytest
from pyspark.sql import functions as F

from songlytics.operators.features import exact_percentiles


@pytest.mark.parametrize("rows", [1, 2, 7, 1000, 25_000])
def test_matches_exact_percentile(spark, rows):
    # Made-up values with heavy ties: a third of the rows share one value.
    df = spark.range(rows).select(
        F.when(F.col("id") % 3 == 0, F.lit(5.0))
        .otherwise((F.col("id") * 7919 % 1009).cast("double") / 7).alias("x"),
        F.when(F.col("id") % 5 == 1, -1e-300 * F.col("id")).otherwise(F.col("id") - 9.5).alias("z"),
        (F.col("id") * 13 % 101).cast("double").alias("y"))
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = exact_percentiles(df, ["x", "y", "z"], probs)
    want = df.agg(*[F.percentile(c, probs).alias(c) for c in ("x", "y", "z")]).first()
    for c in ("x", "y", "z"):
        for a, b in zip(got[c], want[c]):
            assert math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
