"""Whitening and near-duplicate vectors against numpy, odd rows included."""

import numpy as np
import pytest

from songlytics.llm import similar_vectors, whitening

ROWS = "vec_id bigint, embedding array<float>, component string, node int, unit string"


def table(spark, vectors):
    """Vectors beside columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, v, "c", 1, "u") for i, v in enumerate(vectors)], ROWS).repartition(3)


def around(rng, base, n, noise):
    return base + noise * rng.normal(size=(n, len(base))) / np.sqrt(len(base))


def expected_links(vectors, min_cosine):
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = units @ units.T >= min_cosine
    np.fill_diagonal(linked, False)
    component = np.arange(len(vectors))
    while True:
        low = np.where(linked, component[None, :], len(vectors)).min(axis=1, initial=len(vectors))
        low = np.minimum(low, component)
        if (low == component).all():
            return linked.sum(axis=1), component
        component = low


@pytest.mark.parametrize("dimension", [2, 24])
def test_links_of_tight_wide_and_equal_groups_equal_brute_force(spark, dimension):
    rng = np.random.default_rng(4)
    bases = rng.normal(size=(6, dimension)) * 3
    groups = [around(rng, bases[0], 60, 0.2), around(rng, bases[1], 25, 0.7), np.repeat(bases[2:3], 20, axis=0),
              around(rng, bases[2], 9, 0.3), 5 * bases[3:4], bases[3:4], rng.normal(size=(40, dimension))]
    vectors = np.concatenate(groups).astype(np.float32)[rng.permutation(156)]
    links, component = expected_links(vectors.astype(float), 0.95)
    got = similar_vectors.similar_vectors(spark, table(spark, vectors.tolist())).orderBy("vec_id").collect()
    assert [r["n_links"] for r in got] == links.tolist()
    assert [r["component_id"] for r in got] == component.tolist()
    assert [r["kept"] for r in got] == (component == np.arange(156)).tolist()


def test_unusable_vectors_link_with_nothing(spark):
    odd = [None, [], [0.0, 0.0], [1.0, None], [1.0, float("nan")], [1.0, float("inf")], [1.0, 2.0], [2.0, 4.0], [1.0], [3e38, -3e38]]
    got = similar_vectors.similar_vectors(spark, table(spark, odd)).orderBy("vec_id").collect()
    assert [r["n_links"] for r in got] == [0, 0, 0, 0, 0, 0, 1, 1, 0, 0]
    assert [r["component_id"] for r in got] == [0, 1, 2, 3, 4, 5, 6, 6, 8, 9]
    assert similar_vectors.similar_vectors(spark, table(spark, odd).limit(0)).count() == 0


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(9)
    vectors = (1000 + rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5))).astype(np.float32)
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [1.0, 2.0]]
    made = whitening.whiten(spark, table(spark, vectors.tolist() + odd), components=3)
    got = made.rows.orderBy("vec_id").collect()
    assert [r["vec_id"] for r in got] == list(range(300)) and made.identity_error < 1e-9
    centred = vectors.astype(float) - vectors.astype(float).mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / 300)
    expected = (centred @ axes / np.sqrt(variances))[:, ::-1][:, :3]
    found = np.array([r["whitened"] for r in got])
    assert np.abs(found * np.sign((found * expected).sum(axis=0)) - expected).max() < 1e-6
    assert np.allclose(made.explained, variances[::-1][:3] / variances.sum())


def test_components_without_variance_are_null(spark):
    made = whitening.whiten(spark, table(spark, [[1.0, 5.0], [2.0, 5.0], [2.0, 5.0]]))
    rows = [r["whitened"] for r in made.rows.orderBy("vec_id").collect()]
    assert all(second is None for _, second in rows) and sorted(round(abs(x), 4) for x, _ in rows) == [0.7071, 0.7071, 1.4142]
    assert whitening.whiten(spark, table(spark, [[1.0, 2.0]] * 3)).rows.first()["whitened"] == [None, None]
    assert whitening.whiten(spark, table(spark, [None, None])).rows.count() == 0
