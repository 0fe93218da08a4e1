"""Feature jobs against their DuckDB reference queries."""

import pytest

from songlytics.plans import features
from tests.oracle import assert_same, duck

CASES = [
    (features.song_speed, features.SONG_SPEED_SQL),
    (features.drop_low_confidence, features.DROP_LOW_CONFIDENCE_SQL),
    (features.drop_sparse_tracks, features.DROP_SPARSE_TRACKS_SQL),
    (features.feature_ranges, features.FEATURE_RANGES_SQL),
    (features.scaled_features, features.SCALED_FEATURES_SQL),
    (features.song_representative, features.SONG_REPRESENTATIVE_SQL),
    (features.feature_outliers, features.FEATURE_OUTLIERS_SQL),
    (features.extended_features, features.EXTENDED_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_quantiles_within_rank_error(spark, sf_dir):
    import duckdb
    got = features.feature_quantiles_approx(spark, sf_dir).collect()
    con = duck(sf_dir)
    for row in got:
        vals = [v for (v,) in con.execute(
            f"SELECT {row['feature']} FROM (SELECT DISTINCT ON (track_id) * FROM tracks) "
            f"WHERE isfinite({row['feature']}) ORDER BY 1").fetchall()]
        n = len(vals)
        assert row["n"] == n
        assert row["value"] in vals
        lo = vals.index(row["value"])
        hi = n - 1 - vals[::-1].index(row["value"])
        target = row["p"] * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
