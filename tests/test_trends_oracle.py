"""Trend and listening jobs against their DuckDB reference queries."""

import pytest

from songlytics.plans import plays, trends
from tests.oracle import assert_same, duck

CASES = [
    (trends.genre_by_year, trends.GENRE_BY_YEAR_SQL),
    (trends.style_by_year, trends.STYLE_BY_YEAR_SQL),
    (trends.genre_sizes, trends.GENRE_SIZES_SQL),
    (trends.genre_density, trends.GENRE_DENSITY_SQL),
    (trends.genre_hotspots, trends.GENRE_HOTSPOTS_SQL),
    (trends.genre_share_by_decade, trends.GENRE_SHARE_BY_DECADE_SQL),
    (trends.style_genre_crosstab, trends.STYLE_GENRE_CROSSTAB_SQL),
    (trends.hotness_by_genre_year, trends.HOTNESS_BY_GENRE_YEAR_SQL),
    (trends.artist_profile, trends.ARTIST_PROFILE_SQL),
    (trends.genre_locations, trends.GENRE_LOCATIONS_SQL),
    (plays.genre_plays, plays.GENRE_PLAYS_SQL),
    (plays.plays_by_release_year, plays.PLAYS_BY_RELEASE_YEAR_SQL),
    (plays.song_play_totals, plays.SONG_PLAY_TOTALS_SQL),
    (plays.top_songs_by_genre, plays.TOP_SONGS_BY_GENRE_SQL),
    (plays.unknown_song_plays, plays.UNKNOWN_SONG_PLAYS_SQL),
    (plays.user_taste_profile, plays.USER_TASTE_PROFILE_SQL),
    (plays.label_quality, plays.LABEL_QUALITY_SQL),
    (plays.play_quality, plays.PLAY_QUALITY_SQL),
    (plays.artist_plays, plays.ARTIST_PLAYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
