"""Lyric jobs against their DuckDB reference queries."""

import pytest

from songlytics.plans import lyrics, plays
from tests.oracle import assert_same, duck

CASES = [
    (lyrics.parse_lyrics, lyrics.PARSE_LYRICS_SQL),
    (lyrics.lyric_rejects, lyrics.LYRIC_REJECTS_SQL),
    (lyrics.lyric_vocabulary, lyrics.LYRIC_VOCABULARY_SQL),
    (lyrics.document_frequency, lyrics.DOCUMENT_FREQUENCY_SQL),
    (lyrics.tf_weights, lyrics.TF_WEIGHTS_SQL),
    (lyrics.tfidf_weights, lyrics.TFIDF_WEIGHTS_SQL),
    (lyrics.standardize_terms, lyrics.STANDARDIZE_TERMS_SQL),
    (lyrics.genre_words, lyrics.GENRE_WORDS_SQL),
    (lyrics.word_decade_trend, lyrics.WORD_DECADE_TREND_SQL),
    (lyrics.lyrics_coverage, lyrics.LYRICS_COVERAGE_SQL),
    (lyrics.track_table, lyrics.TRACK_TABLE_SQL),
    (lyrics.phrase_terms, lyrics.PHRASE_TERMS_SQL),
    (lyrics.style_words, lyrics.STYLE_WORDS_SQL),
    (lyrics.load_lyric_files, lyrics.LOAD_LYRIC_FILES_SQL),
    (lyrics.vectorize_bags, lyrics.VECTORIZE_BAGS_SQL),
    (plays.genre_cooccurrence, plays.GENRE_COOCCURRENCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
