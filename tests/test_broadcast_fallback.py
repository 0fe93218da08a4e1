"""With broadcasts switched off, joins shuffle instead and give the same answers."""

import pytest
from songlytics.plans.clusters import song_features
from songlytics.sources import lyrics as src
from songlytics.sources.tables import read_table

SIZE = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def threshold(spark):
    before = spark.conf.get(SIZE)
    yield lambda value: spark.conf.set(SIZE, value)
    spark.conf.set(SIZE, before)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lyric_decode_without_broadcast(spark, sf_dir, threshold):
    lines = read_table(spark, sf_dir, "lyric_lines")
    small = src.parse_lyrics(lines)
    want = small.collect()
    assert "BroadcastHashJoin" in physical_plan(small)
    threshold("-1")
    got = src.parse_lyrics(lines)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want), key=str)
    assert "BroadcastHashJoin" not in physical_plan(got)
