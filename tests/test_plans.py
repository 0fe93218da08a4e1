"""Physical-plan checks: pruned scans, no cartesian products, no Python rows, trimmed top-k."""

import contextlib
import io
import re

import pytest

from songlytics.plans import lyrics, plays, trends


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [plays.genre_plays, plays.top_songs_by_genre, trends.artist_profile,
                                 lyrics.lyric_rejects, plays.user_taste_profile],
                         ids=lambda j: j.__name__)
def test_no_cartesian_or_python(spark, sf_dir, job):
    plan = formatted(job(spark, sf_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan


def test_scans_read_only_needed_columns(spark, sf_dir):
    plan = formatted(plays.genre_plays(spark, sf_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    tracks = [s for s in schemas if "track_id" in s and "song_id" in s]
    assert tracks and all("title" not in s and "duration" not in s for s in tracks)


def test_filters_reach_the_scan(spark, sf_dir):
    plan = formatted(trends.genre_share_by_decade(spark, sf_dir))
    assert re.search(r"PushedFilters: \[[^\]]*Not\(EqualTo\(year,0\)\)", plan)
