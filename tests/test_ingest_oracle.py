"""Track-file ingest and catalogue merge against DuckDB, plus rerun laws."""

import pytest

from songlytics.plans import ingest
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", [
    (ingest.ingest_track_files, ingest.INGEST_TRACK_FILES_SQL),
    (ingest.catalogue_upsert, ingest.CATALOGUE_UPSERT_SQL),
], ids=["ingest_track_files", "catalogue_upsert"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_ingest_rerun_adds_nothing(spark, small_dir, tmp_path):
    out = str(tmp_path / "ingest")
    first = ingest.ingest_track_files(spark, small_dir, out_dir=out).count()
    again = ingest.ingest_track_files(spark, small_dir, out_dir=out).count()
    assert first == again > 0
    rejects = spark.read.parquet(f"{out}/rejects")
    assert rejects.count() == rejects.select("path", "modified_at").distinct().count()
