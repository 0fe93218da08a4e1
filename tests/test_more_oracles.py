"""Quality report and classifier evaluation against DuckDB reference queries."""

import pytest

from songlytics.plans import plays
from tests.oracle import assert_same, duck


def test_catalogue_quality_on_odd_rows(spark, odd_dir):
    assert_same(plays.catalogue_quality(spark, odd_dir), duck(odd_dir), plays.CATALOGUE_QUALITY_SQL)
