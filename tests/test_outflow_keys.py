"""Tests for counting distinct outflow keys when the catalogue join duplicates rows."""

import pytest

from tillstock.reports.catalogue import read_dimension
from tillstock.reports.outflow import (
    OUTFLOW_KEY,
    count_distinct_keys,
    outflow_by_variant,
)
from tillstock.sources import ParquetSource


@pytest.mark.parametrize("has_catalogue", [True, False])
def test_per_product_key_count_matches_distinct_count(spark, messy_dir, has_catalogue):
    source = ParquetSource(spark, messy_dir)
    dimension = read_dimension(source) if has_catalogue else None
    report = outflow_by_variant(source.read("kardex"), dimension)
    n_keys = report.select(*OUTFLOW_KEY).distinct().count()
    assert (report.count() > n_keys) == has_catalogue
    assert count_distinct_keys(report, dimension) == n_keys
    assert count_distinct_keys(report.limit(0), dimension) == 0
