"""Tests for computing stock from a ledger that is too large to shuffle efficiently."""

import pytest

from tests.bulky import write_large_tables
from tests.support import assert_frames_equal, plans_written_by
from tillstock.reports import stock
from tillstock.runtime import slices
from tillstock.sources import ParquetSource


@pytest.fixture(scope="module")
def ledger(spark, messy_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("large") / "erp"
    return ParquetSource(spark, write_large_tables(spark, messy_dir, data_dir)).read(
        "kardex"
    )


def test_postings_are_aggregated_without_shuffle(ledger, monkeypatch):
    expected_df = stock.stock_by_variant(ledger)
    monkeypatch.setattr(slices, "LARGE_BYTES", 0)
    with plans_written_by("parquet") as plans:
        actual_df = stock.stock_by_variant(ledger)
    assert ["Exchange" in plan for plan in plans] == [False, False]
    assert_frames_equal(actual_df, expected_df)


def test_bounded_partitions_are_sorted_in_single_write(spark):
    input_df = spark.range(30, numPartitions=3).selectExpr("-id as k")
    with plans_written_by("parquet") as plans:
        sorted_df = slices.materialise_sorted(input_df, ["k"], is_bounded=True)
    assert len(plans) == 1
    assert all(
        df.collect() == sorted(df.collect()) for df in slices.split_by_file(sorted_df)
    )
    assert_frames_equal(sorted_df, input_df)
