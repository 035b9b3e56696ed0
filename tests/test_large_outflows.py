"""Tests for computing outflow from a ledger that is too large to shuffle efficiently."""

from datetime import datetime

import pytest

from tests.bulky import write_large_tables
from tests.support import (
    assert_frames_equal,
    executed_plan,
    read_export_rows,
    plans_written_by,
    settings,
)
from tillstock.jobs.outflow_refresh import OutflowStore, refresh_outflow
from tillstock.operators import joins
from tillstock.reports.catalogue import read_dimension
from tillstock.reports.outflow import outflow_by_variant
from tillstock.runtime import scratch, slices
from tillstock.sources import ParquetSource


@pytest.fixture(scope="module")
def source(spark, messy_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("large") / "erp"
    return ParquetSource(spark, write_large_tables(spark, messy_dir, data_dir))


@pytest.mark.parametrize("is_priced", [True, False])
def test_movements_and_aggregates_are_not_shuffled(
    spark, source, monkeypatch, is_priced
):
    ledger_df = source.read("kardex")
    dimension = read_dimension(source) if is_priced else None
    expected_df = outflow_by_variant(ledger_df, dimension)
    monkeypatch.setattr(slices, "LARGE_BYTES", 0)
    with settings(spark, autoBroadcastJoinThreshold=2000):
        with plans_written_by("parquet") as plans:
            actual_df = outflow_by_variant(ledger_df, dimension)
        assert ["Exchange" in plan for plan in plans if "min_by" in plan] == [False]
        assert "Exchange" not in executed_plan(actual_df)
    assert_frames_equal(actual_df, expected_df)
    assert outflow_by_variant(ledger_df.where("seq is null"), dimension).count() == 0


def test_large_refresh_writes_rows_once_and_matches_small(
    spark, source, monkeypatch, tmp_path
):
    start_times = datetime(2025, 7, 1), datetime(2026, 1, 1)
    small, large = (
        OutflowStore(spark, f"{tmp_path}/{name}") for name in ("small", "large")
    )
    expected_runs = [refresh_outflow(source, small, start) for start in start_times]
    monkeypatch.setattr(slices, "LARGE_BYTES", 0)
    monkeypatch.setattr(scratch, "scratch_root", lambda _: f"{tmp_path}/scratch")
    for start, run in zip(start_times, expected_runs):
        with plans_written_by("parquet") as plans:
            assert refresh_outflow(source, large, start).figures == pytest.approx(
                run.figures
            )
        assert (
            sum("margin_ratio" in plan and "first_time" in plan for plan in plans) == 1
        )
    assert not list((tmp_path / "scratch").iterdir())
    assert_frames_equal(large.read(), small.read())
    assert sorted(read_export_rows(large.export_folder)) == sorted(
        read_export_rows(small.export_folder)
    )


def test_join_by_file_preserves_duplicate_null_and_unmatched_keys(spark):
    df = spark.range(40, numPartitions=4).selectExpr("id", "nullif(id div 4, 1) as k")
    lookup_df = spark.range(9).selectExpr("nullif(id % 6, 1) as k", "id as v")
    joined_df = joins.join_by_file(scratch.materialise(df), lookup_df, ["k"])
    assert "Exchange" not in executed_plan(joined_df)
    assert_frames_equal(joined_df, joins.null_safe_join(df, lookup_df, ["k"], "left"))


def test_filter_preserves_one_partition_per_file(spark):
    df = slices.read_partition_per_file(
        scratch.materialise(spark.range(30, numPartitions=3))
    )
    assert df.where("id > 0").selectExpr("spark_partition_id()").distinct().count() == 3
