"""Tests that an outflow run collects row counts without extra scans."""

from datetime import datetime

import pytest
from pyspark.sql import Observation

from tests.bulky import write_large_tables
from tests.support import assert_frames_equal, rows_read_by
from tests.test_buckets import clustered_table, make_facts
from tillstock.jobs.outflow_refresh import OutflowStore, refresh_outflow
from tillstock.runtime import slices
from tillstock.sources import ParquetSource


@pytest.mark.parametrize(
    ("kept", "n_shares"), [("true", 3), ("id % 30 < 20", 2), ("id < 0", 1)]
)
def test_observed_and_counted_splits_give_same_partition_count(
    spark, monkeypatch, kept, n_shares
):
    monkeypatch.setattr(slices, "ROWS_PER_TASK", 10)
    df = (
        spark.range(60, numPartitions=2)
        .where(kept)
        .selectExpr("nullif(id % 7, 0) as k")
    )
    observation = Observation()
    slices.observe_splits(df, observation).where("k = 1").collect()
    observed, counted = (
        slices.subdivide_splits(df, "k", source) for source in (observation, df)
    )
    assert (
        observed.rdd.getNumPartitions()
        == counted.rdd.getNumPartitions()
        == 2 * n_shares
    )
    assert_frames_equal(observed, df)


def test_staged_change_counts_rows_per_partition_with_null_and_duplicate_keys(
    spark, dest
):
    table = clustered_table(spark, dest)
    df = make_facts(spark, range(10), 7)
    with table.staged(df.union(df)) as change:
        assert change.partitions == {0: 2, 202501: 6, 202502: 12}
    with table.staged(df.limit(0)) as change:
        assert change.partitions == {}


def test_full_load_does_not_rescan_rows_to_size_tasks(
    spark, empty_dir, tmp_path, dest, monkeypatch
):
    source = ParquetSource(
        spark, write_large_tables(spark, empty_dir, tmp_path / "erp")
    )
    store = OutflowStore(spark, dest)
    monkeypatch.setattr(slices, "LARGE_BYTES", 0)
    n_rows_read = rows_read_by(
        spark, lambda: refresh_outflow(source, store, datetime(2026, 1, 1))
    )
    assert store.runs.read().first().total_records == 40_000
    assert n_rows_read < 14 * 40_000
