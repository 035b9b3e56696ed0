"""Tests for how outflow micro-batches read data and merge with previously stored movements."""

from functools import partial

import pytest

from tests.bulky import write_large_tables
from tests.support import assert_rows, plans_written_by, rows_read_by
from tests.test_streaming import StreamHarness, make_postings
from tillstock.runtime.scratch import materialise
from tillstock.sinks.skipping import Search
from tillstock.sources import ParquetSource
from tillstock.streaming.outflow import stream_outflow

DAY = "2025-01-05"


def test_batch_is_not_reread_from_stored_movements(spark, empty_dir, tmp_path, dest):
    source = ParquetSource(
        spark, write_large_tables(spark, empty_dir, tmp_path / "erp")
    )
    harness = StreamHarness(
        spark, dest, partial(stream_outflow, dimension=None), "kardex"
    )
    harness.deliver(make_postings(spark, (1, "RETIRADA", "V", 0, 2, DAY, 7)))
    source.read("kardex").coalesce(1).write.mode("append").parquet(f"{dest}/kardex")
    with plans_written_by("parquet") as plans:
        assert 40_000 < rows_read_by(spark, harness.run) < 10 * 40_000
    assert not any("Window" in plan for plan in plans)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_stream_handles_duplicates_redelivered_rows_and_null_keys(spark, dest):
    harness = StreamHarness(
        spark, dest, partial(stream_outflow, dimension=None), "kardex"
    )
    duplicate = (1, "VENDA PDV", "V", 0, 1, DAY, None)
    sold_and_returned = (2, "DEVOLUÇÃO VENDA PDV", "V", 3, 4, DAY, 8)
    first_batch = [
        (3, "RETIRADA", "W", 0, 5, DAY, None),
        (4, "RETIRADA", "V", 0, 9, None, 7),
        (5, "CANC.", "V", 0, 0, None, 9),
    ]
    harness.deliver(
        make_postings(spark, duplicate, duplicate, sold_and_returned, *first_batch)
    )
    expected = [("V", "VENDA", 6), ("V", "DEVOLUCAO", 3), ("W", "VENDA", 5)]
    assert_rows(harness.replay_last_batch(), "variant kind quantity", expected)
    second_batch = [
        (6, "CANC.", "V", 0, 0, DAY, None),
        (7, "RETIRADA", "V", 0, 7, DAY, 9),
    ]
    result = harness.deliver(make_postings(spark, sold_and_returned, *second_batch))
    assert_rows(result, "variant kind quantity", expected[:2])


@pytest.mark.parametrize(
    ("key", "n_named"),
    [("id", 0), ("nullif(id div 10000, 2)", 5), ("greatest(id, 40000)", 0)],
)
def test_search_matches_keys_that_follow_many_duplicates(spark, key, n_named):
    keys_df = materialise(
        spark.range(50_000, numPartitions=1).selectExpr(f"{key} as k")
    )
    search = Search.of(keys_df, ["k"], "0")
    assert len(search.named) == n_named
    assert keys_df.where(search.condition).count() == 50_000


def test_search_scans_high_cardinality_keys_about_once(spark):
    keys_df = materialise(spark.range(50_000, numPartitions=1))
    assert rows_read_by(spark, lambda: Search.of(keys_df, ["id"], "0")) < 60_000
