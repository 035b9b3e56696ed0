"""Tests for the shuffle behaviour of layered table lookups and merges."""

import pytest

from tests.support import assert_rows, executed_plan, plans_written_by, settings
from tillstock.sinks.buckets import Clustering
from tillstock.sinks.layered import LayeredTable
from tillstock.sinks.partitioned import PartitionedTable, by_bucket


@pytest.fixture
def table(spark, dest):
    clustering = Clustering(["k"], for_lookups=True)
    base_table = PartitionedTable(
        spark, dest, by_bucket("k", 2), "k bigint, v string", clustering
    )
    return LayeredTable(base_table, ["k"])


def rows(spark, start, stop, value=""):
    return spark.range(start, stop).selectExpr("id as k", f"'{value}' as v")


def test_lookup_joins_stored_rows_once(spark, table):
    table.apply(0, rows(spark, 0, 9, "old"))
    table.apply(1, rows(spark, 2, 4, "newer"), cleared=rows(spark, 1, 2))
    table.apply(2, rows(spark, 3, 4, "newest"))
    with settings(spark, autoBroadcastJoinThreshold=-1):
        actual_df = table.look_up(rows(spark, 0, 4))
        above_window, _, below_window = executed_plan(actual_df).partition("Window")
    assert (
        "Join" not in above_window
        and "LeftSemi" in below_window
        and "LeftAnti" not in below_window
    )
    assert_rows(actual_df, "k v", [(0, "old"), (2, "newer"), (3, "newest")])


def test_single_batch_is_merged_without_window(spark, table):
    with plans_written_by("saveAsTable") as plans:
        table.apply(0, rows(spark, 0, 2, "only"), cleared=rows(spark, 0, 3))
    assert "Window" not in plans[0]
    assert_rows(table.read(), "k v", [(0, "only"), (1, "only")])
