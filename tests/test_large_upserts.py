"""Tests for upserts that exceed the row limit for a single task."""

from tests.support import assert_frames_equal, plans_written_by
from tests.test_buckets import KEY, clustered_table, make_facts
from tillstock.operators.merge import upsert


def test_large_upsert_shuffles_only_keys(spark, dest):
    table = clustered_table(spark, dest, bucket_bytes=100_000)
    old_df = make_facts(spark, range(40_000), 7)
    new_df = make_facts(spark, range(30_000, 70_000))
    table.replace_unless_empty(old_df)
    with plans_written_by("saveAsTable") as plans:
        table.upsert(new_df, KEY)
    assert plans[0].count("Exchange") == 1
    assert_frames_equal(table.read(), upsert(old_df, new_df, KEY))
    table.upsert(new_df, KEY)
    assert_frames_equal(table.read(), upsert(old_df, new_df, KEY))
