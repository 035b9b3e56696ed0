"""Tests for full loads of a clustered table."""

import pytest

from tests.support import assert_frames_equal, data_files, plans_written_by
from tests.test_buckets import KEY, bucket_ids, clustered_table, make_facts
from tillstock.operators.merge import upsert


@pytest.mark.parametrize("first_upsert", [False, True])
def test_full_load_writes_buckets_without_shuffle(spark, dest, first_upsert):
    table = clustered_table(spark, dest, bucket_bytes=100_000)
    initial_df = make_facts(spark, range(60_000), 7)
    updates_df = make_facts(spark, range(59_000, 61_000, 3), 11)
    with plans_written_by("saveAsTable") as plans:
        (
            table.upsert(initial_df, KEY)
            if first_upsert
            else table.replace_unless_empty(initial_df)
        )
    assert "Exchange" not in plans[0]
    assert (
        len(data_files(f"{dest}/in_month=202502")) == len(bucket_ids(table, 202502)) > 2
    )
    assert_frames_equal(table.read(), initial_df)
    table.upsert(updates_df, KEY)
    assert_frames_equal(table.read(), upsert(initial_df, updates_df, KEY))
