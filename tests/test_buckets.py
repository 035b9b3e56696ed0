"""Tests for clustered tables: upserts that avoid shuffling existing rows, and key lookups."""

import re
from dataclasses import replace

from pyarrow import parquet
from pyspark.sql import DataFrameWriter

from tests.support import (
    assert_frames_equal,
    bytes_read_by,
    data_files,
    settings,
    unreadable,
)
from tillstock.operators.joins import null_safe_join
from tillstock.operators.merge import upsert, upsert_counts, anti_join
from tillstock.sinks.buckets import Clustering
from tillstock.sinks.layered import LayeredTable
from tillstock.sinks.partitioned import PartitionedTable, by_period
from tillstock.sinks.skipping import MAX_PUSHDOWN_KEYS

KEY = ("day", "k")


def make_facts(spark, ids: range, null_every: int = 0):
    is_null = f"id % {null_every} = 0" if null_every else "false"
    return spark.range(ids.start, ids.stop, ids.step).selectExpr(
        f"if({is_null} and id % 2 = 0, null, date'2025-01-30' + int(id % 5)) as day",
        f"if({is_null} and id % 3 = 0, null, md5(string(id div 10))) as k",
        f"xxhash64(id, {ids.start}) as v",
    )


def clustered_table(spark, path, **options) -> PartitionedTable:
    return PartitionedTable(
        spark, path, by_period(), clustering=Clustering(KEY, **options)
    )


def bucket_ids(table, month) -> set[str]:
    paths = data_files(f"{table.path}/in_month={month}")
    return {re.search(r"_(\d+)\.", path.name)[1] for path in paths}


def test_upsert_shuffles_only_incoming_rows(spark, dest, monkeypatch):
    table = clustered_table(spark, dest, bucket_bytes=30_000)
    plans = []
    original_save = DataFrameWriter.saveAsTable
    existing_df = make_facts(spark, range(9000))
    updates_df = make_facts(spark, range(8000, 9500, 7))
    table.replace_unless_empty(existing_df)

    def spy_save(writer, *args, **options):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_save(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", spy_save)
    with settings(spark, shuffle_partitions=200):
        table.upsert(updates_df, KEY[::-1])
    plan_above_bucketed_scan = plans[0].partition("Bucketed: true")[0]
    assert (
        "SortMergeJoin" in plan_above_bucketed_scan
        and "Exchange" not in plan_above_bucketed_scan
    )
    assert_frames_equal(table.read(), upsert(existing_df, updates_df, KEY))
    table.upsert(updates_df, KEY)
    assert (
        2
        < len(data_files(f"{table.path}/in_month=202502"))
        <= 2 * len(bucket_ids(table, 202502))
    )
    assert not spark.catalog.listTables(pattern="tillstock_*")
    for path in data_files(table.path):
        keys = parquet.read_table(path, columns=list(KEY))
        assert keys.equals(keys.sort_by([(column, "ascending") for column in KEY]))


def test_upsert_matches_unbucketed_for_null_keys_duplicates_and_new_columns(
    spark, tmp_path
):
    table = clustered_table(spark, f"{tmp_path}/it's a table", bucket_bytes=30_000)
    existing_df = make_facts(spark, range(9000), 7)
    updates_df = make_facts(spark, range(7000, 9900), 11)
    updates_df = updates_df.withColumnRenamed("v", "w")
    table.upsert(existing_df, KEY)
    with table.staged(updates_df) as change:
        n_updated_keys = (
            upsert_counts(existing_df, updates_df, KEY).first().updated_keys
        )
        assert table.count_stored_keys(change, KEY) == n_updated_keys
        assert (
            replace(table, clustering=None).count_stored_keys(change, KEY)
            == n_updated_keys
        )
        table.replace_keys(change, KEY, change.rows)
    assert_frames_equal(table.read(), upsert(existing_df, updates_df, KEY))


def test_rebuckets_partitions_after_growth_or_append(spark, dest):
    table = clustered_table(spark, dest, bucket_bytes=15_000)
    batches = [
        make_facts(spark, range(*ids))
        for ids in [(0, 50), (20, 12_000), (-90, 0), (-9, 9)]
    ]
    table.upsert(batches[0], KEY)
    assert len(bucket_ids(table, 202502)) == 1
    table.upsert(batches[1], KEY)
    assert len(bucket_ids(table, 202502)) >= 4
    table.append(batches[2])
    table.upsert(batches[3], KEY)
    assert_frames_equal(
        table.read(),
        upsert(upsert(*batches[:2], KEY).union(batches[2]), batches[3], KEY),
    )


def for_lookups(spark, path, df, **options) -> LayeredTable:
    base = clustered_table(spark, path, for_lookups=True, **options)
    table = LayeredTable(replace(base, schema="day date, k string, v bigint"), KEY)
    table.apply(0, df)
    return table


def test_lookup_matches_full_table_semi_join(spark, dest):
    table = for_lookups(
        spark, dest, make_facts(spark, range(20_000), 7), bucket_bytes=50_000
    )
    table.apply(
        1,
        make_facts(spark, range(15_000, 21_000), 11),
        cleared=make_facts(spark, range(900)),
    )
    ids_over_pushdown_limit = range(15_000 - 4 * MAX_PUSHDOWN_KEYS, 16_000)
    for ids in (range(0), range(42, 43), range(0, 25_000, 91), ids_over_pushdown_limit):
        keys_df = make_facts(spark, ids, 7).select(*KEY)
        assert_frames_equal(
            table.look_up(keys_df),
            null_safe_join(table.read(), keys_df, KEY, "left_semi"),
        )


def test_compaction_merges_small_deltas_until_large_enough_to_rewrite_base(spark, dest):
    existing_df, small_delta_df, large_delta_df = (
        make_facts(spark, range(*ids)) for ids in [(0, 20_000), (50, 90), (70, 9000)]
    )
    table = replace(for_lookups(spark, dest, existing_df), compact_every=2)
    deletes_df = make_facts(spark, range(60))
    with unreadable(data_files(dest)):
        table.apply(1, small_delta_df.limit(0), cleared=deletes_df)
        for _ in range(2):
            table.apply(2, small_delta_df)
    expected_df = upsert(anti_join(existing_df, deletes_df, KEY), small_delta_df, KEY)
    assert_frames_equal(table.read(), expected_df)

    table.apply(3, small_delta_df)
    table.apply(4, large_delta_df)
    assert_frames_equal(table.base.read(), upsert(expected_df, large_delta_df, KEY))
    assert not data_files(f"{dest}_recent")


def test_lookup_reads_only_matching_bucket(spark, dest):
    table = for_lookups(
        spark, dest, make_facts(spark, range(20_000)), bucket_bytes=50_000
    )
    keys_df = make_facts(spark, range(3, 4))
    value = make_facts(spark, range(4)).tail(1)[0].v
    other_files = {
        path
        for path in data_files(dest)
        if value not in parquet.read_table(path)["v"].to_pylist()
    }
    assert len(other_files) > 6
    with unreadable(other_files):
        assert table.look_up(keys_df).count() == 2


def test_lookup_bytes_read_grow_sublinearly_with_table_size(spark, tmp_path):
    def measure_lookup_bytes(n_rows: int) -> int:
        table = for_lookups(
            spark, f"{tmp_path}/{n_rows}", make_facts(spark, range(n_rows))
        )
        return bytes_read_by(
            spark, table.look_up(make_facts(spark, range(0, 99_000, 991))).collect
        )

    assert measure_lookup_bytes(1_000_000) < 2 * measure_lookup_bytes(100_000)
