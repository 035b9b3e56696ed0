"""Tests for range partitioning of materialised rows by key. The malformed text is synthetic."""

from tests.support import assert_frames_equal, bytes_read_by, executed_plan
from tillstock.runtime import slices
from tillstock.runtime.scratch import materialise
from tillstock.sinks.layouts import order_report

KEY = ("k", "day", "n")


def make_edge_case_rows(spark):
    """Build skewed keys (half share a ``k``) with duplicates, nulls, bad UTF-8 and years > 9999."""
    edge_values = "array(null, '', 'é', '🎁', '￿', string(x'ff'), string(x'61c3'), 'it\\'s', null)"
    return spark.range(210_000).selectExpr(
        f"if(id % 2 = 0, 'bag', {edge_values}[id % 9]) as k",
        "if(id % 5 = 0, null, date'9999-12-25' + int(id % 13)) as day",
        "if(id % 7 = 0, null, id % 11) as n",
    )


def test_key_ranges_preserve_rows_and_order_and_split_skewed_key(spark):
    df = make_edge_case_rows(spark)
    ranges = slices.key_ranges(slices.materialise_sorted(df, KEY), KEY)

    def collect_sorted(range_df) -> list:
        return (
            order_report(range_df, KEY)
            .selectExpr("hex(k)", "string(day)", "n")
            .collect()
        )

    rows_by_range = list(map(collect_sorted, ranges))
    assert sum(rows_by_range, []) == collect_sorted(df)
    hot_key_counts = [
        sum(row[0] == b"bag".hex() for row in rows) for rows in rows_by_range
    ]
    assert 0 < max(hot_key_counts) < 1.5 * 210_000 / len(ranges)
    partition_ids = slices.concat_partitions(ranges).selectExpr("spark_partition_id()")
    assert "Exchange" not in executed_plan(partition_ids)
    assert partition_ids.distinct().count() == len(ranges) > 1


def test_key_ranges_cost_about_one_full_scan(spark):
    df = spark.range(400_000, numPartitions=2).selectExpr(
        "xxhash64(id) k", "md5(string(id)) v"
    )
    stored_df = slices.materialise_sorted(df, ["k"])

    def measure_bytes_read(scan_df) -> int:
        return bytes_read_by(spark, scan_df.write.format("noop").mode("overwrite").save)

    assert measure_bytes_read(
        slices.concat_partitions(slices.key_ranges(stored_df, ["k"]))
    ) < 1.5 * measure_bytes_read(stored_df)


def test_key_ranges_returns_none_for_empty_input_or_small_files(spark):
    assert (
        slices.key_ranges(slices.materialise_sorted(spark.range(0), ["id"]), ["id"])
        is None
    )
    small_files_df = materialise(
        spark.range(30_000), options={"maxRecordsPerFile": "400"}
    )
    assert slices.key_ranges(small_files_df, ["id"]) is None


def test_reads_one_partition_per_file(spark, tmp_path):
    df = spark.range(30, numPartitions=1)
    stored_df = materialise(
        df, f"{tmp_path}/it's 100%20 saída+", {"maxRecordsPerFile": "10"}
    )
    assert (
        slices.read_partition_per_file(stored_df)
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        == 3
    )
    assert_frames_equal(slices.read_partition_per_file(stored_df), df)
