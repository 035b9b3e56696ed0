"""Tests for partitioned tables, CSV exports and serving tables."""

import codecs
import uuid
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    SPARK_FAILURE,
    assert_rows,
    assert_frames_equal,
    data_files,
    read_export_bytes,
    read_export_rows,
    collect_rows,
    query_tables,
    unreadable,
)
from tillstock.plans.extracts import serving_table_profile
from tillstock.plans.sql import build_statement
from tillstock.runtime.literals import create_literal_df
from tillstock.sinks import layouts
from tillstock.sinks.csv import export_report, read_csv, read_csv_fact, write_csv
from tillstock.sinks.layouts import Layout
from tillstock.sinks.partitioned import PartitionedTable, by_bucket, by_period
from tillstock.sinks.tables import write_table

JANUARY = date(2025, 1, 5)
FEBRUARY = date(2025, 2, 5)
KEY = ["day", "k"]


def make_facts(spark, *rows):
    return create_literal_df(spark, rows, "day date, k string, v int")


@pytest.fixture
def table(spark, dest):
    partitioned_table = PartitionedTable(spark, dest, by_period())
    rows = [(JANUARY, "a", 1), (JANUARY, "b", 2), (FEBRUARY, "a", 3), (None, "a", 4)]
    partitioned_table.append(make_facts(spark, *rows))
    return partitioned_table


@pytest.mark.parametrize("write", [write_table, write_csv])
def test_write_overwrites_only_previous_output(spark, tmp_path, write):
    write(make_facts(spark), str(tmp_path / "output"))
    write(make_facts(spark), str(tmp_path / "output"))
    with pytest.raises(FileExistsError, match="holds output"):
        write(make_facts(spark), str(tmp_path))
    assert (tmp_path / "output").exists()


def test_upsert_rewrites_only_affected_partitions(spark, table):
    february_files = data_files(f"{table.path}/in_month=202502")
    assert table.upsert(make_facts(spark, (JANUARY, "a", 5), (None, "a", 6)), KEY) == 2
    assert_rows(table.read(), "v", [(2,), (3,), (5,), (6,)])
    assert february_files < data_files(table.path)
    assert table.count() == 4


def test_upsert_adds_new_columns_to_schema(spark, table):
    updates_df = create_literal_df(
        spark, [(FEBRUARY, "a", "new")], "day date, k string, w string"
    )
    table.upsert(updates_df, KEY)
    assert_rows(table.read(), "v w", [(1, None), (2, None), (4, None), (None, "new")])


def test_empty_upsert_adds_new_columns_to_schema(spark, dest):
    table = PartitionedTable(spark, dest, by_period())
    table.append(make_facts(spark))
    table.upsert(create_literal_df(spark, [], "day date, k string, w string"), KEY)
    assert (set(table.read().columns), table.count()) == ({"day", "k", "v", "w"}, 0)


def test_upsert_and_count_read_only_changed_partitions(spark, table):
    table.replace_unless_empty(table.read())
    assert table.count() == 4
    with unreadable(data_files(f"{table.path}/in_month=202502")):
        table.upsert(make_facts(spark, (JANUARY, "c", 5)), KEY)
        assert table.count() == 5
    assert len(data_files(f"{table.path}/in_month=202501")) == 1


@pytest.mark.parametrize("write", [write_table, write_csv])
def test_failed_write_preserves_previous_output(spark, dest, write):
    write(spark.range(3), dest)
    contents_before = {path: path.read_bytes() for path in Path(dest).iterdir()}
    with pytest.raises(SPARK_FAILURE, match="lost"):
        write(spark.range(9000).where("if(id = 8000, raise_error('lost'), true)"), dest)
    assert {path: path.read_bytes() for path in Path(dest).iterdir()} == contents_before


def test_replace_overwrites_all_rows_unless_input_is_empty(spark, table):
    assert table.replace_unless_empty(make_facts(spark)) == 0
    assert table.count() == 4
    assert table.replace_unless_empty(make_facts(spark, (FEBRUARY, "z", 9))) == 1
    assert collect_rows(table.read()) == [("2025-02-05", "z", 9)]


def test_replace_keys_can_delete_last_row_of_partition(spark, table):
    with table.staged(make_facts(spark, (FEBRUARY, "a", 0))) as change:
        table.replace_keys(change, KEY, make_facts(spark))
    assert_rows(table.read(), "v", [(1,), (2,), (4,)])


def test_failed_replace_leaves_table_unchanged(table):
    files_before = data_files(table.path)
    failing_df = table.read().selectExpr(
        "day", "k", "if(v = 3, int(raise_error('lost')), v) as v"
    )
    with pytest.raises(SPARK_FAILURE, match="lost"):
        table.replace_unless_empty(failing_df)
    assert data_files(table.path) == files_before


def test_upsert_rejects_mismatched_partitioning_and_key_without_partition_column(
    spark, table
):
    with pytest.raises(ValueError, match="not a table partitioned as"):
        PartitionedTable(spark, table.path, by_bucket("k", 4)).upsert(table.read(), KEY)
    with pytest.raises(ValueError, match="must include day"):
        table.upsert(table.read(), ["k"])


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.none() | st.text(" \t\r\n,\"'\\#0aç\U0001f381")] * 3),
        min_size=30,
    )
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("csv"))
    df = create_literal_df(spark, rows, "a string, b string, c string").coalesce(2)
    write_csv(df, path, bom=True)
    assert_frames_equal(read_csv(spark, path, df.schema), df)
    layout = Layout({name: name for name in df.columns})
    assert_frames_equal(
        read_csv_fact(spark, path, layout, "a string, b string, c string"), df
    )
    assert read_export_rows(path)[1:] == [[cell or "" for cell in row] for row in rows]


SIZES_LAYOUT = Layout(
    {"size": "Tam.", "absent": "X", "units": "Qtde ($)"}, ("-units",), guarded=("size",)
)
SIZES_SCHEMA = "units decimal(20,7), size string"


@pytest.fixture
def sizes(spark):
    return create_literal_df(
        spark, [(Decimal(0), "02"), (Decimal("1.005"), None)], SIZES_SCHEMA
    )


def test_export_applies_labels_sort_order_and_apostrophe_prefix(spark, sizes, dest):
    export_report(sizes, dest, SIZES_LAYOUT)
    assert read_export_rows(dest) == [
        ["Tam.", "Qtde ($)"],
        ["", "1.0050000"],
        ["'02", "0.0000000"],
    ]
    assert not read_export_bytes(dest).startswith(codecs.BOM_UTF8)
    assert_frames_equal(read_csv_fact(spark, dest, SIZES_LAYOUT, SIZES_SCHEMA), sizes)


def test_fixed_decimals_and_byte_order_mark(sizes, dest):
    write_csv(sizes.coalesce(1), dest, decimals=2, bom=True)
    assert read_export_bytes(dest) == codecs.BOM_UTF8 + b"units,size\n0.00,02\n1.00,\n"


def test_reading_missing_export_returns_no_rows(spark, dest):
    assert read_csv_fact(spark, dest, SIZES_LAYOUT, SIZES_SCHEMA).collect() == []


# Synthetic, deliberately malformed exports.
@pytest.mark.parametrize(
    "content", ["Tam.,Qtde ($)\nP,many\n", "Tam.,Qtde ($)\nP\n", "A,B\nP,1\n"]
)
def test_reading_malformed_export_raises(spark, tmp_path, content):
    (tmp_path / "part.csv").write_text(content)
    with pytest.raises((ValueError, *SPARK_FAILURE)):
        read_csv_fact(spark, str(tmp_path), SIZES_LAYOUT, SIZES_SCHEMA).collect()


def test_serving_table_profile_matches_report_statistics(spark, messy_dir):
    profile = {
        row[:2]: row[2:] for row in serving_table_profile(spark, messy_dir).collect()
    }
    assert len(profile) == 22 + 18
    for table, report, layout in [
        ("saida_grade", "outflow_by_variant", layouts.OUTFLOW),
        ("estoque_grade", "stock_by_variant", layouts.STOCK),
    ]:
        reference = query_tables(messy_dir, build_statement(report))
        for field in reference.schema:
            column_type = {"string": "text", "date32[day]": "date"}.get(
                str(field.type), "number"
            )
            values = [
                cell
                for cell in reference[field.name].to_pylist()
                if cell not in (None, "")
            ]
            numeric_stats, text_stats = [None] * 3, [None] * 2
            if values and column_type == "number":
                numeric_stats = [
                    float(aggregate(values)) for aggregate in (min, max, sum)
                ]
            elif values:
                text_stats = [str(min(values)), str(max(values))]
            expected = (
                column_type,
                len(values),
                len(set(values)),
                *numeric_stats,
                *text_stats,
            )
            assert profile[table, layout.labels[field.name]] == pytest.approx(expected)
