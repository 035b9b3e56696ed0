"""Tests for outflow runs large enough to use a range-partitioned export."""

from datetime import datetime
from pathlib import Path

from tests.bulky import write_large_tables
from tests.support import read_export_rows, plans_written_by
from tillstock.jobs.outflow_refresh import OutflowStore, refresh_outflow
from tillstock.sinks import layouts
from tillstock.sinks.csv import export_report
from tillstock.sources import ParquetSource


def test_each_run_exports_full_table_in_order_without_shuffle(
    spark, messy_dir, tmp_path
):
    source = ParquetSource(
        spark, write_large_tables(spark, messy_dir, tmp_path / "erp")
    )
    store = OutflowStore(spark, f"{tmp_path}/dest")
    for start in (datetime(2025, 7, 1), datetime(2026, 1, 1)):
        with plans_written_by("csv") as plans:
            refresh_outflow(source, store, start)
        assert "Exchange" not in plans[0]
        assert len(list(Path(store.export_folder).glob("*.csv"))) > 1

        export_report(store.read(), f"{tmp_path}/shuffled", layouts.OUTFLOW)
        actual, expected = read_export_rows(store.export_folder), read_export_rows(
            f"{tmp_path}/shuffled"
        )
        assert sorted(actual) == sorted(expected)
        for column in layouts.OUTFLOW.order_by:
            column_index = actual[0].index(layouts.OUTFLOW.labels[column])
            assert [row[column_index] for row in actual] == [
                row[column_index] for row in expected
            ]
