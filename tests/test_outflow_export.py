"""Tests for the CSV export written by a full outflow load."""

from datetime import datetime

from tests.support import assert_frames_equal, plans_written_by, settings
from tillstock.jobs.outflow_refresh import OutflowStore, refresh_outflow
from tillstock.runtime.scratch import materialise
from tillstock.sources import ParquetSource


def test_full_load_exports_stored_rows_without_rereading_table(spark, messy_dir, dest):
    store = OutflowStore(spark, dest)
    with settings(spark, maxMetadataStringLength=2000), plans_written_by(
        "csv"
    ) as plans:
        refresh_outflow(
            ParquetSource(spark, messy_dir), store, datetime(2026, 1, 1), full=True
        )
        full_load_export = materialise(store.read_export())
        store.export()
    assert [store.table.path in plan for plan in plans] == [False, True]
    assert_frames_equal(full_load_export, store.read_export())
