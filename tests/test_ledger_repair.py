"""Tests for the ledger repair job and its repair log."""

import pytest
from tests.support import assert_frames_equal
from tillstock.jobs.ledger_repair import run_ledger_repair
from tillstock.sources import ParquetSource


def test_every_row_is_copied_unchanged_or_logged(spark, messy_dir, dest):
    ledger_df = ParquetSource(spark, messy_dir).read("kardex")
    log_df = run_ledger_repair(ParquetSource(spark, messy_dir), dest)
    repaired_df = ParquetSource(spark, dest).read_stored("kardex")
    duplicates_df = log_df.where("repair = 'double_posting'").select("seq")
    assert_frames_equal(
        repaired_df.select("seq").union(duplicates_df), ledger_df.select("seq")
    )
    assert_frames_equal(
        repaired_df.join(log_df, "seq", "left_anti"),
        ledger_df.join(log_df, "seq", "left_anti"),
    )


def test_source_is_never_overwritten(spark, messy_dir):
    with pytest.raises(FileExistsError, match="would replace"):
        run_ledger_repair(ParquetSource(spark, messy_dir), f"{messy_dir}/")
