"""Tests for crash recovery at each step of committing an output."""

import shutil
import uuid
from contextlib import contextmanager, suppress
from datetime import date
from itertools import count
from pathlib import Path

import pytest
from tillstock.runtime import files
from tillstock.sinks.buckets import Clustering
from tillstock.sinks.commits import Output
from tillstock.sinks.layouts import Layout
from tillstock.sinks.partitioned import PartitionedTable, by_period
from tillstock.sinks.tables import read_table, write_table
from tillstock.sources import ParquetSource

SCHEMA = "day date, v int"
LAYOUT = Layout({"day": "Data", "v": "V"})
OLD_ROWS = {(date(2025, month, 1), 1) for month in (1, 2, 3)}
NEW_ROWS = {(date(2025, month, 1), 2) for month in (2, 3, 4)}


class SimulatedCrash(BaseException):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_after(n_steps: int):
    """Allow ``n_steps`` renames or metadata writes, then crash on the next. Yield the crash paths, if any."""
    step_counter, crash_paths = count(), []

    def inject_crash(action):
        def wrapper(spark, path, arg):
            if next(step_counter) == n_steps:
                crash_paths.append(path)
                raise SimulatedCrash
            action(spark, path, arg)

        return wrapper

    with pytest.MonkeyPatch.context() as patch, suppress(SimulatedCrash):
        for name in ("rename", "write_note"):
            patch.setattr(files, name, inject_crash(getattr(files, name)))
        yield crash_paths


def fact_table(spark, directory):
    return PartitionedTable(
        spark, f"{directory}/t", by_period(), clustering=Clustering(["day"])
    )


def read_dump(spark, directory):
    source = ParquetSource(spark, directory)
    assert source.table_names() == ["t"]
    return source.read("t")


@pytest.mark.parametrize("parts", [[""], ["a", "b"]], ids=["whole", "in parts"])
def test_commit_survives_crash_during_recovery(spark, tmp_path, parts):
    def write_parts(directory, text):
        for part in parts:
            Path(directory, part).mkdir(parents=True)
            Path(directory, part, "part-0").write_text(text)
        Path(directory, "_SUCCESS").touch()

    for commit_crash_step in range(1, 8):
        for recovery_crash_step in range(6):
            output = Output(
                spark, f"{tmp_path}/{commit_crash_step}-{recovery_crash_step}/t"
            )
            write_parts(output.path, "old")
            write_parts(output.prepare(), "new")
            with stopping_after(commit_crash_step):
                output.commit_parts(parts)
            with stopping_after(recovery_crash_step):
                output.recover()
            standby = output.prepare()
            for directory, text in [(output.path, "new"), (standby, "old")]:
                contents = [
                    path.read_text() for path in Path(directory).rglob("part-0")
                ]
                assert contents == [text] * len(parts)


def test_recovery_ignores_truncated_commit_record(spark, tmp_path):
    write_table(spark.range(1), f"{tmp_path}/t")
    spark.range(2).write.parquet(Output(spark, f"{tmp_path}/t").prepare())
    # Simulate a partially written commit record.
    (tmp_path / ".t.commit").write_text('{"arriving": [""], "lea')
    Output(spark, f"{tmp_path}/t").recover()
    assert read_table(spark, f"{tmp_path}/t").count() == 1
