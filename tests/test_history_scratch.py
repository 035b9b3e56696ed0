"""Tests for the scratch copy used to read a CSV history. The input file is synthetic."""

from tests.support import collect_rows
from tillstock.sinks.csv_records import read_records


def test_history_lines_are_staged_as_zstd_parquet(spark, tmp_path):
    (tmp_path / "a.csv").write_text("N\n1\n2\n")
    records_df = read_records(spark, str(tmp_path))
    assert any(path.endswith(".zstd.parquet") for path in records_df.inputFiles())
    assert collect_rows(records_df.orderBy("line"), "record") == [
        ("N",),
        ("1",),
        ("2",),
    ]
