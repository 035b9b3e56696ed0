"""Tests for reading a large CSV file in parallel. All file contents are synthetic."""

import csv
import random

import pytest
from pyspark.sql import functions as F

from tests.support import SPARK_FAILURE, collect_rows, settings
from tillstock.sinks.csv import read_cells, read_csv_fact
from tillstock.sinks.csv_records import read_records
from tillstock.sinks.layouts import Layout

LAYOUT = Layout({"n": "N", "a": "A, b", "b": "B"})
SCHEMA = "n bigint, a string, b string"


@pytest.mark.parametrize(
    ("line_end", "encoding"), [("\n", "utf-8"), ("\r\n", "utf-8-sig")]
)
def test_splits_inside_quoted_fields_preserve_records(
    spark, tmp_path, line_end, encoding
):
    rng = random.Random(1)
    path = tmp_path / "history.csv"

    def random_cell() -> str:
        return "".join(
            rng.choices(' \t\r\n\n,""\'\\#aç🎁', k=rng.choice([0, 1, 3, 20]))
        )

    rows = [(str(i), random_cell(), random_cell()) for i in range(3000)]
    rows[1500] = ("1500", "longer than a split\n" * 900, "")
    with path.open("w", encoding=encoding, newline="") as csv_file:
        csv.writer(csv_file, lineterminator=line_end).writerows(
            [LAYOUT.labels.values(), *rows]
        )

    with settings(spark, files_maxPartitionBytes=5000):
        cells_df = read_cells(spark, str(path), LAYOUT, LAYOUT.labels)
        assert cells_df.select(F.spark_partition_id()).distinct().count() > 10
        actual = collect_rows(cells_df.orderBy("line"), "n a b")
    assert actual == [tuple(cell or None for cell in row) for row in rows]


def test_records_are_numbered_by_start_line_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'h\n\n"x\n\ny"\r\nlast')
    (tmp_path / "b.csv").write_bytes(b'"p\n","\nq"\n')
    records_df = read_records(spark, str(tmp_path)).orderBy("file", "line")
    expected = [(1, "h"), (3, '"x\n\ny"'), (6, "last"), (1, '"p\n","\nq"')]
    assert collect_rows(records_df, "line record") == expected


def test_integers_accept_zero_fraction_and_empty_string_is_not_null(spark, tmp_path):
    (tmp_path / "a.csv").write_text('B,N\n"",1.0\n,10\nNA,-20.00\n 0 ,\n')
    expected = [(1, ""), (10, None), (-20, "NA"), (None, " 0 ")]
    assert collect_rows(read_csv_fact(spark, str(tmp_path), LAYOUT, SCHEMA)) == expected


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (b"N,B\n1,x\n1.5,x\n", "b.csv:3 has a n that is no bigint"),
        (b'N,B\n1,"x\n2,y\n', "b.csv:2 is not closed"),
        (b'N,B\n1,5" pipe\n2" pipe\n', "b.csv:2 is not a valid record"),
        (b'N,B\n1,"x"y\n', "b.csv:2 is not a valid record"),
        (b"N,B\n1,\xe7\n", "b.csv:2 is not a valid record"),
        (b"N,B\n1,x,y\n", "MALFORMED"),
        (b"B,N\n1,1\n", "csv:1 has other headings"),
    ],
)
def test_malformed_file_raises_with_error_location(spark, tmp_path, content, complaint):
    (tmp_path / "a.csv").write_text("N,B\n1,x\n")
    (tmp_path / "b.csv").write_bytes(content)
    with pytest.raises((ValueError, *SPARK_FAILURE), match=complaint):
        read_csv_fact(spark, str(tmp_path), LAYOUT, SCHEMA).collect()
