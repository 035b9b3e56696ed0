"""Test helpers for building small DataFrames and comparing results."""

import csv
import math
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import DateType, DecimalType, StructType, TimestampNTZType

from tillstock.runtime.literals import create_literal_df
from tillstock.sources.schemas import SCHEMAS

SPARK_FAILURE = (Py4JJavaError, PySparkException)

_PARSERS = {
    DecimalType: lambda value: Decimal(str(value)),
    DateType: date.fromisoformat,
    TimestampNTZType: datetime.fromisoformat,
}


def erp_table(
    spark: SparkSession, table: str, columns: str = "", *rows: tuple
) -> DataFrame:
    """Build an ERP table with values for the given columns and nulls in the rest."""
    fields = StructType.fromDDL(SCHEMAS[table]).fields

    def parse_value(value, field):
        parser = _PARSERS.get(type(field.dataType))
        return parser(value) if parser and value is not None else value

    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    parsed_rows = [
        [parse_value(record.get(field.name), field) for field in fields]
        for record in records
    ]
    return create_literal_df(spark, parsed_rows, SCHEMAS[table])


def collect_rows(df: DataFrame, columns: str | None = None) -> list[tuple]:
    """Collect rows in order, with dates as strings and decimals as floats to simplify assertions."""

    def to_primitive(value):
        if isinstance(value, Decimal):
            return float(value)
        return str(value) if isinstance(value, date) else value

    selected_df = df.select(*columns.split()) if columns else df
    return [tuple(map(to_primitive, row)) for row in selected_df.collect()]


def assert_rows(df: DataFrame, columns: str | None, expected: list[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    assert Counter(collect_rows(df, columns)) == Counter(expected)


def assert_frames_equal(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that both DataFrames have the same columns, types and rows, including duplicates."""
    assert actual.dtypes == expected.dtypes
    assert Counter(actual.collect()) == Counter(expected.collect())


def query_tables(data_dir: str, sql: str):
    """Run DuckDB SQL against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"create view {path.stem} as select * from '{pattern}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that columns, types and rows match the SQL result, with tolerance only for doubles."""
    actual = df.toArrow()
    expected = query_tables(data_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def _sorted_rows(table) -> list[tuple]:
    sort_fields = sorted(table.schema, key=lambda field: field.type == "double")
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*[column.to_pylist() for column in sorted_table.columns]))


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs


def read_export_bytes(export_dir: str) -> bytes:
    """Return the raw bytes of the first file in a CSV export."""
    return min(Path(export_dir).glob("*.csv")).read_bytes()


def read_export_rows(export_dir: str) -> list[list[str]]:
    """Read the header and all rows of a CSV export, as a downstream consumer would."""
    rows = []
    for path in sorted(Path(export_dir).glob("*.csv")):
        with path.open(encoding="utf-8-sig", newline="") as csv_file:
            rows += list(csv.reader(csv_file))[1 if rows else 0 :]
    return rows


def data_files(directory: str) -> set[Path]:
    """List Parquet files recursively, excluding standby copies. Rewritten files get new names."""
    paths = Path(directory).rglob("*.parquet")
    return {path for path in paths if path.is_file() and ".standby" not in str(path)}


def bytes_read_by(spark: SparkSession, action) -> int:
    """Return the number of bytes an action reads from files.

    Hadoop does not count vectored reads, so the same ranges use regular reads without read-ahead.
    """

    def get_total_bytes_read() -> int:
        statistics = (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        )
        return statistics.get("file").getLong("bytesRead")

    conf_overrides = {
        "parquet.hadoop.vectored.io.enabled": "false",
        "fs.file.impl.disable.cache": "true",
        "io.file.buffer.size": "1024",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    try:
        bytes_before = get_total_bytes_read()
        action()
        return get_total_bytes_read() - bytes_before
    finally:
        for key in conf_overrides:
            spark.conf.unset(key)


def rows_read_by(spark: SparkSession, action) -> int:
    """Return the number of rows an action's tasks read from files, including scratch files."""
    context = spark.sparkContext._jsc.sc()
    status_store = context.statusStore()

    def get_next_stage_id() -> int:
        context.listenerBus().waitUntilEmpty()
        jobs = status_store.jobsList(None)
        return max(map(int, jobs.head().stageIds().mkString(" ").split())) + 1

    spark.range(1).collect()
    first_stage_id = get_next_stage_id()
    action()
    spark.range(1).collect()
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in range(first_stage_id, get_next_stage_id() - 1)
    )


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def plans_written_by(method: str):
    """Capture the physical plans of DataFrames written with the given DataFrameWriter method."""
    plans = []
    original_write = getattr(DataFrameWriter, method)

    def spy_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, method, spy_write):
        yield plans


@contextmanager
def settings(spark: SparkSession, **values: object):
    """Temporarily override session configs. Names omit ``spark.sql.`` and use ``_`` for dots."""
    conf_overrides = {
        f"spark.sql.{name.replace('_', '.')}": str(value)
        for name, value in values.items()
    }
    original_conf = {key: spark.conf.get(key, None) for key in conf_overrides}
    try:
        for key, value in conf_overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def unreadable(paths: set[Path]):
    """Temporarily zero-fill files, preserving their sizes, so that reading any of them fails."""
    contents = {path: path.read_bytes() for path in paths}
    assert contents
    try:
        for path, content in contents.items():
            path.write_bytes(bytes(len(content)))
        yield
    finally:
        for path, content in contents.items():
            path.write_bytes(content)
