"""Read and write spreadsheet-compatible CSV that round-trips without changing values.

An export is a folder of UTF-8 part files, each with a header. Sorted exports are ordered across
files by file name. Null is written as an empty cell and the empty string as ``""``.
"""

import uuid
from collections.abc import Collection, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tillstock.functions.dates import parse_day
from tillstock.functions.text import add_text_guard, strip_text_guard
from tillstock.runtime import files
from tillstock.runtime.literals import create_empty_df
from tillstock.runtime.slices import key_ranges, concat_partitions
from tillstock.sinks.commits import Output
from tillstock.sinks.csv_records import read_records
from tillstock.sinks.layouts import Layout, apply_layout, order_report
from tillstock.sinks.tables import replacing

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Each file should fit in one worksheet, and in one task for readers that cannot split it.
ROWS_PER_FILE = 1_000_000

# Maximum size of a file read by a single task.
WHOLE_FILE_BYTES = 512 << 20

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Above this scale, Spark writes small decimals in scientific notation, such as 0E-7.
_MAX_PLAIN_SCALE = 6

_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\n]*+)'
_RECORD_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"

# Columns that define the source order of records.
POSITION_COLUMNS = ("file", "line")


def write_csv(
    rows: DataFrame, path: str, decimals: int | None = None, bom: bool = False
) -> None:
    """Overwrite the export at ``path``, optionally with fixed decimals and a byte order mark."""
    headers = rows.columns
    if bom:
        headers = [BYTE_ORDER_MARK + headers[0], *headers[1:]]
    cells = rows.select([_format_cell(field, decimals) for field in rows.schema]).toDF(
        *headers
    )
    options = {"maxRecordsPerFile": ROWS_PER_FILE, "lineSep": "\n", **_DIALECT}
    with replacing(rows.sparkSession, path) as folder:
        cells.write.options(**options).csv(folder, "overwrite")


def _format_cell(field: StructField, decimals: int | None) -> Column:
    quoted_name = f"`{field.name}`"
    if decimals is not None and isinstance(field.dataType, FractionalType):
        return F.expr(
            f"cast(bround({quoted_name}, {decimals}) as decimal(38, {decimals}))"
        )
    if (
        isinstance(field.dataType, DecimalType)
        and field.dataType.scale > _MAX_PLAIN_SCALE
    ):
        return F.expr(f"format_number({quoted_name}, '0.{'0' * field.dataType.scale}')")
    return F.expr(quoted_name)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read an export with its headers, as strings or as ``schema``. Fails on malformed input."""
    reader = spark.read.options(
        multiLine=True, enforceSchema=False, **_strict_read_options()
    )
    return reader.csv(Output(spark, path).current(), schema=schema)


def export_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a readable export exists, even if its last overwrite was interrupted."""
    return files.exists(spark, Output(spark, path).current())


def _strict_read_options() -> dict:
    # Spark also reads "" as null unless nullValue is a sentinel that never appears in the data.
    return {"mode": "FAILFAST", "nullValue": uuid.uuid4().hex, **_DIALECT}


def export_report(rows: DataFrame, path: str, layout: Layout) -> None:
    """Overwrite the export at ``path`` with ``rows`` in the given layout."""
    guarded = {
        column: add_text_guard(column)
        for column in layout.guarded
        if column in rows.columns
    }
    report_df = apply_layout(
        order_report(rows, layout.order_by).withColumns(guarded), layout.labels
    )
    write_csv(report_df, path, layout.decimals, layout.bom)


def export_sorted_files(
    df: DataFrame, path: str, layout: Layout, n_rows: int | None = None
) -> None:
    """Like :func:`export_report`, but without a shuffle, for Parquet stored in long sorted runs.

    The layout must sort ascending. Unsorted input produces the same export, only more slowly.
    Triggers a count unless ``n_rows`` is given.
    """
    if ranges := key_ranges(df, layout.order_by, n_rows):
        df = concat_partitions(ranges).sortWithinPartitions(
            *map(F.asc_nulls_last, layout.order_by)
        )
        layout = replace(layout, order_by=())
    export_report(df, path, layout)


def read_csv_fact(
    spark: SparkSession, path: str, layout: Layout, schema: str
) -> DataFrame:
    """Read back the output of :func:`export_report`, for the ``schema`` columns it contains.

    A missing export yields no rows. See :func:`read_cells` and :func:`cast_cells` for errors.
    """
    cells = read_cells(spark, path, layout, StructType.fromDDL(schema).names)
    return cast_cells(cells, layout, schema).drop(*POSITION_COLUMNS)


def read_typed(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str],
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read a CSV file or folder using ``types``, an ordered mapping of header to data type.

    Files up to ``whole_file_bytes`` are read directly, each by one task. If any file is larger, it
    is split across tasks at the cost of a scratch copy. Both paths apply :func:`cast_cells`.
    """
    layout = Layout({f"cell_{i}": header for i, header in enumerate(types)})
    sizes = files.sizes(spark, Output(spark, path).current())
    if any(size > whole_file_bytes for size in sizes.values()):
        cells = read_cells(spark, path, layout, layout.labels)
    else:
        string_schema = StructType(
            [StructField(header, StringType()) for header in types]
        )
        position = {"file": F.input_file_name(), "line": F.lit(None)}
        cells = (
            read_csv(spark, path, string_schema)
            .toDF(*layout.labels)
            .withColumns(position)
        )
    schema = ", ".join(
        f"{name} {types[header]}" for name, header in layout.labels.items()
    )
    return cast_cells(cells, layout, schema).drop(*POSITION_COLUMNS).toDF(*types)


def read_cells(
    spark: SparkSession, path: str, layout: Layout, columns: Collection[str]
) -> DataFrame:
    """Read the ``columns`` present in a CSV file or folder as strings, with record positions.

    Files of any size are read in parallel. Fails on a header that is not the label of one of the
    columns, and on records with stray quotes, invalid UTF-8 or the wrong number of cells.
    """
    if not export_exists(spark, path):
        return create_empty_df(
            spark,
            ", ".join(["file string, line bigint", *map(_string_column_ddl, columns)]),
        )
    column_by_header = {layout.labels[column]: column for column in columns}
    headers = read_csv(spark, path).columns
    if not headers or not column_by_header.keys() >= set(headers):
        raise ValueError(f"the export at {path} has unexpected headings: {headers}")

    record = F.col("record")
    is_header = F.col("line") == 1
    is_valid = F.is_valid_utf8(record) & (
        ~record.contains('"') | record.rlike(_RECORD_PATTERN)
    )
    valid_record = F.when(is_valid, record).otherwise(
        _parse_error("is not a valid record")
    )
    schema = ", ".join(
        _string_column_ddl(column_by_header[header]) for header in headers
    )
    cells = F.from_csv(valid_record, schema, _strict_read_options())
    headers_match = cells == F.struct(
        *[F.lit(header).alias(column_by_header[header]) for header in headers]
    )
    is_data = (
        F.when(~is_header, True)
        .when(headers_match, False)
        .otherwise(_parse_error("has other headings"))
    )
    records = read_records(spark, Output(spark, path).current()).where(is_data)
    return records.select(*POSITION_COLUMNS, cells.alias("cells")).select(
        *POSITION_COLUMNS, "cells.*"
    )


def cast_cells(cells: DataFrame, layout: Layout, schema: str) -> DataFrame:
    """Cast the output of :func:`read_cells` to ``schema`` and strip the layout's text guards.

    Integers may be written as ``1.0``. A cell that cannot be cast fails the read.
    """
    fields = [
        field for field in StructType.fromDDL(schema) if field.name in cells.columns
    ]
    values = [
        (
            strip_text_guard(field.name)
            if field.name in layout.guarded
            else _parse_cell(field)
        ).alias(field.name)
        for field in fields
    ]
    return cells.select(*values, *POSITION_COLUMNS)


def _parse_cell(field: StructField) -> Column:
    text, dtype = F.col(field.name), field.dataType
    if isinstance(dtype, StringType):
        return text
    normalised = (
        F.regexp_replace(text, r"\.0+\z", "")
        if isinstance(dtype, IntegralType)
        else text
    )
    value = (
        parse_day(text) if isinstance(dtype, DateType) else normalised.try_cast(dtype)
    )
    error = _parse_error(f"has a {field.name} that is no {dtype.simpleString()}")
    return F.when(text != "", F.coalesce(value, error))


def _string_column_ddl(column: str) -> str:
    return f"`{column}` string"


def _parse_error(message: str) -> Column:
    position = F.concat_ws(
        ":", *[F.col(column).cast("string") for column in POSITION_COLUMNS]
    )
    return F.raise_error(F.concat(position, F.lit(f" {message}")))
