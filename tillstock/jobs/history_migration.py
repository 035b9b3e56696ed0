"""Migration of legacy CSV history into the tables that this library's jobs maintain."""

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstock.jobs.outflow_refresh import OutflowStore
from tillstock.jobs.run_log import Run
from tillstock.jobs.sales_facts import (
    DAILY_SCHEMA,
    SELLER_KEY,
    daily_sales_table,
    seller_daily_table,
)
from tillstock.operators.merge import deduplicate_keep_last, anti_join
from tillstock.reports.outflow import OUTFLOW_KEY, OUTFLOW_SCHEMA
from tillstock.reports.sellers import clean_seller_sheet
from tillstock.runtime.literals import create_empty_df
from tillstock.runtime.scratch import COMPRESSION_OPTIONS, materialise, released_scratch
from tillstock.runtime.threads import run_concurrently
from tillstock.sinks import layouts
from tillstock.sinks.csv import POSITION_COLUMNS, export_exists, read_cells, cast_cells

ADOPTED = "adopted"

# Null sizes as they appear in files that pandas wrote after adding the apostrophe prefix.
_MISSING_SIZES = ("'None", "'nan")


def migrate_csv_history(
    store: OutflowStore,
    daily_sales_csv: str | None = None,
    outflow_csv: str | None = None,
    last_start: datetime | None = None,
    seller_csv: str | None = None,
) -> dict[str, int]:
    """Load legacy CSV files into the sales and outflow tables and return row counts by table.

    ``last_start`` is the start time of the outflow file's last run and becomes the watermark for
    the next run. A missing file means no history, so without an outflow file the next run is a
    full load. All files are read in full before anything is written. Existing sales rows are kept,
    and an outflow file is rejected if the destination already has outflow runs. An interrupted
    migration is safe to retry.
    """
    spark, readers = store.spark, {}
    if daily_sales_csv:
        readers["daily_sales"] = partial(_read_daily_history, spark, daily_sales_csv)
    if seller_csv:
        readers["seller_daily"] = partial(_read_seller_history, spark, seller_csv)
    if outflow_csv and export_exists(spark, outflow_csv):
        if last_start is None:
            raise ValueError("an outflow history needs the start of its last run")
        if store.runs.last_start() is not None:
            raise FileExistsError(f"{store.dest} already has outflow runs of its own")
        readers["outflow"] = partial(_read_outflow_history, spark, outflow_csv)

    with released_scratch(spark):
        history_dfs = dict(
            zip(readers, run_concurrently(spark, readers.values()), strict=True)
        )
        row_counts = {}
        for name, table, key_columns in [
            ("daily_sales", daily_sales_table(spark, store.dest), ["day"]),
            ("seller_daily", seller_daily_table(spark, store.dest), SELLER_KEY),
        ]:
            if name in history_dfs:
                row_counts[name] = table.upsert(
                    anti_join(history_dfs[name], table.read(), key_columns), key_columns
                )
        if "outflow" in history_dfs:
            n_rows = row_counts["outflow"] = store.table.upsert(
                history_dfs["outflow"], OUTFLOW_KEY
            )
            store.runs.append(Run(last_start, ADOPTED, n_rows, n_rows, 0.0))
    return row_counts


def _read_daily_history(spark: SparkSession, path: str) -> DataFrame:
    """Read daily sales, keeping the last row per day and filling missing columns with nulls."""
    raw_df = _read_raw_csv(spark, path, layouts.DAILY_SALES, ["day"])
    deduplicated_df = deduplicate_keep_last(
        cast_cells(raw_df, layouts.DAILY_SALES, DAILY_SCHEMA), ["day"], POSITION_COLUMNS
    )
    return materialise(
        create_empty_df(spark, DAILY_SCHEMA).unionByName(
            deduplicated_df, allowMissingColumns=True
        )
    )


def _read_seller_history(spark: SparkSession, path: str) -> DataFrame:
    """Read seller history. The file is edited manually, so bad values are cleaned, not rejected."""
    sheet_df = _read_raw_csv(
        spark, path, layouts.SELLER_DAILY, layouts.SELLER_DAILY.labels
    ).select(
        F.struct(*POSITION_COLUMNS).alias("linha"),
        F.col("day").alias("data_texto"),
        F.col("seller").alias("vendedor"),
        F.col("net_sales").alias("valor_texto"),
    )
    return materialise(
        deduplicate_keep_last(clean_seller_sheet(sheet_df), SELLER_KEY, ["line_number"])
    )


def _read_outflow_history(spark: SparkSession, path: str) -> DataFrame:
    raw_df = _read_raw_csv(spark, path, layouts.OUTFLOW, OUTFLOW_KEY)
    if "size" in raw_df.columns:
        raw_df = raw_df.replace(_MISSING_SIZES, None, "size")
    return materialise(
        cast_cells(raw_df, layouts.OUTFLOW, OUTFLOW_SCHEMA).drop(*POSITION_COLUMNS),
        options=COMPRESSION_OPTIONS,
    )


def _read_raw_csv(
    spark: SparkSession,
    path: str,
    layout: layouts.Layout,
    required_columns: Collection[str],
) -> DataFrame:
    raw_df = read_cells(spark, path, layout, layout.labels)
    if missing := [
        layout.labels[column]
        for column in required_columns
        if column not in raw_df.columns
    ]:
        raise ValueError(f"the history at {path} lacks {', '.join(missing)}")
    return raw_df
