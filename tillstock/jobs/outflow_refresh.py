"""Refresh the outflow table with full, last-N-days or incremental loads.

An incremental run recomputes whole days, starting shortly before the previous run, and upserts
them. It misses late-arriving rows for earlier days and later cancellations of earlier orders, so
the table drifts from a full load over time; ``incremental_drift`` measures the difference.
"""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstock.jobs.run_log import Run, RunLog
from tillstock.reports.catalogue import read_dimension
from tillstock.reports.outflow import (
    DISTINCT_METRICS,
    OUTFLOW_KEY,
    OUTFLOW_SCHEMA,
    SUM_METRICS,
    count_distinct_keys,
    money_aggregates,
    outflow_by_variant,
)
from tillstock.runtime.literals import create_empty_df
from tillstock.runtime.scratch import released_scratch
from tillstock.runtime.slices import is_large
from tillstock.runtime.threads import run_concurrently
from tillstock.sinks import layouts
from tillstock.sinks.buckets import Clustering
from tillstock.sinks.csv import export_sorted_files, read_csv_fact
from tillstock.sinks.partitioned import StagedChange, PartitionedTable, by_period
from tillstock.sinks.summaries import TableSummary
from tillstock.sources import DecodedSource, Source
from tillstock.sources.scans import scan_table
from tillstock.sources.schemas import LEDGER
from tillstock.sources.snapshots import catalogue_snapshot

log = logging.getLogger(__name__)

FULL = "full"
DAYS = "days"
INCREMENTAL = "incremental"

# Incremental runs look back this far before the watermark to pick up rows that were in flight.
OVERLAP = timedelta(hours=2)

KEY_METRICS = ("updated_keys", "inserted_keys")
RUN_METRICS = ("revenue", "cost", "profit", "mean_markup", "mean_margin_ratio")
TABLE_METRICS = ("variants", "days", "users", "units", "sale_rows", "return_rows")


@dataclass(frozen=True)
class OutflowStore:
    """The outflow table and its related datasets, stored under one destination folder."""

    spark: SparkSession
    dest: str
    grain: str = "month"

    @property
    def table(self) -> PartitionedTable:
        """The partitioned outflow table, whose schema depends on the columns its runs wrote."""
        path = f"{self.dest}/outflow"
        clustering = Clustering(OUTFLOW_KEY)
        return PartitionedTable(
            self.spark, path, by_period(self.grain), clustering=clustering
        )

    @property
    def summary(self) -> TableSummary:
        """Summary metrics for the whole table, stored per partition."""
        folder = f"{self.dest}/outflow_summary"
        return TableSummary(self.table, folder, DISTINCT_METRICS, SUM_METRICS)

    @property
    def runs(self) -> RunLog:
        """The log of completed runs."""
        return RunLog(self.spark, f"{self.dest}/outflow_runs")

    @property
    def catalogue_folder(self) -> str:
        """The path to the catalogue table snapshots."""
        return f"{self.dest}/outflow_catalogue"

    @property
    def export_folder(self) -> str:
        """The path to the CSV export."""
        return f"{self.dest}/exports/outflow"

    def read(self) -> DataFrame:
        """Read the outflow table, or return an empty DataFrame if no run has written rows yet."""
        return (
            self.table.read()
            if self.table.exists()
            else create_empty_df(self.spark, OUTFLOW_SCHEMA)
        )

    def export(self, df: DataFrame | None = None, n_rows: int | None = None) -> None:
        """Overwrite the CSV export from the table, or from ``df``, a copy with ``n_rows`` rows."""
        export_df = self.read() if df is None else df
        export_sorted_files(export_df, self.export_folder, layouts.OUTFLOW, n_rows)

    def read_export(self) -> DataFrame:
        """Read the CSV export with the table's schema, or return an empty DataFrame if missing."""
        return read_csv_fact(
            self.spark, self.export_folder, layouts.OUTFLOW, OUTFLOW_SCHEMA
        )


def refresh_outflow(
    source: Source,
    store: OutflowStore,
    now: datetime,
    full: bool = False,
    days: int | None = None,
) -> Run:
    """Load the table as in :func:`load_outflow`, export it, compute metrics, then log the run.

    A run that fails before it is logged does not advance the watermark, so the next run
    reprocesses the same days. Empty runs are logged only in incremental mode. Only the export
    scans the whole table; table metrics come from the partition summaries.
    """
    start_time = time.monotonic()
    with _outflow_load_context(source, store, now, full, days) as (run, staged_df):
        if run.records_processed:
            # After an overwrite, the staged copy has the same rows in fewer files, so reads cost less.
            export_staged = partial(store.export, staged_df, run.records_processed)
            export = store.export if run.mode == INCREMENTAL else export_staged
            _, table_metrics = run_concurrently(
                store.spark, [export, store.summary.figures]
            )
            run = replace(
                run,
                total_records=table_metrics.pop("row_count"),
                duration_seconds=time.monotonic() - start_time,
                figures={**run.figures, **table_metrics},
            )
    if run.records_processed or run.mode == INCREMENTAL:
        store.runs.append(run)
    log.info("outflow run finished: %s", run)
    return run


def load_outflow(
    source: Source,
    store: OutflowStore,
    now: datetime,
    full: bool = False,
    days: int | None = None,
) -> Run:
    """Compute and write the outflow for a run starting at ``now``, without updating the run log.

    ``full`` overwrites the table from the whole ledger, and ``days`` from only the last N days.
    Otherwise the run is incremental, falling back to a full load if the run log or table is
    missing. An incremental run reads only the affected partitions and does not shuffle their rows.
    """
    with _outflow_load_context(source, store, now, full, days) as (run, _):
        return run


@contextmanager
def _outflow_load_context(
    source: Source, store: OutflowStore, now: datetime, full: bool, days: int | None
) -> Iterator[tuple[Run, DataFrame]]:
    """Load the outflow and yield the run and its staged rows.

    The staged DataFrame is valid only inside the ``with`` block.
    """
    if full and days:
        raise ValueError("a run loads either everything or the last days, not both")
    start_time = time.monotonic()
    source, table = DecodedSource.of(source), store.table
    watermark = (
        store.runs.last_start() if not (full or days) and table.exists() else None
    )
    mode = INCREMENTAL if watermark else DAYS if days else FULL

    _, catalogue = run_concurrently(
        source.spark,
        [
            lambda: source.check(LEDGER),
            lambda: catalogue_snapshot(
                source, store.catalogue_folder, reuse=mode == INCREMENTAL
            ),
        ],
    )
    ledger_df = scan_table(
        source, LEDGER, cutoff=watermark and watermark - OVERLAP, days=days, today=now
    )
    with released_scratch(source.spark):
        dimension = read_dimension(catalogue)
        outflow_df = outflow_by_variant(ledger_df, dimension)
        with table.staged(
            outflow_df, *money_aggregates(), is_bounded=is_large(ledger_df)
        ) as change:
            metrics = (
                _write_changes(change, dimension, table, mode)
                if change.row_count
                else {}
            )
            run = Run(
                now,
                mode,
                change.row_count,
                None,
                time.monotonic() - start_time,
                metrics,
            )
            yield run, change.rows


def _write_changes(
    change: StagedChange,
    dimension: DataFrame | None,
    table: PartitionedTable,
    mode: str,
) -> dict:
    """Write the staged rows by upsert or overwrite, and return key counts and aggregate metrics."""

    def write() -> int:
        if mode != INCREMENTAL:
            table.replace_all(change)
            return 0
        table.verify()
        n_existing_keys = table.count_stored_keys(change, OUTFLOW_KEY)
        table.replace_keys(change, OUTFLOW_KEY, change.rows)
        return n_existing_keys

    n_updated, n_keys = run_concurrently(
        table.spark, [write, lambda: count_distinct_keys(change.rows, dimension)]
    )
    return {
        "updated_keys": n_updated,
        "inserted_keys": n_keys - n_updated,
        **change.figures,
    }
