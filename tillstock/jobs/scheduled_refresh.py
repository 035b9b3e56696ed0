"""Scheduler entry point that refreshes all recurring reports and is safe to retry."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.functions.numbers import MONEY, to_cents
from tillstock.reports.catalogue import product_valuation, read_dimension
from tillstock.reports.outflow import outflow_by_variant
from tillstock.reports.sales import daily_detail, sales_measures
from tillstock.reports.sellers import seller_ranking
from tillstock.reports.stock import stock_by_variant
from tillstock.runtime import files
from tillstock.runtime.literals import create_literal_df
from tillstock.runtime.scratch import released_scratch
from tillstock.runtime.threads import run_concurrently
from tillstock.sinks import commits
from tillstock.sinks.tables import replacing, write_with_metrics
from tillstock.sources import DecodedSource, Source
from tillstock.sources.schemas import (
    BRANDS,
    CASH,
    GROUPS,
    LEDGER,
    ORDERS,
    PRODUCTS,
    SUBGROUPS,
)

log = logging.getLogger(__name__)

# Stored in the output folder so that one commit replaces both the data and the marker.
_COMPLETION_MARKER = "_completed.json"


@dataclass(frozen=True)
class Output:
    """A scheduled report and the column summed for its control total."""

    name: str
    control_column: str
    compute: Callable[[Source], DataFrame]


OUTPUTS = (
    Output(
        "daily_detail",
        "net",
        lambda source: daily_detail(
            sales_measures(source.read(ORDERS), source.read(CASH))
        ),
    ),
    Output(
        "seller_ranking",
        "net_sales",
        lambda source: seller_ranking(sales_measures(source.read(ORDERS))),
    ),
    Output(
        "stock_by_variant",
        "cost_value",
        lambda source: stock_by_variant(source.read(LEDGER), read_dimension(source)),
    ),
    Output(
        "outflow_by_variant",
        "revenue",
        lambda source: outflow_by_variant(source.read(LEDGER), read_dimension(source)),
    ),
    Output(
        "product_valuation",
        "cost_value",
        lambda source: product_valuation(source.read(PRODUCTS)),
    ),
)


def run_scheduled_refresh(source: Source, dest: str, run_id: str) -> DataFrame:
    """Write all outputs under ``dest/current`` and return their row counts and control totals.

    A retry with the same ``run_id`` computes only the outputs that did not complete.
    A failure in one output does not block the others.
    """
    source = DecodedSource.of(source)
    source.check(ORDERS, CASH, LEDGER, PRODUCTS, optional=(GROUPS, BRANDS, SUBGROUPS))
    refresh_tasks = [
        partial(_refresh_output, output, source, dest, run_id) for output in OUTPUTS
    ]
    markers = run_concurrently(source.spark, refresh_tasks)
    return create_literal_df(
        source.spark,
        [
            (output.name, marker["row_count"], Decimal(marker["control_total"]))
            for output, marker in zip(OUTPUTS, markers)
        ],
        f"output_name string, row_count bigint, control_total {MONEY}",
    )


def _refresh_output(output: Output, source: Source, dest: str, run_id: str) -> dict:
    path = f"{dest}/current/{output.name}"
    commits.Output(source.spark, path).recover()
    marker = files.read_metadata(source.spark, f"{path}/{_COMPLETION_MARKER}")
    if marker and marker["run_id"] == run_id:
        log.info("%s is already complete for run %s", output.name, run_id)
        return marker
    control_total = to_cents(f"zeroifnull(sum({output.control_column}))").cast("string")
    with released_scratch(source.spark), replacing(source.spark, path) as staging_dir:
        marker = {"run_id": run_id} | write_with_metrics(
            output.compute(source),
            staging_dir,
            F.expr("count(*) as row_count"),
            control_total.alias("control_total"),
        )
        files.write_note(source.spark, f"{staging_dir}/{_COMPLETION_MARKER}", marker)
    return marker
