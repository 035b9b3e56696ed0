"""Job that builds the line-level sales fact table."""

from pyspark.sql import DataFrame

from tillstock.reports.outflow import outflow_movements
from tillstock.reports.sales_lines import sales_line_fact
from tillstock.runtime.scratch import released_scratch
from tillstock.sinks.tables import overwrite_table
from tillstock.sources import DecodedSource, Source
from tillstock.sources.schemas import LEDGER, ORDERS, PRODUCTS


def run_sales_line_fact(source: Source, dest: str) -> DataFrame:
    """Overwrite the sales line fact table and return it."""
    source = DecodedSource.of(source)
    source.check(LEDGER, ORDERS, PRODUCTS)
    with released_scratch(source.spark):
        outflow_df = outflow_movements(source.read(LEDGER))
        fact_df = sales_line_fact(
            outflow_df, source.read(ORDERS), source.read(PRODUCTS)
        )
        return overwrite_table(fact_df, f"{dest}/sales_line_fact")
