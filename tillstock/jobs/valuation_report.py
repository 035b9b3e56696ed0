"""Job that writes and exports the stock valuation based on the product catalogue."""

from pyspark.sql import DataFrame

from tillstock.reports.catalogue import product_valuation
from tillstock.sinks import layouts
from tillstock.sinks.csv import export_report
from tillstock.sinks.tables import overwrite_table
from tillstock.sources import DecodedSource, Source
from tillstock.sources.schemas import PRODUCTS


def run_valuation_report(source: Source, dest: str) -> DataFrame:
    """Overwrite the valuation table and its CSV export, and return the table."""
    source = DecodedSource.of(source)
    source.check(PRODUCTS)
    valuation_df = overwrite_table(
        product_valuation(source.read(PRODUCTS)), f"{dest}/product_valuation"
    )
    export_report(valuation_df, f"{dest}/exports/product_valuation", layouts.VALUATION)
    return valuation_df
