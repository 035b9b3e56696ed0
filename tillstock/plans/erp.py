"""Shared inputs and default dates for plans."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstock.reports import catalogue, outflow, sales, stock
from tillstock.runtime.scratch import create_scratch_folder
from tillstock.sources import ParquetSource, schemas

# Plans report on the business year 2025 by default.
YEAR_END = date(2025, 12, 31)
MID_YEAR = date(2025, 7, 1)


class ErpSource(ParquetSource):
    """A Parquet source that also exposes the derived tables most reports depend on."""

    def order_measures(self) -> DataFrame:
        """Compute sales measures from orders only."""
        return sales.sales_measures(self.read(schemas.ORDERS))

    def sales_measures(self) -> DataFrame:
        """Compute sales measures from orders and cash entries."""
        return sales.sales_measures(self.read(schemas.ORDERS), self.read(schemas.CASH))

    def stock_movements(self) -> DataFrame:
        """Return the ledger postings that affect stock."""
        return stock.stock_movements(self.read(schemas.LEDGER))

    def variants_on_hand(self, *attributes: str) -> DataFrame:
        """Return one row per variant in the stock report, with its product and ``attributes``."""
        partials = stock.materialise_stock_partials(
            self.read(schemas.LEDGER), ["product", *attributes]
        )
        return stock.variants_on_hand(partials)

    def stock(self) -> DataFrame:
        """Build the stock report."""
        return stock.stock_by_variant(
            self.read(schemas.LEDGER), catalogue.read_dimension(self)
        )

    def outflow_movements(self) -> DataFrame:
        """Return all effective sales and returns."""
        return outflow.outflow_movements(self.read(schemas.LEDGER))

    def outflow(self, attributes: Sequence[str] = outflow.FIRST_VALUES) -> DataFrame:
        """Build the outflow report with the given ledger attributes."""
        ledger = self.read(schemas.LEDGER)
        dimension = catalogue.read_dimension(self)
        return outflow.outflow_by_variant(ledger, dimension, attributes)

    def valuation(self) -> DataFrame:
        """Compute the stock valuation from the product catalogue."""
        return catalogue.product_valuation(self.read(schemas.PRODUCTS))


def resolve_output_dir(spark: SparkSession, dest: str | None) -> str:
    """Return ``dest`` if set, otherwise a new scratch directory scoped to the application."""
    return dest or create_scratch_folder(spark, "output")
