"""Plans that report on stock on hand."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstock.jobs.stock_report import run_stock_report
from tillstock.plans.erp import MID_YEAR, YEAR_END, ErpSource, resolve_output_dir
from tillstock.reports import (
    reconciliation,
    stock,
    stock_health,
    stock_history,
    store_books,
)
from tillstock.reports.catalogue import read_dimension
from tillstock.sources.schemas import LEDGER, PRODUCTS


def stock_by_variant(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Write and export the units on hand and their value per variant."""
    return run_stock_report(
        ErpSource(spark, data_dir), resolve_output_dir(spark, dest)
    ).rows


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger movements, excluding stock counts and duplicate opening entries."""
    return ErpSource(spark, data_dir).stock_movements()


def stock_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the stock report as counts and total units."""
    erp = ErpSource(spark, data_dir)
    return stock.stock_summary(
        stock.value_stock(erp.variants_on_hand(), read_dimension(erp))
    )


def stock_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down pooled stock by store, including each store's deficits."""
    return stock.stock_by_store(ErpSource(spark, data_dir).stock_movements())


def running_stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variant's running balance after every movement."""
    return stock_history.running_stock_balance(
        ErpSource(spark, data_dir).stock_movements()
    )


def month_end_stock(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 1, 1),
    end: date = YEAR_END,
) -> DataFrame:
    """Compute month-end stock snapshots for every variant."""
    return stock_history.month_end_stock(
        ErpSource(spark, data_dir).stock_movements(), start, end
    )


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods during which each variant was out of stock."""
    return stock_history.stockout_spells(ErpSource(spark, data_dir).stock_movements())


def stock_cover(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Compute days of cover and sell-through per variant from the last 90 days of sales."""
    return stock_health.stock_cover(ErpSource(spark, data_dir).read(LEDGER), as_of)


def dead_stock(
    spark: SparkSession,
    data_dir: str,
    as_of: date = YEAR_END,
    unsold_since: date = MID_YEAR,
) -> DataFrame:
    """Find stock with no sales since ``unsold_since`` and the capital tied up in it."""
    erp = ErpSource(spark, data_dir)
    return stock_health.dead_stock(
        erp.read(LEDGER), read_dimension(erp), as_of, unsold_since
    )


def stock_ageing(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Break down the units on hand by age."""
    return stock_health.stock_ageing(
        ErpSource(spark, data_dir).stock_movements(), as_of
    )


def broken_size_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product colours that are still on sale but out of stock in some sizes."""
    return stock_health.broken_size_grids(
        ErpSource(spark, data_dir).variants_on_hand("colour", "size")
    )


def stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each product's ledger stock with the quantity implied by its catalogue value."""
    erp = ErpSource(spark, data_dir)
    return reconciliation.stock_reconciliation(erp.variants_on_hand(), erp.valuation())


def purchase_batch_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sell-through and remaining stock value per purchase batch."""
    erp = ErpSource(spark, data_dir)
    return stock_health.purchase_batch_sell_through(erp.read(LEDGER), erp.valuation())


def stock_turnover(
    spark: SparkSession, data_dir: str, year: int = YEAR_END.year
) -> DataFrame:
    """Compute annual stock turnover and return on inventory by product group and brand."""
    erp = ErpSource(spark, data_dir)
    return stock_health.stock_turnover(erp.read(LEDGER), read_dimension(erp), year)


def store_transfer_plan(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END, days: int = 28
) -> DataFrame:
    """Plan transfers of each variant from overstocked stores to stores with demand for it."""
    return stock_health.store_transfer_plan(
        ErpSource(spark, data_dir).read(LEDGER), as_of, days
    )


def stock_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll opening stock forward to closing stock per store and month, in units and at cost."""
    erp = ErpSource(spark, data_dir)
    return store_books.stock_roll_forward(erp.read(LEDGER), erp.read(PRODUCTS))


def stock_count_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each physical count with the store's book stock to show shrinkage and surplus."""
    return store_books.stock_count_variance(ErpSource(spark, data_dir).read(LEDGER))
