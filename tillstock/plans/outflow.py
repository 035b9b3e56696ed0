"""Plans that report on outflow (goods sold and returned)."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillstock.jobs.outflow_refresh import OutflowStore, refresh_outflow
from tillstock.jobs.sales_lines import run_sales_line_fact
from tillstock.plans.erp import ErpSource, resolve_output_dir
from tillstock.reports import merchandising, outflow, reconciliation, returns
from tillstock.reports.catalogue import read_dimension
from tillstock.sinks import layouts
from tillstock.sinks.csv import export_report
from tillstock.sources.schemas import LEDGER, ORDERS, PRODUCTS


def outflow_by_variant(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Run a full refresh of the outflow table, export it and log the run."""
    store = OutflowStore(spark, resolve_output_dir(spark, dest))
    refresh_outflow(ErpSource(spark, data_dir), store, datetime.now(), full=True)
    return store.read()


def outflow_csv_reload(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Export the outflow as CSV for spreadsheets, and read it back as history."""
    store = OutflowStore(spark, resolve_output_dir(spark, dest))
    export_report(
        ErpSource(spark, data_dir).outflow(), store.export_folder, layouts.OUTFLOW
    )
    return store.read_export()


def outflow_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the effective sale and return movements after applying order cancellations."""
    columns = "seq kind store product variant day user_name order_number quantity"
    return ErpSource(spark, data_dir).outflow_movements().selectExpr(*columns.split())


def cancelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cancelled orders with their counts of voided withdrawals and returns."""
    return outflow.cancelled_orders(ErpSource(spark, data_dir).read(LEDGER))


def outflow_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the outflow report as counts, totals and mean ratios."""
    return outflow.outflow_summary(ErpSource(spark, data_dir).outflow(["product"]))


def margin_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, cost and profit, net of returns, by group, subgroup and brand."""
    return merchandising.margin_rollup(ErpSource(spark, data_dir).outflow(["product"]))


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative share of net revenue."""
    return merchandising.abc_classes(ErpSource(spark, data_dir).outflow(["product"]))


def top_products_by_group(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the most profitable products per group and month."""
    return merchandising.top_products_by_group(
        ErpSource(spark, data_dir).outflow(["product"]), places
    )


def size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each size's share of sales with its share of stock, per product group."""
    erp = ErpSource(spark, data_dir)
    return merchandising.size_curve(erp.read(LEDGER), read_dimension(erp))


def basket_pairs(spark: SparkSession, data_dir: str, min_baskets: int = 3) -> DataFrame:
    """Find product pairs frequently bought together, with confidence and lift."""
    return merchandising.basket_pairs(
        ErpSource(spark, data_dir).outflow_movements(), min_baskets
    )


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate per brand and size, along with the brand's overall rate."""
    return returns.return_rates(ErpSource(spark, data_dir).outflow(["product", "size"]))


def return_to_sale_match(
    spark: SparkSession, data_dir: str, within_days: int = 30
) -> DataFrame:
    """Match each return to the latest prior sale of the same variant in the same store."""
    return returns.return_to_sale_match(
        ErpSource(spark, data_dir).outflow_movements(), within_days
    )


def order_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose order header and ledger lines disagree, or where either is missing."""
    erp = ErpSource(spark, data_dir)
    return reconciliation.order_ledger_reconciliation(
        erp.read(ORDERS), erp.outflow_movements(), erp.read(PRODUCTS)
    )


def daily_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily order revenue with outflow revenue at catalogue prices."""
    erp = ErpSource(spark, data_dir)
    product_outflow = erp.outflow(["product"])
    return reconciliation.daily_revenue_reconciliation(
        erp.order_measures(), product_outflow
    )


def sales_line_fact(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Write the sales line fact table, allocating each order's net amount to the cent."""
    return run_sales_line_fact(
        ErpSource(spark, data_dir), resolve_output_dir(spark, dest)
    )
