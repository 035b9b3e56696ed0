"""Plans for approximate queries based on sketches."""

from pyspark.sql import DataFrame, SparkSession

from tillstock.plans.erp import ErpSource, resolve_output_dir
from tillstock.reports import estimates
from tillstock.sinks.tables import overwrite_table
from tillstock.sources.schemas import ORDERS


def approx_outflow_distincts(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct variant, order and user counts."""
    sketches = estimates.monthly_outflow_sketches(
        ErpSource(spark, data_dir).outflow_movements()
    )
    stored = overwrite_table(
        sketches, f"{resolve_output_dir(spark, dest)}/outflow_sketches"
    )
    return estimates.outflow_distincts(stored)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month and status."""
    return estimates.order_value_quantiles(ErpSource(spark, data_dir).read(ORDERS))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's most frequently sold products."""
    return estimates.best_sellers(ErpSource(spark, data_dir).outflow_movements())
