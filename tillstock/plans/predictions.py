"""Plans that train models on historical data and apply them to later data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstock.models import (
    cancel_risk,
    demand_forecast,
    group_suggestion,
    replenishment,
    sales_forecast,
    segments,
)
from tillstock.plans.erp import MID_YEAR, YEAR_END, ErpSource
from tillstock.sources.schemas import GROUPS, LEDGER, PRODUCTS


def daily_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 10, 1),
    end: date = YEAR_END,
) -> DataFrame:
    """Forecast a period's daily net sales from prior history, with actuals for comparison."""
    return sales_forecast.daily_sales_forecast(
        ErpSource(spark, data_dir).order_measures(), start, end
    )


def product_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2025, 11, 3), weeks: int = 4
) -> DataFrame:
    """Forecast weekly units per product from prior sales, with actuals for comparison."""
    outflows = ErpSource(spark, data_dir).outflow_movements()
    return demand_forecast.product_demand_forecast(outflows, start, weeks)


def replenishment_plan(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END, weeks: int = 6
) -> DataFrame:
    """Plan purchase quantities per variant from forecast demand, size curves and stock on hand."""
    erp = ErpSource(spark, data_dir)
    return replenishment.replenishment_plan(
        erp.read(LEDGER), erp.read(PRODUCTS), as_of, weeks
    )


def product_group_suggestion(
    spark: SparkSession, data_dir: str, cutoff: date = MID_YEAR
) -> DataFrame:
    """Suggest a group for each new or unclassified product."""
    erp = ErpSource(spark, data_dir)
    return group_suggestion.product_group_suggestion(
        erp.read(PRODUCTS), erp.read(GROUPS), cutoff
    )


def withdrawal_cancel_risk(
    spark: SparkSession, data_dir: str, cutoff: date = MID_YEAR
) -> DataFrame:
    """Score the cancellation risk of each recent credit withdrawal."""
    return cancel_risk.withdrawal_cancel_risk(
        ErpSource(spark, data_dir).read(LEDGER), cutoff
    )


def product_segments(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END
) -> DataFrame:
    """Group products into five segments by sales, returns and sales recency."""
    return segments.product_segments(
        ErpSource(spark, data_dir).outflow_movements(), as_of
    )
