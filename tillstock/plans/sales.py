"""Plans that report on orders and cash entries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstock.jobs.period_report import unpivot_report, run_period_report
from tillstock.jobs.sales_facts import update_seller_daily_fact
from tillstock.plans.erp import ErpSource, resolve_output_dir
from tillstock.reports import sales, sales_trends, sellers
from tillstock.sources.schemas import ORDERS, SELLER_SHEET


def period_report(
    spark: SparkSession,
    data_dir: str,
    start: date | None = date(2024, 2, 1),
    end: date | None = date(2025, 11, 30),
    dest: str | None = None,
) -> DataFrame:
    """Write and export the sales report for a period, and return its metrics in long format."""
    output_dir = resolve_output_dir(spark, dest)
    return unpivot_report(
        run_period_report(ErpSource(spark, data_dir), output_dir, start, end)
    )


def daily_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, items, discounts, returns and customer credit by order date."""
    return sales.daily_detail(ErpSource(spark, data_dir).sales_measures())


def unreported_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer credit issued on days without orders, which the sales report excludes."""
    return sales.find_unreported_credit(ErpSource(spark, data_dir).sales_measures())


def weekday_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sales by day of the week."""
    return sales.weekday_summary(ErpSource(spark, data_dir).sales_measures())


def return_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all returns and sum their amounts."""
    return sales.sum_returns(ErpSource(spark, data_dir).order_measures())


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the gross, discount, surcharge and net amounts for sales and for returns."""
    return sales.period_totals(ErpSource(spark, data_dir).order_measures())


def payment_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down net sales into cash, instalments and customer credit."""
    return sales.payment_split(ErpSource(spark, data_dir).sales_measures())


def order_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales and returns."""
    return sales.order_counters(ErpSource(spark, data_dir).order_measures())


def sales_by_week_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by week and by month, with a period-over-period comparison."""
    return sales_trends.sales_by_week_and_month(
        ErpSource(spark, data_dir).sales_measures()
    )


def rolling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series with rolling totals and prior-year same-weekday sales."""
    return sales_trends.rolling_sales(ErpSource(spark, data_dir).order_measures())


def seller_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by sales net of returns, in descending order."""
    return sellers.seller_ranking(ErpSource(spark, data_dir).order_measures())


def seller_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales net of returns per day and seller."""
    return sellers.seller_daily(ErpSource(spark, data_dir).order_measures())


def seller_monthly_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers within each month and include their rank in the previous month."""
    return sellers.seller_monthly_rank(ErpSource(spark, data_dir).order_measures())


def seller_discount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a seller's discounts were far above their own baseline."""
    return sellers.find_seller_discount_outliers(
        ErpSource(spark, data_dir).read(ORDERS)
    )


def clean_seller_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dates and amounts in the manually maintained seller sheet."""
    return sellers.clean_seller_sheet(ErpSource(spark, data_dir).read(SELLER_SHEET))


def seller_daily_fact(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Merge sellers' daily net sales into the manually maintained history; write and export it."""
    erp = ErpSource(spark, data_dir)
    daily_sales = sellers.seller_daily(erp.order_measures())
    return update_seller_daily_fact(
        daily_sales, resolve_output_dir(spark, dest), erp.read(SELLER_SHEET)
    )
