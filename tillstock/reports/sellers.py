"""Seller reports: sales net of returns, rankings and discount outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstock.functions.aggregates import total
from tillstock.functions.dates import month_start, parse_day
from tillstock.functions.numbers import MONEY
from tillstock.operators.amounts import clean_amounts
from tillstock.operators.running import running_rank, with_running_aggregates
from tillstock.reports.sales import classify_orders, sum_measures


def compute_net_sales(measures: DataFrame, *keys: str) -> DataFrame:
    """Compute sales minus returns for each grouping key with at least one sale.

    Keys with only returns are excluded, so totals at different grains may not reconcile.
    """
    totals_df = sum_measures(
        measures.selectExpr(*keys, "orders", "net", "returns"), *keys
    )
    net_sales_sql = f"cast(net - returns as {MONEY}) as net_sales"
    return totals_df.where("orders > 0").selectExpr(*keys, net_sales_sql)


def seller_ranking(measures: DataFrame) -> DataFrame:
    """Return sellers sorted by net sales in descending order."""
    return compute_net_sales(measures, "seller").orderBy(F.desc("net_sales"), "seller")


def seller_daily(measures: DataFrame) -> DataFrame:
    """Compute net sales per day and seller."""
    return compute_net_sales(measures, "day", "seller")


def seller_monthly_rank(measures: DataFrame) -> DataFrame:
    """Rank sellers by monthly net sales and add the previous month's rank. Ties share a rank."""
    dated_df = measures.where("day is not null").select("*", month_start())
    monthly_df = compute_net_sales(dated_df, "month_start", "seller")
    ranked_df = with_running_aggregates(
        monthly_df, ["month_start"], [F.desc("net_sales")], place=running_rank()
    )
    window_sql = "over (partition by seller order by month_start)"
    is_consecutive_month = (
        f"lag(month_start) {window_sql} = add_months(month_start, -1)"
    )
    previous_rank_sql = f"if({is_consecutive_month}, lag(place) {window_sql}, null)"
    return ranked_df.withColumn("previous_place", F.expr(previous_rank_sql))


def find_seller_discount_outliers(
    orders: DataFrame,
    min_days: int = 20,
    mad_multiplier: int = 5,
    min_mad_bp: int = 100,
) -> DataFrame:
    """Find days on which a seller's discount rate was unusually high for that seller.

    Rates are whole basis points of gross sales. An outlier exceeds the seller's median by more
    than ``mad_multiplier`` times their median absolute deviation (MAD), which is floored at
    ``min_mad_bp``. Each seller's window partition has one row per calendar day.
    """
    daily_df = (
        classify_orders(orders)
        .where("is_sale and day is not null")
        .groupBy("seller", "day")
        .agg(
            total("vl_bruto", MONEY, "gross"),
            total("desconto_total", MONEY, "discount"),
        )
        .where("gross > 0")
    )
    floored_rate_sql = "(discount * 10000 - pmod(discount * 10000, gross)) div gross"
    rates_df = daily_df.selectExpr("seller", "day", f"{floored_rate_sql} as rate_bp")
    rates_df = _with_median(rates_df, "rate_bp", "median_bp")
    rates_df = _with_median(rates_df, "abs(rate_bp - median_bp)", "deviation_bp")
    is_outlier = (
        f"rate_bp - median_bp > {mad_multiplier} * greatest(deviation_bp, {min_mad_bp})"
    )
    return rates_df.where(f"days >= {min_days} and {is_outlier}").drop("days")


def _with_median(daily_df: DataFrame, value_sql: str, output_col: str) -> DataFrame:
    """Add each seller's row count as ``days`` and the lower median of ``value_sql``."""
    ordered_window = Window.partitionBy("seller").orderBy(F.expr(value_sql))
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_df = daily_df.withColumns(
        {
            "days": F.count("*").over(full_window),
            "nth": F.row_number().over(ordered_window),
        }
    )
    median = F.expr(f"max(if(nth = (days + 1) div 2, {value_sql}, null))").over(
        full_window
    )
    return numbered_df.withColumn(output_col, median).drop("nth")


def clean_seller_sheet(sheet: DataFrame) -> DataFrame:
    """Parse dates and amounts in the manually maintained seller sheet, preserving every row."""
    renamed_df = sheet.withColumn("day", parse_day("data_texto")).selectExpr(
        "linha as line_number",
        "day",
        "nullif(vendedor, '') as seller",
        "valor_texto as net_sales",
    )
    return clean_amounts(renamed_df, ["net_sales"])
