"""Sales trends. All window functions here run over one row per calendar day or period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstock.functions.aggregates import total
from tillstock.functions.numbers import MONEY
from tillstock.operators.joins import union_by_name
from tillstock.reports.sales import (
    classify_orders,
    get_daily_totals,
    sum_measures,
    add_derived_metrics,
)

# Exactly 52 weeks, so that year-over-year comparisons use the same weekday.
YEAR_DAYS = 364


def sales_by_week_and_month(measures: DataFrame) -> DataFrame:
    """Compute weekly and monthly totals, each with the previous calendar period's net."""
    periods = (
        get_daily_totals(measures)
        .where("day is not null")
        .selectExpr("*", "explode(array('week', 'month')) as grain")
        .selectExpr("*", "trunc(day, grain) as period_start")
    )
    period_window = "over (partition by grain order by period_start)"
    is_consecutive = (
        f"lag(period_start) {period_window} = trunc(date_sub(period_start, 1), grain)"
    )
    return add_derived_metrics(
        sum_measures(periods, "grain", "period_start")
    ).selectExpr(
        *"grain period_start net items orders discount surcharge gross returns credit".split(),
        "avg_order",
        f"if({is_consecutive}, lag(net) {period_window}, null) as previous_net",
    )


def compute_daily_net(measures: DataFrame) -> DataFrame:
    """Return a gap-filled ``(day, net)`` series from the first order date to the last."""
    dated_orders = measures.where("day is not null and headers > 0")
    daily_net = sum_measures(dated_orders.select("day", "net"), "day")
    date_spine = daily_net.selectExpr("explode(sequence(min(day), max(day))) as day")
    return sum_measures(union_by_name(daily_net, date_spine), "day")


def rolling_sales(measures: DataFrame) -> DataFrame:
    """Compute daily net with its 7-day, 28-day and month-to-date sums and its prior-year value."""
    # Windows look back at most a year, so partition by year and include the prior year's rows.
    daily_net = compute_daily_net(measures).selectExpr(
        "*", "explode(array(year(day), year(day) + 1)) as year"
    )
    year_window = Window.partitionBy("year").orderBy("day")
    month_window = Window.partitionBy("year", F.trunc("day", "month")).orderBy("day")
    net_sum = F.sum("net")
    rolling_sales = daily_net.withColumns(
        {
            "net_7d": net_sum.over(year_window.rowsBetween(-6, 0)).cast(MONEY),
            "net_28d": net_sum.over(year_window.rowsBetween(-27, 0)).cast(MONEY),
            "net_month_to_date": net_sum.over(month_window).cast(MONEY),
            "net_year_ago": F.lag("net", YEAR_DAYS).over(year_window),
        }
    )
    return rolling_sales.where("year = year(day)").drop("year")


def compute_sliding_window_sales(
    orders: DataFrame, window_duration: str = "3 hours", slide_duration: str = "1 hour"
) -> DataFrame:
    """Compute the sale count and net amount for each non-empty sliding window, in local time."""
    return (
        classify_orders(orders)
        .where("is_sale")
        .groupBy(F.window("data_venda", window_duration, slide_duration))
        .agg(F.expr("count(*) as orders"), total("valor_final", MONEY, "net"))
        .selectExpr(
            "window.start as window_start", "window.end as window_end", "orders", "net"
        )
    )
