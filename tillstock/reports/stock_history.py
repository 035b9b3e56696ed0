"""Historical stock balances, reconstructed from movements across all stores."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.functions.aggregates import total
from tillstock.functions.numbers import QUANTITY
from tillstock.operators.running import running_sum, with_running_aggregates


def running_stock_balance(movements: DataFrame) -> DataFrame:
    """Compute each variant's running balance, ordered by day and seq. It may be negative."""
    deltas_df = movements.select("seq", "variant", "day", "delta")
    balances_df = with_running_aggregates(
        deltas_df, ["variant"], ["day", "seq"], running_balance=running_sum("delta")
    )
    return balances_df.withColumn(
        "running_balance", F.col("running_balance").cast(QUANTITY)
    )


def month_end_stock(
    movements: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute each variant's monthly net change and closing balance since its first movement.

    Undated movements and those before ``first_month`` make up the opening balance. A negative
    balance is reported as 0 but is still carried forward.
    """
    start_sql, end_sql = (
        f"trunc(date'{month}', 'month')" for month in (first_month, last_month)
    )
    monthly_df = (
        movements.selectExpr(
            "variant",
            "delta",
            f"greatest(trunc(day, 'month'), {start_sql}) as month",
            "day",
        )
        .where(f"month <= {end_sql}")
        .groupBy("variant", "month")
        .agg(
            total("delta", QUANTITY),
            total("delta", QUANTITY, "dated", where=f"day >= {start_sql}"),
        )
    )
    window_sql = "over (partition by variant order by month)"
    balance_periods_df = monthly_df.selectExpr(
        "*",
        f"cast(greatest(sum(delta) {window_sql}, 0) as {QUANTITY}) as balance",
        f"coalesce(add_months(lead(month) {window_sql}, -1), {end_sql}) as unchanged_until",
    )
    month_offsets_sql = (
        "explode(sequence(0, int(months_between(unchanged_until, month)))) as later"
    )
    return balance_periods_df.selectExpr("*", month_offsets_sql).selectExpr(
        "variant",
        "last_day(add_months(month, later)) as month_end",
        "if(later = 0, dated, 0) as month_delta",
        "balance",
    )


def stockout_spells(movements: DataFrame) -> DataFrame:
    """Find periods from the day a variant closes out of stock to the next day it closes in stock.

    Ongoing stockouts have a null ``end_day``. Each variant's window partition has one row per day.
    """
    dated_df = movements.where("day is not null")
    daily_df = dated_df.groupBy("variant", "day").agg(total("delta", QUANTITY))
    window_sql = "over (partition by variant order by day)"
    transitions_df = daily_df.selectExpr(
        "*", f"sum(delta) {window_sql} as closing"
    ).where("(closing > 0) <> (closing - delta > 0)")
    return (
        transitions_df.selectExpr("*", f"lead(day) {window_sql} as end_day")
        .where("closing <= 0")
        .selectExpr(
            "variant",
            "day as start_day",
            "end_day",
            "datediff(end_day, day) as days_out",
        )
    )
