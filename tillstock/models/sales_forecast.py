"""Daily net sales forecast from calendar features: weekday, season, trend and store closures."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.functions.aggregates import total
from tillstock.models.regression import fit_least_squares
from tillstock.operators.joins import union_by_name
from tillstock.reports.sales_trends import YEAR_DAYS, compute_daily_net
from tillstock.runtime.literals import create_literal_df
from tillstock.runtime.scratch import materialise_with_metrics

# Sales drop sharply from Christmas Day, so the last week of the year is a thirteenth season.
_SEASON = "if(month(day) = 12 and day(day) >= 25, 13, month(day))"
_TREND_YEARS = 3

_FEATURES = (
    *[f"weekday(day) = {weekday}" for weekday in range(7)],
    *[f"{_SEASON} = {season}" for season in range(1, 14)],
    # The trend sets the level at the end of the training data and is not extrapolated.
    f"greatest(least(elapsed / 365, 0), -{_TREND_YEARS})",
    "closed_last_year",
)


def daily_sales_forecast(
    measures: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return actual and forecast sales for each day of a period, training on the days before it.

    Effects are multiplicative, so the model is fitted on a log scale and predicts a typical day
    rather than a mean inflated by rare large orders. ``baseline`` is the daily mean of the
    preceding 52 weeks.
    """
    days, metrics = materialise_with_metrics(
        _calendar_days(measures, start_date, end_date),
        total(
            "net", "double", "last_year", where=f"elapsed between -{YEAR_DAYS} and -1"
        ),
        F.expr("double(avg(if(teaches, greatest(net, 0), null))) as mean"),
    )
    forecast = F.lit(0.0)
    if metrics["mean"]:
        # The offset keeps closed days and days with very low sales from dominating the fit.
        offset = metrics["mean"] / 2
        label = f"ln(greatest(net, 0) + {offset}d)"
        log_prediction = fit_least_squares(days.where("teaches"), _FEATURES, label)
        forecast = F.greatest(F.exp(log_prediction) - offset, forecast)
    return (
        days.where("elapsed >= 0")
        .withColumns(
            {"baseline": F.lit(metrics["last_year"] / YEAR_DAYS), "forecast": forecast}
        )
        .selectExpr("day", "net as actual", "baseline", "forecast")
    )


def _calendar_days(measures: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return one row per day through ``end_date``, with days ``elapsed`` since ``start_date``."""
    spark = measures.sparkSession
    bounds = create_literal_df(
        spark, [(start_date, 1), (end_date, 1)], "day date, headers int"
    )
    days = compute_daily_net(
        union_by_name(measures.where(f"day <= date'{end_date}'"), bounds)
    )
    same_date_window = "over (partition by month(day), day(day) order by day)"
    month_window = "over (partition by trunc(day, 'month'))"
    return days.withColumn("elapsed", F.datediff("day", F.lit(start_date))).selectExpr(
        "*",
        f"lag(elapsed < 0 and net = 0, 1, false) {same_date_window} as closed_last_year",
        # Exclude months with no sales from training: they are missing data, not a low season.
        f"elapsed < 0 and bool_or(elapsed < 0 and net > 0) {month_window} as teaches",
    )
