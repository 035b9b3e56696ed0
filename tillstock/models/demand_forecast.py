"""Weekly unit forecasts per product, from one global model shared by all products.

Training uses a rolling origin over the full history, one forecast horizon at a time. At each
origin, a product's subsequent sales are regressed on its sales rates and age, so the model learns
demand decay and the strength of yearly seasonality.
"""

from datetime import date
from math import isnan, nan

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.functions.aggregates import total
from tillstock.functions.numbers import QUANTITY
from tillstock.models.regression import fit_least_squares
from tillstock.reports.outflow import IS_POSITIVE_SALE
from tillstock.runtime.literals import create_literal_df
from tillstock.runtime.scratch import materialise

# Smooth each rate by adding half a unit and a week, so new and slow-moving products have one too.
_RATES = (
    "(double(last_4_weeks) + 0.5) * 7 / (least(age, 28) + 7) as month_rate",
    "(double(last_13_weeks) + 0.5) * 7 / (least(age, 91) + 7) as quarter_rate",
    "(double(lifetime) + 0.5) * 7 / (age + 7) as lifetime_rate",
    "28 / (age + 28) as novelty",
)
_FEATURES = (
    "month_rate",
    "quarter_rate",
    "lifetime_rate",
    "sqrt(quarter_rate)",
    "quarter_rate * novelty",
    "quarter_rate * novelty * weeks_ahead",
    "quarter_rate * zeroifnull(season - 1)",
)


def product_demand_forecast(
    outflows: DataFrame, start_date: date, horizon: int = 4
) -> DataFrame:
    """Forecast units for ``horizon`` weeks from ``start_date``, per product with earlier sales.

    ``actual`` is the ledger quantity for that week, and ``baseline`` is the lifetime weekly mean.
    """
    weekly = materialise(_weekly_sales(outflows, start_date))
    features = (
        materialise(_sales_by_forecast_origin(weekly, horizon))
        .selectExpr("*", *_RATES, "posexplode(sold_next) as (weeks_ahead, actual)")
        .join(_seasonal_factors(weekly, horizon), ["origin", "weeks_ahead"], "left")
    )
    training = features.where("origin < 0")
    # Variance is proportional to the sales level, so the weights stop best sellers from dominating.
    prediction = fit_least_squares(
        training, _FEATURES, "actual", weight="1 / quarter_rate"
    )
    forecast = (
        F.col("month_rate")
        if prediction is None
        else F.greatest(prediction, F.lit(0.0))
    )
    return (
        features.where("origin = 0")
        .withColumn("forecast", forecast)
        .selectExpr(
            "product",
            f"date_add(date'{start_date}', 7 * weeks_ahead) as week_start",
            "actual",
            "double(7 * lifetime) / age as baseline",
            "forecast",
        )
    )


def _weekly_sales(outflows: DataFrame, start_date: date) -> DataFrame:
    """Sum units sold per product and week, with weeks numbered relative to ``start_date``."""
    return (
        outflows.where(
            f"{IS_POSITIVE_SALE} and day is not null and product is not null"
        )
        .selectExpr(
            "product", "quantity", f"datediff(day, date'{start_date}') as elapsed"
        )
        .groupBy("product", F.expr("floor(elapsed / 7) as week"))
        .agg(total("quantity", QUANTITY), F.expr("min(elapsed) as earliest"))
    )


def _seasonal_factors(weekly: DataFrame, horizon: int) -> DataFrame:
    """Compute chain-wide sales relative to the prior quarter, a year before each forecast."""
    history = (
        weekly.where("week < 0").groupBy("week").agg(F.expr("double(sum(quantity))"))
    )
    weekly_totals = dict(history.collect())

    def prior_year_mean(start: int, n_weeks: int) -> float:
        return (
            sum(weekly_totals.get(start - 52 + step, nan) for step in range(n_weeks))
            / n_weeks
        )

    factors = [
        (
            origin,
            ahead,
            prior_year_mean(origin + ahead - 1, 3) / prior_year_mean(origin - 13, 13),
        )
        for origin in range(0, min(weekly_totals, default=0), -horizon)
        for ahead in range(horizon)
    ]
    valid = [row for row in factors if not isnan(row[-1])]
    return create_literal_df(
        weekly.sparkSession, valid, "origin long, weeks_ahead int, season double"
    )


def _sales_by_forecast_origin(weekly: DataFrame, horizon: int) -> DataFrame:
    """Compute trailing and future sales for each product and forecast origin."""
    # Fill in weeks without sales, so each product's window has one row per week.
    window = "partition by product order by week"
    next_sale = f"lead(week, 1, {horizon}) over ({window}) as next_sale"
    gap_filled = (
        weekly.where(f"week < {horizon}")
        .selectExpr("product", "quantity", "earliest", "week as sold_in", next_sale)
        .selectExpr("*", "explode(sequence(sold_in, next_sale - 1)) as week")
    )

    def sum_sales(frame: str) -> str:
        sum_sql = f"sum(if(week = sold_in, quantity, null)) over ({window} rows between {frame})"
        return f"cast(zeroifnull({sum_sql}) as {QUANTITY})"

    targets = [
        sum_sales(f"{ahead} following and {ahead} following")
        for ahead in range(horizon)
    ]
    return gap_filled.selectExpr(
        "product",
        "week as origin",
        f"7 * week - min(earliest) over ({window}) as age",
        f"{sum_sales('unbounded preceding and 1 preceding')} as lifetime",
        f"{sum_sales('4 preceding and 1 preceding')} as last_4_weeks",
        f"{sum_sales('13 preceding and 1 preceding')} as last_13_weeks",
        f"array({', '.join(targets)}) as sold_next",
    ).where(f"origin % {horizon} = 0 and age > 0")
