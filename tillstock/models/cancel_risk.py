"""Cancellation risk of credit withdrawals, which the outflow counts as sold until cancelled."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.models.regression import fit_probability
from tillstock.operators.joins import null_safe_join
from tillstock.reports.ledger import normalise_ledger
from tillstock.runtime.scratch import materialise_with_metrics

# Smooth each user's rate with this many pseudo-orders at the chain-wide rate, to damp low counts.
PRIOR_ORDERS = 30

_FEATURES = (
    "ln(line_count)",
    "user_effect",
    "(first_hour < 12) is true",
    "(first_hour >= 18) is true",
)


def withdrawal_orders(ledger: DataFrame) -> DataFrame:
    """Aggregate dated withdrawals to one row per order, with features and a cancellation label."""
    is_dated_withdrawal = "is_withdrawal and not is_cancellation and day is not null"
    withdrawal_seq = f"if({is_dated_withdrawal}, seq, null)"
    return (
        normalise_ledger(ledger)
        .where("order_number is not null and (is_withdrawal or is_cancellation)")
        .groupBy("order_number")
        .agg(
            F.expr(f"min(if({is_dated_withdrawal}, day, null)) as first_day"),
            F.expr(f"count_if({is_dated_withdrawal}) as line_count"),
            F.expr("bool_or(is_cancellation) as cancelled"),
            F.expr(f"min_by(xxhash64(user_name), {withdrawal_seq}) as user_code"),
            F.expr(
                f"min_by(try_cast(left(time_of_day, 2) as int), {withdrawal_seq}) as first_hour"
            ),
        )
        .where("line_count > 0")
    )


def withdrawal_cancel_risk(ledger: DataFrame, cutoff: date) -> DataFrame:
    """Predict cancellation risk by logistic regression on order size, hour and user history.

    Trains on orders that started before ``cutoff`` and scores the rest.
    """
    orders, metrics = materialise_with_metrics(
        withdrawal_orders(ledger).selectExpr(
            "*", f"first_day < date'{cutoff}' as teaches"
        ),
        F.expr(
            "(count_if(teaches and cancelled) + 1) / (count_if(teaches) + 2) as rate"
        ),
    )
    features = _with_user_effect(orders, metrics["rate"])
    risk = fit_probability(features.where("teaches"), _FEATURES, "cancelled")
    return (
        features.where("not teaches")
        .withColumn("risk", F.lit(metrics["rate"]) if risk is None else risk)
        .selectExpr("order_number", "first_day", "line_count", "cancelled", "risk")
    )


def _with_user_effect(orders: DataFrame, rate: float) -> DataFrame:
    """Add the log ratio of the user's leave-one-out training cancellation rate to ``rate``."""
    user_stats = (
        orders.where("teaches")
        .groupBy("user_code")
        .agg(F.expr("count(*) as taken"), F.expr("count_if(cancelled) as lost"))
    )
    n_cancelled = (
        f"zeroifnull(lost) - int(teaches and cancelled) + {PRIOR_ORDERS * rate}d"
    )
    n_orders = f"zeroifnull(taken) - int(teaches) + {PRIOR_ORDERS}"
    return null_safe_join(orders, user_stats, ["user_code"], "left").selectExpr(
        "*", f"ln(({n_cancelled}) / ({n_orders}) / {rate}d) as user_effect"
    )
