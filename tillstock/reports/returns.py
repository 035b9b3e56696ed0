"""Return rates and return-to-sale matching."""

from pyspark.sql import DataFrame

from tillstock.functions.aggregates import total
from tillstock.functions.numbers import MONEY, QUANTITY, ratio_if_positive
from tillstock.operators.running import running_max, with_running_aggregates
from tillstock.reports.outflow import IS_RETURN, IS_SALE, IS_POSITIVE_SALE


def return_rates(outflow: DataFrame) -> DataFrame:
    """Compute the ratio of returned to sold units per brand and size, and per brand overall."""
    size_totals = outflow.groupBy("brand", "size").agg(
        total("quantity", QUANTITY, "sold", where=IS_SALE),
        total("quantity", QUANTITY, "returned", where=IS_RETURN),
        total("revenue", MONEY, "returned_revenue", where=IS_RETURN),
    )
    brand_window = "over (partition by brand)"
    return size_totals.withColumns(
        {
            "return_rate": ratio_if_positive("returned", "sold"),
            "brand_return_rate": ratio_if_positive(
                f"sum(returned) {brand_window}", f"sum(sold) {brand_window}"
            ),
        }
    )


def return_to_sale_match(movements: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Match each return to the latest prior sale of the same variant in the same store.

    This as-of join orders sales and returns together per store and variant and forward-fills the
    latest sale, so each return matches at most one sale. Returns with no sale within
    ``lookback_days`` have null sale columns.
    """
    is_candidate = f"{IS_POSITIVE_SALE} and store is not null and day is not null"
    events = movements.where(f"{IS_RETURN} or {is_candidate}").selectExpr(
        "store",
        "variant",
        "day",
        "seq",
        f"{IS_SALE} as is_sale",
        f"if({IS_SALE}, struct(day, seq), null) as sale",
    )
    # If a posting is both a sale and a return, the return sorts first to prevent a self-match.
    with_latest_sale = with_running_aggregates(
        events,
        ["variant", "store"],
        ["day", "seq", "is_sale"],
        latest=running_max("sale"),
    )
    returns = with_latest_sale.where("not is_sale").selectExpr(
        "*",
        f"if(datediff(day, latest.day) <= {lookback_days}, latest, null) as matched",
    )
    return returns.selectExpr(
        "seq as return_seq",
        "store",
        "variant",
        "day as return_day",
        "matched.seq as sale_seq",
        "matched.day as sale_day",
        "datediff(day, matched.day) as days_between",
    )
