"""Stock health reports: cover, ageing, size availability and allocation across stores."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstock.functions.aggregates import first_known, total, total_sql
from tillstock.functions.numbers import COUNT, MONEY, QUANTITY, ratio, ratio_if_positive
from tillstock.operators.joins import union_by_name
from tillstock.operators.running import (
    running_min,
    running_sum,
    with_running_aggregates,
)
from tillstock.reports.catalogue import enrich_with_product, deduplicate_products
from tillstock.reports.ledger import ledger_as_of
from tillstock.reports.movements import (
    IS_STOCK,
    all_movements,
    outflow_grouping_key,
    aggregate_movements,
)
from tillstock.reports.outflow import IS_POSITIVE_SALE, add_profitability, net_total
from tillstock.reports.stock import floored_balance

AGE_LIMITS = (30, 90, 180)


def _sell_through_rate(on_hand_col: str) -> Column:
    """Return the sell-through rate, or 0 if sales do not exceed returns."""
    return F.when(
        F.expr("net_sold > 0"), ratio("net_sold", f"net_sold + {on_hand_col}")
    ).otherwise(0.0)


def _get_stock_and_recent_sales(
    ledger: DataFrame, as_of: date, lookback_days: int, *columns: str
) -> DataFrame:
    is_recent = f"datediff(date'{as_of}', day) between 0 and {lookback_days - 1}"
    return all_movements(ledger, "day", *columns).where(f"{IS_STOCK} or {is_recent}")


def stock_cover(ledger: DataFrame, as_of: date, lookback_days: int = 90) -> DataFrame:
    """Compute days of cover per variant at the net sales rate of the last ``lookback_days``."""
    variants_df = (
        _get_stock_and_recent_sales(ledger, as_of, lookback_days)
        .groupBy("variant")
        .agg(
            floored_balance(),
            net_total("quantity", QUANTITY, "net_sold"),
            F.expr("count(delta) > 0 as has_moved"),
        )
    )
    return (
        variants_df.where("has_moved")
        .drop("has_moved")
        .withColumns(
            {
                "days_of_cover": ratio_if_positive(
                    f"{lookback_days} * balance", "net_sold"
                ),
                "sell_through": _sell_through_rate("balance"),
            }
        )
    )


def dead_stock(
    ledger: DataFrame, dimension: DataFrame, as_of: date, unsold_since: date
) -> DataFrame:
    """Find variants with stock on hand and no sales since ``unsold_since``."""
    unsold_df = (
        all_movements(ledger, "seq", "day")
        .groupBy("variant")
        .agg(
            floored_balance(),
            first_known("product", order=f"if({IS_STOCK}, seq, null)"),
            F.expr(f"max(if({IS_POSITIVE_SALE}, day, null)) as last_sale_day"),
        )
        .where(f"balance > 0 and (last_sale_day >= date'{unsold_since}') is not true")
    )
    return enrich_with_product(unsold_df, dimension).selectExpr(
        *"variant product group_name brand balance".split(),
        "balance * zeroifnull(unit_cost) as cost_value",
        "last_sale_day",
        f"datediff(date'{as_of}', last_sale_day) as idle_days",
    )


def stock_ageing(movements: DataFrame, as_of: date) -> DataFrame:
    """Bucket units on hand by age in days, assuming first in, first out (FIFO).

    The units within an age limit equal the receipts in that period, capped at the balance. This
    needs only a single aggregation and avoids processing receipts in order.
    """
    age_sql = f"datediff(date'{as_of}', day)"
    receipt_aggs = [
        total(
            "delta",
            QUANTITY,
            f"within_{limit}",
            where=f"delta > 0 and {age_sql} <= {limit}",
        )
        for limit in AGE_LIMITS
    ]
    variants_df = (
        movements.groupBy("variant")
        .agg(floored_balance(), *receipt_aggs)
        .where("balance > 0")
    )
    cumulative_units = [
        "0",
        *[f"least(balance, within_{limit})" for limit in AGE_LIMITS],
        "balance",
    ]
    bucket_exprs = [
        f"cast({upper} - {lower} as {QUANTITY}) as units_{label}"
        for lower, upper, label in zip(
            cumulative_units, cumulative_units[1:], [*AGE_LIMITS, "older"]
        )
    ]
    return variants_df.selectExpr("variant", "balance", *bucket_exprs)


def broken_size_grids(variants: DataFrame) -> DataFrame:
    """Find product colours with some sizes in stock and others out of stock."""
    sizes_df = (
        variants.dropna(subset=["product", "colour", "size"])
        .groupBy("product", "colour", "size")
        .agg(total("balance", QUANTITY))
    )
    missing_sizes_sql = "sort_array(collect_list(if(balance = 0, size, null)))"
    return (
        sizes_df.groupBy("product", "colour")
        .agg(
            F.expr("count(*) as sizes"),
            F.expr("count_if(balance > 0) as sizes_in_stock"),
            F.expr(f"array_join({missing_sizes_sql}, ',') as missing_sizes"),
            total("balance", QUANTITY, "units"),
        )
        .where("sizes_in_stock between 1 and sizes - 1")
    )


def purchase_batch_sell_through(ledger: DataFrame, valuation: DataFrame) -> DataFrame:
    """Compute net units sold, units on hand and sell-through for each purchase batch.

    A product registered more than once has its ledger figures counted in its first batch only.
    """
    product_totals_df = (
        all_movements(ledger, "seq")
        .groupBy("variant", "kind", outflow_grouping_key("product").alias("sold_as"))
        .agg(floored_balance(), total("quantity", QUANTITY), first_known("product"))
        .groupBy("product")
        .agg(
            net_total("quantity", QUANTITY, "net_sold"),
            total("balance", QUANTITY, "on_hand"),
        )
    )
    ledger_measures_df = product_totals_df.join(
        deduplicate_products(valuation, "status", "level"), "product"
    )
    catalogue_measures_df = valuation.selectExpr(
        "status", "level", "1 as products", "cost_value"
    )
    return (
        union_by_name(catalogue_measures_df, ledger_measures_df)
        .groupBy("status", "level")
        .agg(
            total("products", COUNT),
            total("cost_value", MONEY),
            total("net_sold", QUANTITY),
            total("on_hand", QUANTITY),
        )
        .withColumn("sell_through", _sell_through_rate("on_hand"))
    )


def stock_turnover(ledger: DataFrame, dimension: DataFrame, year: int) -> DataFrame:
    """Compute annual stock turnover per product group and brand.

    ``turns`` is the cost of goods sold divided by the mean month-end stock at cost, and
    ``profit_per_stock`` is profit divided by the same mean. Both are net of returns.
    """
    month_end_filters = [
        f"(day > last_day(date'{year}-{month}-1')) is not true"
        for month in range(1, 13)
    ]
    balance_exprs = [
        total_sql(f"if({condition}, delta, null)", QUANTITY)
        for condition in month_end_filters
    ]
    unit_months_sql = " + ".join(f"greatest({balance}, 0)" for balance in balance_exprs)
    totals_df = aggregate_movements(
        all_movements(ledger, "seq", "day", "user_name").where(
            f"{IS_STOCK} or year(day) = {year}"
        ),
        F.expr(f"cast({unit_months_sql} as {QUANTITY}) as unit_months"),
        F.expr(f"bool_or({month_end_filters[-1]}) as has_moved"),
    )
    return (
        add_profitability(enrich_with_product(totals_df.where("has_moved"), dimension))
        .groupBy("group_name", "brand")
        .agg(
            F.expr(
                "double(zeroifnull(sum(unit_months * unit_cost))) / 12 as mean_stock_cost"
            ),
            net_total("cost", MONEY, "cost_of_sales"),
            net_total("profit", MONEY),
        )
        .withColumns(
            {
                "turns": ratio_if_positive("cost_of_sales", "mean_stock_cost"),
                "profit_per_stock": ratio_if_positive("profit", "mean_stock_cost"),
            }
        )
    )


def store_transfer_plan(
    ledger: DataFrame, as_of: date, lookback_days: int = 28
) -> DataFrame:
    """Plan whole-unit transfers so each store holds what it sold in the last ``lookback_days``.

    Each variant's surpluses and shortfalls are separately converted to cumulative-sum intervals,
    largest first. Each overlap between a surplus and a shortfall interval is one transfer. This
    yields fewer transfers than stores and avoids a cross join. Rows after ``as_of`` are ignored.
    """
    imbalances_df = (
        _get_stock_and_recent_sales(
            ledger_as_of(ledger, as_of), as_of, lookback_days, "store"
        )
        .where("store is not null")
        .groupBy("variant", "store")
        .agg(floored_balance(), net_total("quantity", QUANTITY, "net_sold"))
        .selectExpr(
            "variant",
            "store",
            "bigint(floor(balance - greatest(net_sold, 0))) as spare",
        )
        .where("spare <> 0")
        .selectExpr("variant", "store", "spare > 0 as gives", "abs(spare) as units")
    )
    largest_first = [F.desc("units"), "store"]
    cumulative_df = with_running_aggregates(
        imbalances_df, ["variant", "gives"], largest_first, end=running_sum("units")
    )
    interval_sql = "struct(end - units as start, store)"
    interval_exprs = (
        f"if(gives, {interval_sql}, null) as gift",
        f"if(gives, null, {interval_sql}) as need",
    )
    intervals_df = cumulative_df.selectExpr("variant", "end", "gives", *interval_exprs)
    # In descending endpoint order, the running minimums are the surplus and shortfall intervals
    # that cover the current endpoint.
    end_descending = [F.desc("end"), "gives"]
    matched_df = with_running_aggregates(
        intervals_df,
        ["variant"],
        end_descending,
        giver=running_min("gift"),
        taker=running_min("need"),
    )
    transfers_df = matched_df.selectExpr(
        "variant",
        "giver.store as from_store",
        "taker.store as to_store",
        "end - greatest(giver.start, taker.start) as units",
    )
    return transfers_df.where("units > 0").dropna()
