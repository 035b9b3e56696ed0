"""Line-level sales fact table, with revenue net of order-level discounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.functions.numbers import MONEY, to_cents
from tillstock.operators.joins import null_safe_join, union_by_name
from tillstock.operators.running import running_rank, with_running_aggregates
from tillstock.reports.catalogue import (
    enrich_with_product,
    deduplicate_products,
    rename_product_columns,
)
from tillstock.reports.outflow import IS_POSITIVE_SALE
from tillstock.reports.sales import classify_orders
from tillstock.runtime.scratch import materialise

_LINE_COLUMNS = "seq order_number day store variant quantity".split()


def sales_line_fact(
    movements: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Build one row per sales line with its list value, cost and share of the order's net amount.

    The net is allocated pro rata by list value, or equally if all list values are 0. Allocation
    uses the largest remainder method so that line revenue sums exactly to the order's net: shares
    are truncated toward zero, then leftover cents go one each to the largest remainders, with ties
    going to the earliest line. Lines without a sale header have null revenue and profit.
    """
    prices = deduplicate_products(
        rename_product_columns(products), "unit_price", "unit_cost"
    )
    lines = materialise(
        enrich_with_product(movements.where(IS_POSITIVE_SALE), prices).select(
            *_LINE_COLUMNS,
            to_cents("quantity * greatest(unit_price, 0)").alias("list_value"),
            to_cents("quantity * greatest(unit_cost, 0)").alias("cost"),
        )
    )
    headers = classify_orders(orders).where("is_sale")
    net_amounts = headers.selectExpr(
        "numero_pedido as order_number", "zeroifnull(valor_final) as net"
    )
    order_totals = (
        union_by_name(net_amounts, lines.select("order_number", "list_value"))
        .where("order_number is not null")
        .groupBy("order_number")
        .agg(
            F.expr("sum(bigint(net * 100)) as net_cents"),
            F.expr("sum(bigint(list_value * 100)) as list_cents"),
            F.expr("count(list_value) as n_lines"),
        )
    )
    # Multiply as decimals because the product of two amounts in cents can overflow 64 bits.
    weight = "if(list_cents = 0, 1, list_value * 100)"
    weighted_net = (
        f"cast(abs(net_cents) as decimal(18,0)) * cast({weight} as decimal(18,0))"
    )
    total_weight = "if(list_cents = 0, n_lines, list_cents)"
    allocations = null_safe_join(
        lines, order_totals, ["order_number"], "left"
    ).selectExpr(
        *lines.columns,
        "net_cents",
        f"{weighted_net} div {total_weight} as cents",
        f"{weighted_net} % {total_weight} as remainder",
    )
    ranked = with_running_aggregates(
        allocations,
        ["order_number"],
        [F.desc("remainder"), "seq"],
        place=running_rank(),
    )
    unallocated = ranked.groupBy("order_number").agg(
        F.expr("abs(max(net_cents)) - sum(cents) as spare")
    )
    revenue_cents = "if(net_cents < 0, -1, 1) * (cents + if(place <= spare, 1, 0))"
    return (
        null_safe_join(ranked, unallocated.where("spare > 0"), ["order_number"], "left")
        .selectExpr(
            *lines.columns, f"cast({revenue_cents} * 0.01 as {MONEY}) as revenue"
        )
        .selectExpr("*", f"cast(revenue - cost as {MONEY}) as profit")
    )
