"""Merchandising reports: margins, best sellers, size curves and market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.functions.aggregates import first_known, total
from tillstock.functions.dates import month_start
from tillstock.functions.numbers import (
    MONEY,
    QUANTITY,
    ratio,
    ratio_if_positive,
    safe_ratio,
)
from tillstock.operators.joins import union_by_name
from tillstock.operators.pairs import frequent_pairs
from tillstock.operators.running import (
    running_rank,
    running_sum,
    with_running_aggregates,
)
from tillstock.reports.catalogue import enrich_with_product
from tillstock.reports.movements import IS_STOCK, all_movements, aggregate_movements
from tillstock.reports.outflow import IS_SALE, IS_POSITIVE_SALE, net_total
from tillstock.reports.stock import IS_PLACEHOLDER

HIERARCHY = ("group_name", "subgroup", "brand")
_AMOUNTS = ("revenue", "cost", "profit")


def margin_rollup(outflow: DataFrame) -> DataFrame:
    """Roll up net units and amounts by group, subgroup and brand; ``depth`` 0 is the grand total."""
    # Pre-aggregate to brand level to avoid replicating the fact table once per rollup level.
    brand_totals = outflow.groupBy(*HIERARCHY).agg(
        net_total("quantity", QUANTITY, "units"),
        *[net_total(name, MONEY) for name in _AMOUNTS],
    )
    levels = brand_totals.selectExpr(
        "*", f"explode(sequence(0, {len(HIERARCHY)})) as depth"
    ).withColumns(
        {
            name: F.expr(f"if(depth > {level}, {name}, null)")
            for level, name in enumerate(HIERARCHY)
        }
    )
    total_placeholder = outflow.sparkSession.range(1, numPartitions=1).selectExpr(
        "0 as depth"
    )
    return (
        union_by_name(levels, total_placeholder)
        .groupBy("depth", *HIERARCHY)
        .agg(total("units", QUANTITY), *[total(name, MONEY) for name in _AMOUNTS])
        .withColumn("margin_ratio", ratio_if_positive("revenue", "cost", 0.0))
    )


def abc_classes(
    outflow: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign an ABC class to each product with positive net revenue.

    The class is determined by the cumulative revenue share of all higher-ranked products.
    """
    product_revenue = (
        outflow.where("product is not null")
        .groupBy("product")
        .agg(net_total("revenue", MONEY, "net_revenue"))
        .where("net_revenue > 0")
    )
    ranked = with_running_aggregates(
        product_revenue,
        keys=[],
        order_by=[F.desc("net_revenue"), "product"],
        place=running_rank(),
        so_far=running_sum("net_revenue"),
    )
    with_total = ranked.withColumn("overall", ranked.agg(F.max("so_far")).scalar())
    scaled_preceding_revenue = "cast(so_far - net_revenue as decimal(30,2)) * 100"
    abc_class = (
        F.when(F.expr(f"{scaled_preceding_revenue} < overall * {a_percent}"), "A")
        .when(F.expr(f"{scaled_preceding_revenue} < overall * {b_percent}"), "B")
        .otherwise("C")
    )
    return with_total.withColumns(
        {"cumulative_share": ratio("so_far", "overall"), "abc_class": abc_class}
    ).drop("so_far", "overall")


def top_products_by_group(outflow: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products per group and month by profit net of returns.

    Spark also applies the limit before the shuffle, so a large group shuffles few rows per task.
    """
    product_totals = (
        outflow.where("product is not null")
        .groupBy(month_start(), "group_name", "product")
        .agg(
            net_total("quantity", QUANTITY, "units"),
            net_total("revenue", MONEY),
            net_total("profit", MONEY),
        )
    )
    rank = "row_number() over (partition by month_start, group_name order by profit desc, product)"
    return product_totals.selectExpr(
        "month_start",
        "group_name",
        f"{rank} as place",
        "product",
        "units",
        "revenue",
        "profit",
    ).where(f"place <= {top_n}")


def size_curve(ledger: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute each size's share of sales and share of stock within its product group."""
    movement_totals = aggregate_movements(
        all_movements(ledger, "seq", "day", "user_name", "size"), first_known("size")
    )
    valid_totals = movement_totals.where(
        f"size is not null and not ({IS_STOCK} and {IS_PLACEHOLDER} and balance = 0)"
    )
    size_totals = (
        enrich_with_product(valid_totals, dimension)
        .groupBy("group_name", "size")
        .agg(
            total("quantity", QUANTITY, "sold", where=IS_SALE),
            total("balance", QUANTITY, "on_hand"),
        )
    )
    return size_totals.withColumns(
        {
            "sold_share": safe_ratio(
                "sold", "sum(sold) over (partition by group_name)"
            ),
            "stock_share": safe_ratio(
                "on_hand", "sum(on_hand) over (partition by group_name)"
            ),
        }
    )


def basket_pairs(outflows: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find product pairs that occur in at least ``min_baskets`` orders, with confidence and lift."""
    sales = outflows.where(
        f"{IS_POSITIVE_SALE} and order_number is not null and product is not null"
    )
    basket_items = sales.selectExpr("order_number as basket", "product as item")
    pairs = frequent_pairs(basket_items, min_baskets)
    return pairs.selectExpr(
        "item_a as product_a",
        "item_b as product_b",
        "baskets",
        "baskets_a",
        "baskets_b",
        "baskets / baskets_a as confidence",
        "double(baskets) * all_baskets / (double(baskets_a) * baskets_b) as lift",
    )
