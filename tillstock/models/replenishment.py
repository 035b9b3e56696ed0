"""Purchase quantities per variant needed to cover forecast demand."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.functions.aggregates import first_known, total
from tillstock.functions.numbers import QUANTITY, to_cents
from tillstock.models.demand_forecast import product_demand_forecast
from tillstock.operators.joins import null_safe_join
from tillstock.reports.catalogue import (
    enrich_with_product,
    deduplicate_products,
    rename_product_columns,
)
from tillstock.reports.ledger import ledger_as_of
from tillstock.reports.movements import IS_STOCK, all_movements, outflow_grouping_key
from tillstock.reports.outflow import IS_POSITIVE_SALE
from tillstock.reports.stock import IS_PLACEHOLDER, floored_balance
from tillstock.runtime.scratch import materialise
from tillstock.runtime.threads import run_concurrently

# Sales lookback window used to compute each variant's share of demand.
SALES_MIX_DAYS = 182

# Weight of the group's size curve as a prior, in units of a product's own sales.
CURVE_UNITS = 10

_COLUMNS = "variant product colour size balance demand target purchase_units purchase_cost".split()


def replenishment_plan(
    ledger: DataFrame,
    products: DataFrame,
    as_of: date,
    weeks: int = 6,
    safety_factor: float = 1.0,
) -> DataFrame:
    """Return the variants to purchase for the ``weeks`` after ``as_of``, with quantity and cost.

    Each product's forecast is allocated to its variants by recent sales, smoothed towards the
    group's size curve when sales are sparse. The target adds ``safety_factor`` standard
    deviations of Poisson demand as safety stock, and the purchase quantity is the target minus
    the stock on hand. Rows dated after ``as_of`` are ignored.
    """
    summary = materialise(_stock_and_daily_sales(ledger_as_of(ledger, as_of)))
    forecast, variants = run_concurrently(
        ledger.sparkSession,
        [
            lambda: product_demand_forecast(summary, as_of + timedelta(days=1), weeks),
            lambda: materialise(_purchasable_variants(summary, products, as_of)),
        ],
    )
    demand = forecast.groupBy("product").agg(F.expr("sum(forecast) as product_demand"))
    target = f"round(demand + {safety_factor} * sqrt(demand))"
    cost = to_cents("purchase_units * unit_cost")
    return (
        null_safe_join(_with_demand_shares(variants), demand, ["product"], "inner")
        .selectExpr("*", "round(product_demand * share, 3) as demand")
        .selectExpr("*", f"cast({target} as {QUANTITY}) as target")
        .selectExpr("*", "bigint(ceil(target - balance)) as purchase_units")
        .where("purchase_units > 0")
        .withColumn("purchase_cost", F.when(F.col("unit_cost") > 0, cost))
        .selectExpr(*_COLUMNS)
    )


def _stock_and_daily_sales(ledger: DataFrame) -> DataFrame:
    """Aggregate stock by variant, and sales by variant, product and day, into one DataFrame."""
    columns = "seq day colour size is_return is_cancellation".split()
    return (
        all_movements(ledger, *columns)
        .where(f"{IS_STOCK} or {IS_POSITIVE_SALE}")
        .groupBy(
            "variant",
            "kind",
            outflow_grouping_key("product").alias("sold_as"),
            outflow_grouping_key("day").alias("day"),
        )
        .agg(
            floored_balance(),
            total("quantity", QUANTITY),
            *map(first_known, ["product", "colour", "size"]),
            F.expr(
                "bool_or(delta > 0 and not is_return and not is_cancellation) as was_received"
            ),
        )
    )


def _purchasable_variants(
    summary: DataFrame, products: DataFrame, as_of: date
) -> DataFrame:
    """Return the purchasable variants with their stock, recent sales, group and unit cost.

    Placeholder variants that were never received are excluded from demand allocation, since
    they only collect sales entered without a variant.
    """
    recent_sales = summary.where(f"datediff(date'{as_of}', day) < {SALES_MIX_DAYS}")
    units_sold = recent_sales.groupBy("variant").agg(
        F.expr("double(sum(quantity)) as sold")
    )
    stock = summary.where(f"{IS_STOCK} and (was_received or not {IS_PLACEHOLDER})")
    catalogue = deduplicate_products(
        rename_product_columns(products), "grupo", "unit_cost"
    )
    return enrich_with_product(
        stock.join(units_sold, "variant", "left"), catalogue
    ).fillna({"sold": 0})


def _with_demand_shares(variants: DataFrame) -> DataFrame:
    """Add each variant's ``share`` of its product's demand. Shares sum to 1 per product."""
    mean_sales = F.expr("(sum(sold) + 1) / (count(*) + 1)")
    size_curve = variants.groupBy("grupo", "size").agg(mean_sales.alias("pull"))
    weighted = null_safe_join(variants, size_curve, ["grupo", "size"], "inner")
    totals = weighted.groupBy("product").agg(
        F.expr("sum(sold) as product_sold"), F.expr("sum(pull) as product_pull")
    )
    share = (
        f"(sold + {CURVE_UNITS} * pull / product_pull) / (product_sold + {CURVE_UNITS})"
    )
    return null_safe_join(weighted, totals, ["product"], "inner").selectExpr(
        "*", f"{share} as share"
    )
