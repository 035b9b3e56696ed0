"""Reconciliation reports that find discrepancies between data sources."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillstock.functions.aggregates import total
from tillstock.functions.numbers import MONEY, QUANTITY, safe_ratio, to_cents
from tillstock.operators.joins import union_by_name
from tillstock.reports.catalogue import (
    enrich_with_product,
    deduplicate_products,
    rename_product_columns,
)
from tillstock.reports.outflow import IS_RETURN, IS_SALE, OUTFLOW_KEY
from tillstock.reports.sales import classify_orders
from tillstock.runtime.slices import key_ranges, concat_partitions, materialise_sorted

# Maximum absolute difference, in units or currency, that still counts as a match.
TOLERANCE = "0.01"


def stock_reconciliation(variants: DataFrame, valuation: DataFrame) -> DataFrame:
    """Compare each product's ledger balance with the quantity implied by its catalogue value."""
    combined = union_by_name(
        variants.select("product", "balance"),
        valuation.selectExpr(
            "product", "code", f"cast(quantity as {QUANTITY}) as implied"
        ),
    )
    product_totals = (
        combined.where("product is not null")
        .groupBy("product")
        .agg(
            total("balance", QUANTITY, "ledger_units"),
            F.expr(f"cast(sum(implied) as {QUANTITY}) as implied_units"),
            F.expr("count(code) as registrations"),
        )
        .selectExpr(
            "*", f"cast(ledger_units - implied_units as {QUANTITY}) as difference"
        )
    )
    verdict_sql = f"""
        case when registrations = 0 then 'not_in_catalogue'
             when implied_units is null then 'no_quantity'
             when abs(difference) <= {TOLERANCE} then 'agrees'
             else 'differs' end"""
    return product_totals.withColumn("verdict", F.expr(verdict_sql)).drop(
        "registrations"
    )


def order_ledger_reconciliation(
    orders: DataFrame, movements: DataFrame, products: DataFrame
) -> DataFrame:
    """Find sales with a missing order header, missing ledger lines or mismatched gross amounts."""
    prices = deduplicate_products(rename_product_columns(products), "unit_price")
    lines = enrich_with_product(movements.where(IS_SALE), prices).selectExpr(
        "order_number", "quantity * zeroifnull(unit_price) as line_gross"
    )
    headers = (
        classify_orders(orders)
        .where("is_sale")
        .selectExpr(
            "numero_pedido as order_number", "zeroifnull(vl_bruto) as header_gross"
        )
    )
    problem_sql = f"""
        case when ledger_gross is null then 'no_ledger'
             when order_gross is null then 'no_order'
             when abs(order_gross - ledger_gross) > {TOLERANCE} then 'amount' end"""
    return (
        union_by_name(headers, lines)
        .where("order_number is not null")
        .groupBy("order_number")
        .agg(
            to_cents("sum(header_gross)").alias("order_gross"),
            to_cents("sum(line_gross)").alias("ledger_gross"),
        )
        .withColumn("problem", F.expr(problem_sql))
        .where("problem is not null")
    )


def daily_revenue_reconciliation(measures: DataFrame, outflow: DataFrame) -> DataFrame:
    """Compare daily order revenue with ledger revenue at catalogue prices."""
    combined = union_by_name(
        measures.where("headers > 0").select("day", "net", "returns"),
        outflow.select("day", "kind", "revenue"),
    )
    gap_sql = "(ledger_sales - ledger_returns) - (order_sales - order_returns)"
    return (
        combined.where("day is not null")
        .groupBy("day")
        .agg(
            total("net", MONEY, "order_sales"),
            total("returns", MONEY, "order_returns"),
            total("revenue", MONEY, "ledger_sales", where=IS_SALE),
            total("revenue", MONEY, "ledger_returns", where=IS_RETURN),
        )
        .withColumns(
            {
                "gap": to_cents(gap_sql),
                "realisation": safe_ratio("order_sales", "ledger_sales"),
            }
        )
    )


def incremental_drift(stored: DataFrame, full_load: DataFrame) -> DataFrame:
    """Find keys whose quantity differs between an incrementally loaded outflow and a full load.

    Keys are ``stale`` if only in ``stored``, ``missed`` if only in ``full_load``, and otherwise
    ``changed``. The inputs are compared by key range from sorted files to avoid a shuffle. Outflow
    tables are already sorted this way, so ``stored`` is read in place; other layouts give the same
    result but are slower. Only ``full_load`` is materialised, and is counted during the write.
    """
    expected = full_load.selectExpr(*OUTFLOW_KEY, "quantity as loaded")
    observation = Observation()
    combined = union_by_name(
        stored.selectExpr(*OUTFLOW_KEY, "quantity as stored"),
        materialise_sorted(
            expected.observe(observation, F.expr("count(*) as n_rows")), OUTFLOW_KEY
        ),
    )
    drift_sql = """
        case when full_quantity is null then 'stale'
             when stored_quantity is null then 'missed'
             when stored_quantity <> full_quantity then 'changed' end"""

    def detect_drift(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*OUTFLOW_KEY)
            .agg(
                F.expr("max(stored) as stored_quantity"),
                F.expr("max(loaded) as full_quantity"),
            )
            .withColumn("drift", F.expr(drift_sql))
            .where("drift is not null")
        )

    ranges = key_ranges(
        combined, OUTFLOW_KEY, stored.count() + observation.get["n_rows"]
    )
    return (
        concat_partitions(list(map(detect_drift, ranges)))
        if ranges
        else detect_drift(combined)
    )
