"""Units sold and returned per variant, day and user, valued at catalogue prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillstock.functions.aggregates import first_known, total
from tillstock.functions.numbers import (
    COUNT,
    MONEY,
    PRICE,
    QUANTITY,
    ratio_if_positive,
    round_double,
    to_cents,
)
from tillstock.operators.joins import null_safe_join
from tillstock.reports.catalogue import (
    enrich_by_file,
    enrich_with_product,
    price_or_zero,
)
from tillstock.reports.ledger import normalise_ledger
from tillstock.runtime.scratch import COMPRESSION_OPTIONS, materialise
from tillstock.runtime.slices import (
    subdivide_splits,
    is_large,
    observe_splits,
    summarise_ranges,
)
from tillstock.vocabulary import RETURN, SALE

OUTFLOW_KEY = ("variant", "day", "user_name", "kind")
OUTFLOW_SCHEMA = (
    "store bigint, day date, first_time string, user_name string, product string, variant string, "
    "description string, colour string, size string, unit string, group_name string, "
    f"subgroup string, brand string, quantity {QUANTITY}, unit_cost {PRICE}, unit_price {PRICE}, "
    f"markup double, revenue {MONEY}, cost {MONEY}, profit {MONEY}, margin_ratio double, "
    "kind string"
)
OUTFLOW_COLUMNS = [field.split()[0] for field in OUTFLOW_SCHEMA.split(", ")]

IS_SALE = f"kind = '{SALE}'"
IS_RETURN = f"kind = '{RETURN}'"
IS_POSITIVE_SALE = f"{IS_SALE} and quantity > 0"
HAS_KEY = "day is not null and user_name is not null"

# Summary metrics: distinct counts map to a column, and sums to a (SQL expression, type) pair.
DISTINCT_METRICS = {"variants": "variant", "days": "day", "users": "user_name"}
SUM_METRICS = {
    "row_count": ("1", COUNT),
    "units": ("quantity", QUANTITY),
    "sale_rows": (f"int({IS_SALE})", COUNT),
    "return_rows": (f"int({IS_RETURN})", COUNT),
}

IS_CANCELLATION_RELATED = "(is_cancellation or is_withdrawal or is_return)"

# Attributes aggregated by taking the first non-null value per outflow key.
FIRST_VALUES = ("store", "product", "description", "colour", "size", "time_of_day")
MOVEMENT_COLUMNS = (
    "seq",
    "store",
    "product",
    "variant",
    "day",
    "user_name",
    "order_number",
)
RULE_COLUMNS = (
    "order_number units_in units_out is_till_sale is_withdrawal is_return is_cancellation"
).split()


def _passthrough_columns(rows: DataFrame) -> list[str]:
    return [
        column
        for column in rows.columns
        if column in (*MOVEMENT_COLUMNS, *FIRST_VALUES)
    ]


def till_sales(rows: DataFrame) -> DataFrame:
    """Select till sales, which count even if their order is cancelled."""
    sales = rows.where("is_till_sale")
    return sales.selectExpr(
        *_passthrough_columns(rows),
        f"'{SALE}' as kind",
        "zeroifnull(units_out) as quantity",
    )


def voidable_movements(rows: DataFrame) -> DataFrame:
    """Select credit withdrawals and returns. A posting that qualifies as both appears twice."""
    is_credit_sale = "is_withdrawal and not is_till_sale"
    kinds = (
        f"array(if({is_credit_sale}, '{SALE}', null), if(is_return, '{RETURN}', null))"
    )
    quantity = f"zeroifnull(if({IS_SALE}, units_out, units_in)) as quantity"
    return (
        rows.where(f"{is_credit_sale} or is_return")
        .selectExpr("*", f"explode({kinds}) as kind")
        .where("kind is not null")
        .selectExpr(*_passthrough_columns(rows), "kind", quantity)
    )


def cancelled_order_numbers(rows: DataFrame) -> DataFrame:
    """Return the distinct cancelled order numbers, treating null as a single order number."""
    return rows.where("is_cancellation").selectExpr("order_number").distinct()


def exclude_cancelled(movements: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Drop movements whose order number appears in ``cancellations``."""
    return null_safe_join(movements, cancellations, ["order_number"], "left_anti")


def outflow_movements(
    ledger: DataFrame,
    columns: Sequence[str] = MOVEMENT_COLUMNS,
    split_stats: Observation | None = None,
) -> DataFrame:
    """Return non-voided sales and returns with ``kind``, ``quantity`` and the given ``columns``.

    The first scan materialises the few cancellations and voidable postings. Till sales, which make
    up most of the ledger, come from a second scan and bypass the join. Cancelled order numbers are
    also materialised so that, when small enough, they can be broadcast to avoid a shuffle. If
    given, ``split_stats`` collects input split metrics during the first scan.
    """

    def prepare_postings(df: DataFrame) -> DataFrame:
        return normalise_ledger(df).selectExpr(
            *dict.fromkeys([*columns, *RULE_COLUMNS])
        )

    first_scan = prepare_postings(
        ledger if split_stats is None else observe_splits(ledger, split_stats)
    )
    join_input = materialise(
        first_scan.where(IS_CANCELLATION_RELATED), options=COMPRESSION_OPTIONS
    )
    cancellations = materialise(cancelled_order_numbers(join_input))
    non_voided = exclude_cancelled(voidable_movements(join_input), cancellations)
    return till_sales(prepare_postings(ledger)).unionByName(non_voided)


def cancelled_orders(ledger: DataFrame) -> DataFrame:
    """Return the cancellation count, first cancellation day and voided row count per order."""
    return (
        normalise_ledger(ledger)
        .where(IS_CANCELLATION_RELATED)
        .groupBy("order_number")
        .agg(
            F.expr("count_if(is_cancellation) as cancel_rows"),
            F.expr("min(if(is_cancellation, day, null)) as first_cancel_day"),
            F.expr("count_if(not is_cancellation) as voided_rows"),
        )
        .where("cancel_rows > 0")
    )


def outflow_totals(movements: DataFrame) -> DataFrame:
    """Sum quantities per key, keeping the first non-null value of each attribute.

    Rows with a null day or user are dropped. Few movements share a key, so map-side aggregation
    would only widen the rows. They are sorted and range-partitioned by key instead. This clusters
    each variant's repeated strings so they compress well in this and later shuffles, while a
    high-volume variant is still spread across many tasks.
    """
    sorted_movements = movements.where(HAS_KEY).sortWithinPartitions(*OUTFLOW_KEY)
    return _aggregate_by_key(sorted_movements.repartitionByRange(*OUTFLOW_KEY))


def _aggregate_by_key(movements: DataFrame) -> DataFrame:
    attributes = [column for column in FIRST_VALUES if column in movements.columns]
    return (
        movements.groupBy(*OUTFLOW_KEY)
        .agg(total("quantity", QUANTITY), *map(first_known, attributes))
        .withColumnRenamed("time_of_day", "first_time")
    )


def add_profitability(outflow: DataFrame) -> DataFrame:
    """Add markup, margin ratio, and revenue, cost and profit to the cent. Returns stay positive."""
    has_unit_cost = "unit_cost" in outflow.columns
    markup = (
        ratio_if_positive("unit_price", "unit_cost", 0.0)
        if has_unit_cost
        else F.lit(0.0)
    )
    return outflow.withColumns(
        {
            "markup": round_double(markup, 2),
            "revenue": to_cents(f"quantity * {price_or_zero(outflow, 'unit_price')}"),
            "cost": to_cents(f"quantity * {price_or_zero(outflow, 'unit_cost')}"),
        }
    ).withColumns(
        {
            "profit": F.expr(f"cast(revenue - cost as {MONEY})"),
            "margin_ratio": round_double(ratio_if_positive("revenue", "cost", 0.0), 2),
        }
    )


def price_outflow(movements: DataFrame, dimension: DataFrame | None) -> DataFrame:
    """Aggregate movements by key, apply catalogue prices and select the report columns."""
    return _apply_pricing(enrich_with_product(outflow_totals(movements), dimension))


def _apply_pricing(enriched: DataFrame) -> DataFrame:
    priced = add_profitability(enriched)
    return priced.selectExpr(
        *[column for column in OUTFLOW_COLUMNS if column in priced.columns]
    )


def outflow_by_variant(
    ledger: DataFrame,
    dimension: DataFrame | None = None,
    attributes: Sequence[str] = FIRST_VALUES,
) -> DataFrame:
    """Build the outflow report with the given ledger ``attributes`` and any dimension attributes.

    For a large ledger, movements are aggregated from sorted files and the totals are priced file
    by file, so neither is shuffled and task sizes stay bounded.
    """
    columns = ["seq", "variant", "day", "user_name", *attributes]
    if not is_large(ledger):
        return price_outflow(outflow_movements(ledger, columns), dimension)
    split_stats = Observation()
    movements = outflow_movements(ledger, columns, split_stats)
    keyed_movements = subdivide_splits(movements.where(HAS_KEY), "variant", split_stats)
    totals = summarise_ranges(keyed_movements, OUTFLOW_KEY, _aggregate_by_key)
    return _apply_pricing(enrich_by_file(totals, dimension))


def count_distinct_keys(outflow: DataFrame, dimension: DataFrame | None) -> int:
    """Count the distinct keys in a report built with ``dimension``, without shuffling the keys.

    Each key has one product and fans out to one row per catalogue row for that product.
    """
    product_counts = outflow.groupBy("product").agg(F.expr("count(*) as n_rows"))
    enriched = enrich_with_product(product_counts, dimension)
    key_counts = enriched.groupBy("product").agg(
        F.expr("max(n_rows) div count(*) as n_keys")
    )
    return key_counts.agg(total("n_keys", COUNT)).first().n_keys


def net_total(column: str, data_type: str, name: str | None = None) -> Column:
    """Sum ``column`` over sales and subtract its sum over returns."""
    return total(f"if({IS_RETURN}, -{column}, {column})", data_type, name or column)


def money_aggregates() -> list[Column]:
    """Build aggregates for monetary totals and mean ratios. Returns are added, not subtracted."""
    return [
        *[total(amount, MONEY) for amount in ("revenue", "cost", "profit")],
        F.expr("avg(markup) as mean_markup"),
        F.expr("avg(margin_ratio) as mean_margin_ratio"),
    ]


def outflow_summary(outflow: DataFrame) -> DataFrame:
    """Summarise an outflow report in one row of metrics. Returns are added, not subtracted."""
    row_count, *sums = [total(*spec, name) for name, spec in SUM_METRICS.items()]
    distinct_counts = [
        F.count_distinct(column).alias(name)
        for name, column in DISTINCT_METRICS.items()
    ]
    return outflow.agg(row_count, *distinct_counts, *sums, *money_aggregates())
