"""Store-level stock accounting: monthly roll-forward and stock count variance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.functions.aggregates import total
from tillstock.functions.dates import month_start
from tillstock.functions.numbers import QUANTITY
from tillstock.operators.running import running_sum, with_running_aggregates
from tillstock.reports import stock
from tillstock.reports.catalogue import (
    enrich_with_product,
    deduplicate_products,
    rename_product_columns,
)
from tillstock.reports.ledger import normalise_ledger
from tillstock.vocabulary import STATEMENT_LINES

_VALUE = "decimal(37,7)"
_MEASURES = {"units": QUANTITY, "value": _VALUE}


def stock_roll_forward(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Compute opening stock, movements by type and closing stock per store and active month.

    Units and their value at current cost are signed and not floored at 0, so the lines reconcile.
    Each movement is assigned to the first statement line with a keyword found in its reason.
    Undated movements sort first.
    """
    when_clauses = " ".join(
        f"when contains(reason, '{keyword}') then '{line}'"
        for line, keywords in STATEMENT_LINES.items()
        for keyword in keywords
    )
    lines = [*STATEMENT_LINES, "other"]
    movements_df = stock.stock_movements(
        ledger, ["store", "day", f"case {when_clauses} else 'other' end line"]
    )
    product_totals_df = movements_df.groupBy(
        "store", month_start(), "line", "product"
    ).agg(total("delta", QUANTITY, "units"))
    costs_df = deduplicate_products(rename_product_columns(products), "unit_cost")
    valued_df = enrich_with_product(product_totals_df, costs_df).selectExpr(
        "*", "units * unit_cost as value"
    )
    monthly_df = valued_df.groupBy("store", "month_start").agg(
        *[total(measure, data_type) for measure, data_type in _MEASURES.items()],
        *[
            total(measure, data_type, f"{line}_{measure}", where=f"line = '{line}'")
            for line in lines
            for measure, data_type in _MEASURES.items()
        ],
    )
    # Each store's window partition has one row per month.
    for measure, data_type in _MEASURES.items():
        running_total_sql = (
            f"sum({measure}) over (partition by store order by month_start nulls first)"
        )
        monthly_df = monthly_df.selectExpr(
            "*", f"cast({running_total_sql} as {data_type}) as closing_{measure}"
        )
        monthly_df = monthly_df.selectExpr(
            "*", f"cast(closing_{measure} - {measure} as {data_type}) opening_{measure}"
        )
    stack_rows = [
        f"'{line}', {line}_units, {line}_value"
        for line in ["opening", *lines, "closing"]
    ]
    unpivot_sql = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) as (line, units, cost_value)"
    return monthly_df.where("month_start is not null").selectExpr(
        "store", "month_start", unpivot_sql
    )


def stock_count_variance(ledger: DataFrame) -> DataFrame:
    """Compare the latest stock count per store, variant and day with the book stock at that time.

    Book stock includes undated movements, earlier days and same-day movements up to the count.
    Counts never reset it, so ``variance`` is cumulative and ``new_variance`` is the change since
    the previous count.
    """
    is_valid_count = "is_stock_count and day is not null and units_in is not null"
    entries_df = (
        normalise_ledger(ledger)
        .where(f"{is_valid_count} or {stock.AFFECTS_STOCK}")
        .selectExpr(
            *stock.MOVEMENT_COLUMNS,
            "if(is_stock_count, units_in, null) as counted",
            f"if(is_stock_count, null, {stock.DELTA}) as delta",
            *[
                f"{flag} and not is_stock_count as {flag}"
                for flag in ("opens_product", "opens_variant")
            ],
        )
    )
    store_entries_df = stock.drop_superseded_openings(entries_df).where(
        "store is not null"
    )
    store_entries_df = store_entries_df.drop(
        "product", "opens_product", "opens_variant"
    )
    balances_df = with_running_aggregates(
        store_entries_df,
        ["store", "variant"],
        ["day", "seq"],
        book=running_sum("delta"),
    )
    grouped_counts = balances_df.where("counted is not null").groupBy(
        "store", "variant", "day"
    )
    # Each (store, variant) window partition has one row per day.
    previous_variance_sql = (
        "lag(variance, 1, 0) over (partition by store, variant order by day)"
    )
    return (
        grouped_counts.agg(
            F.expr("max(seq) as seq"),
            F.expr("max_by(counted, seq) as counted"),
            F.expr(f"cast(max_by(book, seq) as {QUANTITY}) as book"),
        )
        .selectExpr("*", f"cast(counted - book as {QUANTITY}) as variance")
        .selectExpr(
            "*",
            f"cast(variance - {previous_variance_sql} as {QUANTITY}) as new_variance",
        )
    )
