"""Combined stock and outflow movements, for reports that compare the two."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstock.functions.aggregates import first_known, total
from tillstock.functions.numbers import QUANTITY
from tillstock.operators.joins import union_by_name
from tillstock.reports import outflow, stock
from tillstock.reports.ledger import normalise_ledger
from tillstock.runtime.scratch import materialise
from tillstock.vocabulary import SALE

IS_STOCK = "kind is null"


def all_movements(ledger: DataFrame, *columns: str) -> DataFrame:
    """Union stock movements (``delta``) with outflow movements (``kind`` and ``quantity``).

    Stock movements have a null ``kind``, and a posting that qualifies as both appears twice. Rows
    include ``variant``, ``product`` and the given ``columns``. The first scan materialises the few
    postings that need a join in either report; the second reads the rest for both reports at once.
    """
    required_columns = [
        "variant",
        "product",
        *columns,
        *outflow.RULE_COLUMNS,
        "opens_product",
        "opens_variant",
    ]
    delta = f"if({stock.AFFECTS_STOCK}, {stock.DELTA}, null) as delta"
    postings = normalise_ledger(ledger).selectExpr(
        *dict.fromkeys(required_columns), delta
    )
    needs_join = (
        f"({outflow.IS_CANCELLATION_RELATED} or opens_product or opens_variant)"
    )
    join_input = materialise(postings.where(needs_join))

    stock_postings = join_input.where("delta is not null")
    passthrough_movements = (
        postings.where(f"not {needs_join}")
        .selectExpr("*", f"explode(array(null, '{SALE}')) as kind")
        .where(f"if({IS_STOCK}, delta is not null, is_till_sale)")
        .withColumn("delta", F.expr(f"if({IS_STOCK}, delta, null)"))
        .withColumn("quantity", F.expr(f"if({IS_STOCK}, null, zeroifnull(units_out))"))
    )
    return union_by_name(
        passthrough_movements,
        stock.drop_superseded_openings(stock_postings, openings=stock_postings),
        outflow.till_sales(join_input),
        outflow.exclude_cancelled(
            outflow.voidable_movements(join_input),
            outflow.cancelled_order_numbers(join_input),
        ),
    ).select("variant", "product", *columns, "delta", "kind", "quantity")


def outflow_grouping_key(column: str) -> Column:
    """Return a grouping key that is ``column`` for outflow rows and null for stock rows."""
    return F.expr(f"if({IS_STOCK}, null, {column})")


def aggregate_movements(movements: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate :func:`all_movements` to the grain of each report, adding any ``extra_aggs``.

    Stock has a ``balance`` per variant, and outflow has a ``quantity`` per variant, day, user and
    kind. Each group keeps its first non-null ``product``.
    """
    day, user = (
        outflow_grouping_key(column).alias(column) for column in ("day", "user_name")
    )
    return (
        movements.where(f"{IS_STOCK} or day is not null and user_name is not null")
        .groupBy("variant", "kind", day, user)
        .agg(
            stock.floored_balance(),
            total("quantity", QUANTITY),
            first_known("product"),
            *extra_aggs,
        )
    )
