"""Sales report: revenue, returns and customer credit by day, weekday and payment type.

Every section aggregates the same additive *measures*. :func:`sales_measures` computes them per
order and cash entry, and :func:`sum_measures` preserves the measure columns, so a section can be
computed from raw rows, a stored summary or a stream.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock import vocabulary as words
from tillstock.functions.aggregates import total
from tillstock.functions.dates import day_key, weekday_name
from tillstock.functions.numbers import COUNT, MONEY, QUANTITY, safe_ratio, to_cents
from tillstock.functions.text import code_text, seller_label
from tillstock.operators.filters import filter_period
from tillstock.operators.joins import union_by_name

MEASURES = {
    "headers": COUNT,
    "orders": COUNT,
    "net": MONEY,
    "items": QUANTITY,
    "discount": MONEY,
    "surcharge": MONEY,
    "return_orders": COUNT,
    "returns": MONEY,
    "return_gross": MONEY,
    "return_discount": MONEY,
    "return_surcharge": MONEY,
    "credit": MONEY,
}

# Source columns the measures require, excluding the date, as (key columns, amount columns).
ORDER_INPUTS = (
    ("situacao", "nome_vendedor"),
    (
        "valor_final",
        "vl_bruto",
        "desconto_total",
        "outras_despesas",
        "quant_transp",
        "pseq_item",
    ),
)
CASH_INPUTS = ("documento",), ("valor_aprazo",)

DETAIL_COLUMNS = (
    "day weekday net items orders avg_item avg_order discount surcharge gross returns credit"
).split()

_GROSS = "net + discount - surcharge"
_RETURN_NET = "return_gross - return_discount + return_surcharge"


def classify_orders(orders: DataFrame) -> DataFrame:
    """Add the ``day``, ``seller``, ``status``, ``is_sale`` and ``is_return`` columns."""
    status = code_text("situacao")
    return orders.withColumns(
        {
            "day": day_key("data_venda"),
            "seller": seller_label("nome_vendedor"),
            "status": status,
            "is_sale": status.isin(*words.SALE_STATUSES),
            "is_return": status == words.RETURN_STATUS,
        }
    )


def order_measures(
    orders: DataFrame, surcharge_status: str = words.SALES_ORDER
) -> DataFrame:
    """Compute measures for each order, or for each pre-aggregated group of ``n_rows`` orders.

    Discounts and surcharges are included regardless of status. By the report's convention, the
    return surcharge comes from orders with ``surcharge_status``.
    """
    item_count = f"if(status = '{words.PICKED_SALE}', quant_transp, pseq_item)"
    order_count = "n_rows" if "n_rows" in orders.columns else "1"
    has_surcharge_status = F.col("status") == surcharge_status
    return (
        classify_orders(orders)
        .withColumn("carries_surcharge", has_surcharge_status)
        .selectExpr(
            "day",
            "seller",
            f"{order_count} as headers",
            f"if(is_sale, {order_count}, 0) as orders",
            "if(is_sale, valor_final, null) as net",
            f"if(is_sale, {item_count}, null) as items",
            "desconto_total as discount",
            "outras_despesas as surcharge",
            f"if(is_return, {order_count}, 0) as return_orders",
            "if(is_return, valor_final, null) as returns",
            "if(is_return, vl_bruto, null) as return_gross",
            "if(is_return, desconto_total, null) as return_discount",
            "if(carries_surcharge, outras_despesas, null) as return_surcharge",
        )
    )


def credit_measures(cash: DataFrame) -> DataFrame:
    """Return the day and customer credit of each cash entry that belongs to a sale."""
    sale_entries = cash.where(code_text("documento") == words.SALE_DOCUMENT)
    return sale_entries.select(day_key("data_hora"), "valor_aprazo").toDF(
        "day", "credit"
    )


def sales_measures(
    orders: DataFrame,
    cash: DataFrame | None = None,
    start: date | str | None = None,
    end: date | str | None = None,
) -> DataFrame:
    """Compute measures for the orders and optional cash entries in a date range."""
    measures = order_measures(filter_period(orders, "data_venda", start, end))
    if cash is None:
        return measures
    return union_by_name(
        measures, credit_measures(filter_period(cash, "data_hora", start, end))
    )


def sum_measures(measures: DataFrame, *keys: str) -> DataFrame:
    """Sum the available measures by ``keys``, or return one grand total row if none are given."""
    measure_columns = [column for column in measures.columns if column in MEASURES]
    return measures.groupBy(*keys).agg(
        *[total(name, MEASURES[name]) for name in measure_columns]
    )


def get_daily_totals(measures: DataFrame) -> DataFrame:
    """Sum measures by day. Days without orders are dropped, even if they have credit."""
    return sum_measures(measures, "day").where("headers > 0")


def add_derived_metrics(totals: DataFrame) -> DataFrame:
    """Add gross and average metrics, which are derived from totals and never summed themselves."""
    return totals.withColumns(
        {
            "gross": F.expr(f"cast({_GROSS} as {MONEY})"),
            "avg_item": safe_ratio("net", "items"),
            "avg_order": safe_ratio("net", "orders"),
        }
    )


def daily_detail(measures: DataFrame) -> DataFrame:
    """Report sales, items, discounts, returns and credit per order day, without netting returns."""
    daily_totals = add_derived_metrics(get_daily_totals(measures))
    return daily_totals.withColumn(
        "weekday", weekday_name(F.weekday("day"))
    ).selectExpr(*DETAIL_COLUMNS)


def find_unreported_credit(measures: DataFrame) -> DataFrame:
    """Find days with customer credit but no orders. Every report section omits this credit."""
    daily_totals = sum_measures(measures.select("day", "headers", "credit"), "day")
    return daily_totals.where("headers = 0 and credit <> 0").drop("headers")


def weekday_summary(measures: DataFrame) -> DataFrame:
    """Sum daily totals into exactly seven weekday rows (Monday = 0), excluding null dates."""
    daily_totals = (
        get_daily_totals(measures)
        .where("day is not null")
        .withColumn("position", F.weekday("day"))
    )
    weekday_spine = measures.sparkSession.range(7, numPartitions=1).selectExpr(
        "int(id) as position"
    )
    weekday_totals = add_derived_metrics(
        sum_measures(union_by_name(daily_totals, weekday_spine), "position")
    )
    return weekday_totals.withColumn("weekday", weekday_name("position")).selectExpr(
        *"position weekday net items orders discount surcharge returns credit".split(),
        *"avg_item avg_order gross".split(),
    )


def sum_returns(measures: DataFrame) -> DataFrame:
    """Summarise returns in one row: order count, gross, discount, surcharge and net."""
    return sum_measures(measures).selectExpr(
        "return_orders as orders",
        "return_gross as gross",
        "return_discount as discount",
        "return_surcharge as surcharge",
        f"cast({_RETURN_NET} as {MONEY}) as net",
    )


def period_totals(measures: DataFrame) -> DataFrame:
    """Compute gross, discount, surcharge and net totals for sales, returns and their difference."""
    amounts = [
        (_GROSS, "return_gross"),
        ("discount", "return_discount"),
        ("surcharge", "return_surcharge"),
        ("net", _RETURN_NET),
    ]
    return _unpivot_totals(sum_measures(measures), words.TOTAL_LINES, amounts)


def payment_split(measures: DataFrame) -> DataFrame:
    """Break down net sales into cash, instalments and customer credit.

    All non-credit sales and all returns are attributed to cash. The ERP records no instalments.
    """
    amounts = [("net - credit", _RETURN_NET), ("0", "0"), ("credit", "0")]
    return _unpivot_totals(
        sum_measures(get_daily_totals(measures)), words.PAYMENT_LINES, amounts
    )


def order_counters(measures: DataFrame) -> DataFrame:
    """Count sale orders and return orders, with one row for each count."""
    sales_label, returns_label = words.COUNTER_LINES
    counts = sum_measures(measures.select("orders", "return_orders"))
    stack_args = f"0, '{sales_label}', orders, 1, '{returns_label}', return_orders"
    return counts.selectExpr(f"stack(2, {stack_args}) as (position, metric, total)")


def _unpivot_totals(
    totals: DataFrame, labels: Sequence[str], amounts: Sequence[tuple[str, str]]
) -> DataFrame:
    """Unpivot a single totals row into labelled rows of sales, returns and net sales."""
    stack_args = ", ".join(
        f"{position}, '{label}', cast({sales} as {MONEY}), cast({returns} as {MONEY})"
        for position, (label, (sales, returns)) in enumerate(
            zip(labels, amounts, strict=True)
        )
    )
    unpivot_sql = (
        f"stack({len(labels)}, {stack_args}) as (position, line, sales, returns)"
    )
    return totals.selectExpr(unpivot_sql).withColumn(
        "net_sales", to_cents("sales - returns")
    )
