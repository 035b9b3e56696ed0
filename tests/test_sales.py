"""Tests for the sales report, using one week of data small enough to verify by hand."""

import pytest

from tests import samples
from tests.support import assert_rows, erp_table, collect_rows
from tillstock.reports import sales, sellers


@pytest.fixture
def week(spark):
    orders = samples.orders(spark)
    cash_entries = samples.sample_cash_entries(spark)
    return sales.sales_measures(orders, cash_entries, "2025-01-06", "2025-01-13")


def test_daily_detail_includes_discounts_for_all_statuses_and_days_without_sales(week):
    assert_rows(
        sales.daily_detail(week),
        None,
        [
            ("2025-01-06", "Segunda-feira", 305, 5, 2, 61, 152.5, 13, 6, 312, 28, 40),
            ("2025-01-07", "Terça-feira", 0, 0, 0, 0, 0, 7, 0, 7, 20, 0),
            ("2025-01-13", "Segunda-feira", 55, 1, 1, 55, 55, 0, 0, 55, 10, 0),
        ],
    )


def test_weekday_summary_includes_all_weekdays_and_derives_averages_from_totals(week):
    assert_rows(
        sales.weekday_summary(week),
        "position net items orders avg_item avg_order gross",
        [(0, 360, 6, 3, 60, 120, 367), (1, 0, 0, 0, 0, 0, 7)]
        + [(position, 0, 0, 0, 0, 0, 0) for position in range(2, 7)],
    )


def test_return_totals_use_surcharge_from_sales_orders(week):
    assert collect_rows(sales.period_totals(week)) == [
        (0, "Total Bruto", 374, 60, 314),
        (1, "Descontos", 20, 3, 17),
        (2, "Acréscimos", 6, 5, 1),
        (3, "Total Líquido", 360, 62, 298),
    ]


def test_surcharge_status_is_configurable(spark):
    measures = sales.order_measures(
        samples.orders(spark), surcharge_status="TROCA_MERC"
    )
    assert collect_rows(sales.sum_returns(measures)) == [(3, 60, 3, 1, 58)]


def test_payment_split_excludes_credit_on_days_without_orders(week):
    assert collect_rows(sales.payment_split(week)) == [
        (0, "Vendas à Vista", 320, 62, 258),
        (1, "Vendas a Prazo", 0, 0, 0),
        (2, "Crédito Cliente", 40, 0, 40),
    ]
    assert collect_rows(sales.find_unreported_credit(week)) == [("2025-01-08", 70)]


def test_counts_orders_and_returns(week):
    counters = collect_rows(sales.order_counters(week), "metric total")
    assert counters == [("Total de Pedidos", 3), ("Total de Devoluções", 3)]


def test_excludes_sellers_and_seller_days_with_only_returns(week):
    assert collect_rows(sellers.seller_ranking(week)) == [
        ("Ana", 257),
        ("Sem Vendedor", 55),
    ]
    expected = [("2025-01-06", "Ana", 277), ("2025-01-13", "Sem Vendedor", 55)]
    assert_rows(sellers.seller_daily(week), None, expected)


def test_null_date_is_included_in_totals_but_not_in_weekday_summary(spark):
    measures = sales.sales_measures(
        erp_table(spark, "pedidos", "situacao valor_final", ("VENDA SEPD", 10)),
        erp_table(spark, "movcaixa", "documento valor_aprazo", ("VENDA", 25)),
    )
    assert collect_rows(sales.daily_detail(measures), "day weekday net credit") == [
        (None, None, 10, 25)
    ]
    assert collect_rows(sales.weekday_summary(measures), "net") == [(0,)] * 7
    assert collect_rows(sales.payment_split(measures), "sales") == [(-15,), (0,), (25,)]


def test_discount_outliers_require_minimum_days_and_strictly_exceed_threshold(spark):
    discounts = {"Ana": [1] * 17 + [-0.01, 15.99, 16.03], "Bia": [1] * 18 + [200]}
    rows = [
        (f"2025-01-{day:02}", "VENDA SEPD", seller, 300, discount)
        for seller, daily_discounts in discounts.items()
        for day, discount in enumerate(daily_discounts, start=1)
    ]
    columns = "data_venda situacao nome_vendedor vl_bruto desconto_total"
    outliers = sellers.find_seller_discount_outliers(
        erp_table(spark, "pedidos", columns, *rows)
    )
    assert collect_rows(outliers) == [("Ana", "2025-01-20", 534, 33, 0)]
