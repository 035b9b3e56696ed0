"""Edge-case tests for reports, using small synthetic inputs and hand-calculated results."""

from datetime import date, timedelta

import pytest
from pyarrow import parquet

from tests import samples
from tests.support import assert_rows, erp_table, collect_rows
from tillstock.plans.erp import YEAR_END
from tillstock.plans.index import all_plans
from tillstock.sources.schemas import CASH, CATALOGUE

SALE = "VENDA PDV"
RECEIPT = "ENTRADA NF"
RETURN = "DEVOLUÇÃO"
WITHDRAWAL = "RETIRADA"
POSTING_DEFAULTS = {
    "day": ("data_movimento", "2025-12-01"),
    "store": ("loja", 1),
    "product": ("codigo_produto", "P"),
    "variant": ("cod_grade", "V"),
    "colour": ("cod_grade_cor", "red"),
    "size": ("cod_grade_tamanho", "M"),
    "user": ("nome_usuario", "u1"),
    "order": ("numero_pedido", None),
    "posted": ("gravado_em", "2025-12-10 23:59:00"),
}


def make_posting(reason, units, **overrides):
    """Build a ledger row. Positive units are inbound and negative units are outbound."""
    values = [
        overrides.pop(name, default) for name, (_, default) in POSTING_DEFAULTS.items()
    ]
    assert not overrides
    return reason, max(units, 0), max(-units, 0), *values


def days_before_year_end(days):
    return str(YEAR_END - timedelta(days=days))


class QueryHarness:
    """Writes test tables to a folder and runs the predefined queries against them."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        for table in (*CATALOGUE, CASH):
            self.table(table)

    def table(self, name, columns="", *rows):
        self.store(name, erp_table(self.spark, name, columns, *rows))

    def store(self, name, df):
        parquet.write_table(df.toArrow(), self.folder / f"{name}.parquet")

    def ledger(self, *postings):
        columns = " ".join(column for column, _ in POSTING_DEFAULTS.values())
        rows_with_seq = [(seq, *row) for seq, row in enumerate(postings, 1)]
        self.table(
            "kardex", f"seq historico qtde_entrada qtde_saida {columns}", *rows_with_seq
        )

    def orders(self, *rows):
        self.table("pedidos", "data_venda situacao valor_final nome_vendedor", *rows)

    def run(self, name, **parameters):
        return all_plans()[name](self.spark, str(self.folder), **parameters)


@pytest.fixture
def shop(spark, tmp_path):
    return QueryHarness(spark, tmp_path)


@pytest.fixture
def priced(shop):
    """Add priced products: P and Q are shirts of the same brand; R has no group or brand."""
    products = [(1, "P", 4, 10, 1, 1), (2, "Q", 1, 7, 1, 1), (3, "R", 0, 5, None, None)]
    shop.table(
        "produtos", "codigo referencia preco_cust preco_vend grupo marca", *products
    )
    shop.table("grupos", "codigo nome_grupo", (1, "Shirts"))
    shop.table("marcas", "codigo nome_marca", (1, "Own"))
    return shop


def test_order_ledger_reconciliation(shop):
    shop.table(
        "produtos",
        "codigo referencia preco_vend",
        (1, "P", 10),
        (2, "Q", None),
        (3, "Q", 9),
    )
    headers = [
        (1, 10.01),
        (2, 10.02),
        (3, 9),
        (4, 5),
        (6, 5),
        (6, 5),
        (7, None),
        (None, 1),
    ]
    sales = [(*header, "VENDA SEPD") for header in headers]
    shop.table(
        "pedidos", "numero_pedido vl_bruto situacao", *sales, (5, 10, "CANCELADO")
    )
    postings = [make_posting(SALE, -1, order=order) for order in (1, 2, 5, 6, None)]
    shop.ledger(
        *postings,
        make_posting(SALE, -1, order=3, product="Q"),
        make_posting(RETURN, 1, order=4),
    )
    assert collect_rows(
        shop.run("order_ledger_reconciliation").orderBy("order_number")
    ) == [
        (2, 10.02, 10, "amount"),
        (3, 9, 0, "amount"),
        (4, 5, None, "no_ledger"),
        (5, None, 10, "no_order"),
        (7, 0, None, "no_ledger"),
    ]


def test_daily_revenue_reconciliation(priced):
    priced.orders(
        ("2025-12-01 10:00", "VENDA SEPD", 15, "Ana"),
        ("2025-12-01 11:00", "TROCA_MERC", 8, "Ana"),
        ("2025-12-02 10:00", "VENDA SEPD", 4, "Ana"),
        (None, "VENDA SEPD", 99, "Ana"),
    )
    priced.ledger(
        make_posting(SALE, -2),
        make_posting(RETURN, 1),
        make_posting(SALE, -3, day="2025-12-03"),
    )
    assert collect_rows(priced.run("daily_revenue_reconciliation").orderBy("day")) == [
        ("2025-12-01", 15, 8, 20, 10, 3, 0.75),
        ("2025-12-02", 4, 0, 0, 0, -4, 0),
        ("2025-12-03", 0, 0, 30, 0, 30, 0),
    ]


def test_sales_line_fact_allocates_cents_by_largest_remainder(priced):
    net_amounts = [(1, 1), (2, -0.05), (3, 0.1), (3, None)]
    priced.table(
        "pedidos",
        "numero_pedido valor_final situacao",
        *[(*row, "VENDA SEPD") for row in net_amounts],
    )
    lines = [
        (1, "P"),
        (1, "P"),
        (1, "P"),
        (2, "unknown"),
        (2, "unknown"),
        (3, "R"),
        (3, "P"),
        (4, "P"),
    ]
    priced.ledger(
        *[
            make_posting(SALE, -1, order=order, product=product)
            for order, product in lines
        ]
    )
    fact = priced.run("sales_line_fact").orderBy("seq")
    revenues = [0.34, 0.33, 0.33, -0.03, -0.02, 0.03, 0.07, None]
    profits = [-3.66, -3.67, -3.67, -0.03, -0.02, 0.03, -3.93, None]
    assert collect_rows(fact, "revenue profit") == list(
        zip(revenues, profits, strict=True)
    )


def test_sales_by_week_and_month(shop):
    net_by_day = {"2025-01-26": 1, "2025-01-27": 2, "2025-02-02": 4, "2025-04-01": 8}
    shop.orders(*[(day, "VENDA SEPD", net, "Ana") for day, net in net_by_day.items()])
    periods = shop.run("sales_by_week_and_month").orderBy("grain", "period_start")
    assert collect_rows(periods, "grain period_start net avg_order previous_net") == [
        ("month", "2025-01-01", 3, 1.5, None),
        ("month", "2025-02-01", 4, 4, 3),
        ("month", "2025-04-01", 8, 8, None),
        ("week", "2025-01-20", 1, 1, None),
        ("week", "2025-01-27", 6, 3, 1),
        ("week", "2025-03-31", 8, 8, None),
    ]


def test_rolling_sales(shop):
    shop.orders(
        ("2024-01-30", "VENDA SEPD", 5, "Ana"), ("2025-01-29", "CANCELADO", 9, "Ana")
    )
    series = [row[1:] for row in collect_rows(shop.run("rolling_sales").orderBy("day"))]
    assert len(series) == 366
    assert series[:3] == [(5, 5, 5, 5, None), (0, 5, 5, 5, None), (0, 5, 5, 0, None)]
    assert [series[day][1:3] for day in (6, 7, 27, 28)] == [
        (5, 5),
        (0, 5),
        (0, 5),
        (0, 0),
    ]
    assert [row[-1] for row in series[363:]] == [None, 5, 0]


def test_seller_monthly_rank(shop):
    sales = [
        ("01", 9, "Ana"),
        ("01", 5, "Bia"),
        ("01", 1, "Caio"),
        ("02", 2, "Caio"),
        ("03", 1, "Ana"),
    ]
    returns = [
        ("2025-01-31", "TROCA_MERC", 4, "Ana"),
        ("2025-02-01", "TROCA_MERC", 1, "Bia"),
    ]
    shop.orders(
        *[(f"2025-{month}-01", "VENDA SEPD", *rest) for month, *rest in sales], *returns
    )
    assert collect_rows(
        shop.run("seller_monthly_rank").orderBy("month_start", "seller")
    ) == [
        ("2025-01-01", "Ana", 5, 1, None),
        ("2025-01-01", "Bia", 5, 1, None),
        ("2025-01-01", "Caio", 1, 3, None),
        ("2025-02-01", "Caio", 2, 1, 3),
        ("2025-03-01", "Ana", 1, 1, None),
    ]


def test_stock_by_store_shows_negative_balance_hidden_by_chain_total(shop):
    shop.ledger(
        make_posting(RECEIPT, 5),
        make_posting(SALE, -2, store=None),
        make_posting(SALE, -1, variant="W"),
    )
    expected = [(1, "V", 5, 5, 3), (None, "V", -2, 0, 3), (1, "W", -1, 0, 0)]
    assert_rows(shop.run("stock_by_store"), None, expected)


def test_stock_history_carries_negative_balance_and_orders_late_postings_by_day(shop):
    shop.ledger(
        make_posting(RECEIPT, 4, day="2025-11-30"),
        make_posting(SALE, -5, day="2025-09-05"),
        make_posting(RECEIPT, 2, day="2025-09-01"),
        make_posting(RECEIPT, 1, day=None),
        make_posting(SALE, -1, day="2025-12-01"),
    )
    balances = shop.run("running_stock_balance")
    assert_rows(
        balances, "seq running_balance", [(4, 1), (3, 3), (2, -2), (1, 2), (5, 1)]
    )
    month_ends = shop.run("month_end_stock", start=date(2025, 8, 1)).orderBy(
        "month_end"
    )
    assert collect_rows(month_ends, "month_delta balance") == [
        (0, 1),
        (-3, 0),
        (0, 0),
        (4, 2),
        (-1, 1),
    ]
    expected_stockouts = [
        ("V", "2025-09-05", "2025-11-30", 86),
        ("V", "2025-12-01", None, None),
    ]
    assert_rows(shop.run("stockout_spells"), None, expected_stockouts)


def test_stock_cover_uses_exact_90_day_window(shop):
    sales = [
        make_posting(SALE, -3, day=days_before_year_end(age), user=None)
        for age in (-1, 0, 89, 90)
    ]
    shop.ledger(
        make_posting(RECEIPT, 22),
        *sales,
        make_posting(RETURN, 2),
        make_posting(RETURN, 1, variant="W"),
    )
    assert_rows(
        shop.run("stock_cover"), None, [("V", 12, 4, 270, 0.25), ("W", 1, -1, None, 0)]
    )


def test_dead_stock(priced):
    priced.ledger(
        *[make_posting(RECEIPT, 3, variant=variant) for variant in "ABCD"],
        make_posting(SALE, -1, variant="A", day="2025-06-30"),
        make_posting(SALE, -1, variant="B", day="2025-07-01"),
        make_posting(SALE, 0, variant="C"),
        make_posting(SALE, -3, variant="D", day="2025-01-01"),
    )
    expected = [("A", 2, 8, "2025-06-30", 184), ("C", 3, 12, None, None)]
    assert_rows(
        priced.run("dead_stock"),
        "variant balance cost_value last_sale_day idle_days",
        expected,
    )


def test_stock_ageing_bucket_boundaries_and_fifo_depletion(shop):
    units_by_age = {-1: 1, 30: 2, 31: 4, 90: 8, 91: 16, 180: 32, 181: 64}
    receipts = [
        make_posting(RECEIPT, units, day=days_before_year_end(age), variant=variant)
        for age, units in units_by_age.items()
        for variant in "VW"
    ]
    shop.ledger(
        *receipts,
        make_posting(RECEIPT, 128, day=None),
        make_posting(SALE, -122, variant="W"),
    )
    assert_rows(
        shop.run("stock_ageing"),
        None,
        [("V", 255, 3, 12, 48, 192), ("W", 5, 3, 2, 0, 0)],
    )


def test_broken_size_runs(shop):
    red_variants = [
        ("A", "M", 2),
        ("B", "M", -1),
        ("C", "2", -1),
        ("D", "10", -1),
        ("E", None, 7),
    ]
    postings = [
        make_posting(None, units, variant=variant, size=size)
        for variant, size, units in red_variants
    ]
    shop.ledger(
        *postings,
        make_posting(RECEIPT, 1, colour="blue"),
        make_posting(SALE, -1, colour="tan", variant="W"),
    )
    assert collect_rows(shop.run("broken_size_grids")) == [
        ("P", "red", 3, 1, "10,2", 2)
    ]


def test_stock_reconciliation(shop):
    products = [
        (1, "P", 100, 199),
        (2, "Q", 100, 100),
        (3, "Q", 100, 98.9),
        (4, "R", 0, 5),
    ]
    shop.table("produtos", "codigo referencia preco_cust vr_estoque_total", *products)
    shop.ledger(
        *[
            make_posting(RECEIPT, 2, product=product, variant=product)
            for product in "PQS"
        ]
    )
    assert collect_rows(shop.run("stock_reconciliation").orderBy("product")) == [
        ("P", 2, 1.99, 0.01, "agrees"),
        ("Q", 2, 1.989, 0.011, "differs"),
        ("R", 0, None, None, "no_quantity"),
        ("S", 2, None, None, "not_in_catalogue"),
    ]


def test_sell_through_attributes_duplicate_product_to_first_batch_only(shop):
    products = [
        (2, "P", "Saia ESTOQUE", 7),
        (1, "P", "Saia 24XX", 5),
        (3, "Q", "Meia 24XX", None),
    ]
    shop.table("produtos", "codigo referencia nome vr_estoque_total", *products)
    unmatched_sale = make_posting(SALE, -4, product="unknown")
    shop.ledger(
        make_posting(RECEIPT, 12),
        make_posting(SALE, -3, day=None),
        make_posting(RETURN, 1),
        unmatched_sale,
    )
    expected = [
        ("COMPRA", "PEDIDO 24XX", 2, 5, 2, 6, 0.25),
        ("ESTOQUE", None, 1, 7, 0, 0, 0),
    ]
    assert_rows(shop.run("purchase_batch_sell_through"), None, expected)


def test_stock_turnover_averages_twelve_month_end_valuations(priced):
    sales = [
        make_posting(SALE, -2, day=day)
        for day in ("2024-12-31", "2025-07-01", "2026-01-01")
    ]
    priced.ledger(make_posting(RECEIPT, 7, day="2024-05-01"), *sales)
    assert collect_rows(priced.run("stock_turnover")) == [
        ("Shirts", "Own", 16, 8, 12, 0.5, 0.75)
    ]


def test_stock_roll_forward(priced):
    priced.ledger(
        make_posting(RECEIPT, 10, day=None),
        make_posting("CANC. RETIRADA", 1),
        make_posting("DEVOLUCAO VENDA PDV", 2),
        make_posting(WITHDRAWAL, -20, product="Q"),
        make_posting(None, -1),
    )
    totals_by_line = {
        line: row
        for line, *row in collect_rows(
            priced.run("stock_roll_forward"), "line units cost_value"
        )
    }
    assert totals_by_line == {
        "opening": [10, 40],
        "cancellations": [1, 4],
        "returns": [2, 8],
        "sales": [-20, -20],
        "transfers": [0, 0],
        "receipts": [0, 0],
        "other": [-1, -4],
        "closing": [-8, 28],
    }


def test_stock_count_variance(shop):
    shop.ledger(
        make_posting("BALANÇO", 99),
        make_posting(RECEIPT, 5),
        make_posting("BALANÇO", 6),
        make_posting(SALE, -2),
        make_posting("BALANÇO", 0, day="2025-12-02"),
        make_posting(RECEIPT, 2, day="2025-11-01"),
        make_posting(RECEIPT, 50, store=2),
    )
    expected = [(3, 6, 7, -1, -1), (5, 0, 5, -5, -4)]
    assert_rows(
        shop.run("stock_count_variance"),
        "seq counted book variance new_variance",
        expected,
    )


def test_cancelled_orders_and_outflow_summary_on_sample_data(spark, shop):
    shop.store("kardex", samples.ledger(spark))
    shop.store("produtos", samples.sample_products(spark))
    expected = [(102, 1, "2025-01-09", 1), (None, 1, "2025-01-09", 1)]
    assert_rows(shop.run("cancelled_orders"), None, expected)
    expected_summary = (4, 2, 3, 1, 8, 3, 1, 68, 32, 36, 3 * 2.12 / 4, 2 * 2.12 / 4)
    assert collect_rows(shop.run("outflow_summary")) == [
        pytest.approx(expected_summary)
    ]


def test_margin_rollup_top_products_size_curve_and_return_rates(priced):
    priced.ledger(
        make_posting(SALE, -4),
        make_posting(RETURN, 1),
        make_posting(SALE, -3, product="Q", variant="W", size="02"),
        make_posting(RECEIPT, 5, product="Q", variant="W", size="02"),
        make_posting(RETURN, 1, product="R", variant="X", size=None),
    )
    shirt_totals = (6, 51, 15, 36, 3.4)
    null_group_totals = (-1, -5, 0, -5, 0)
    assert_rows(
        priced.run("margin_rollup"),
        "depth group_name brand units revenue cost profit margin_ratio",
        [
            (0, None, None, 5, 46, 15, 31, 46 / 15),
            *[
                (depth, "Shirts", "Own" if depth == 3 else None, *shirt_totals)
                for depth in (1, 2, 3)
            ],
            *[(depth, None, None, *null_group_totals) for depth in (1, 2, 3)],
        ],
    )
    top_products = priced.run("top_products_by_group", places=1)
    assert_rows(
        top_products,
        "group_name place product profit",
        [("Shirts", 1, "P", 18), (None, 1, "R", -5)],
    )
    expected_curve = [("M", 4, 0, 4 / 7, 0), ("02", 3, 2, 3 / 7, 1)]
    assert_rows(priced.run("size_curve").drop("group_name"), None, expected_curve)
    expected_rates = [
        ("M", 4, 1, 10, 0.25, 1 / 7),
        ("02", 3, 0, 0, 0, 1 / 7),
        (None, 0, 1, 5, None, None),
    ]
    assert_rows(priced.run("return_rates").drop("brand"), None, expected_rates)


@pytest.mark.parametrize(
    ("units", "classes"), [((80, 15, 3, 2), "ABCC"), ((79, 15, 3, 3), "AABC")]
)
def test_abc_classes_change_at_exactly_80_and_95_percent(shop, units, classes):
    shop.table(
        "produtos",
        "codigo referencia preco_vend",
        *[(ord(code), code, 1) for code in "PQRST"],
    )
    sales = [
        make_posting(SALE, -quantity, product=code, variant=code)
        for code, quantity in zip("PQRS", units)
    ]
    shop.ledger(*sales, make_posting(RETURN, 5, product="T", variant="T"))
    ranked = shop.run("abc_classes").orderBy("place")
    assert collect_rows(ranked, "product abc_class") == list(zip("PQRS", classes))


def test_kit_cost_and_availability(priced):
    components = [
        (10, 1, 2),
        (10, 11, 3),
        (11, 2, 1),
        (11, 1, 1),
        (12, 3, 1),
        (12, 1, 1),
    ]
    priced.table(
        "produtos_composicao", "codigo_kit codigo_componente quantidade", *components
    )
    priced.ledger(
        make_posting(RECEIPT, 12),
        make_posting(SALE, -2, variant="W"),
        make_posting(RECEIPT, 3, product="Q"),
    )
    expected = [(10, 2, 0, 23, 1), (11, 2, 0, 5, 3), (12, 2, 1, 4, 0)]
    assert_rows(priced.run("kit_cost_and_availability"), None, expected)


def test_late_posting_profile(shop):
    days = [None, *[f"2025-12-{10 - delay:02}" for delay in (-1, 0, 1, 2, 7, 8)]]
    shop.ledger(
        *[make_posting(SALE, -1, day=day) for day in days],
        make_posting(SALE, -1, day=None, store=None),
    )
    expected = [(1, 7, 1, 1, 1, 1, 2, 1, 8), (None, 1, 1, 0, 0, 0, 0, 0, None)]
    assert_rows(shop.run("late_posting_profile"), None, expected)


def test_misspelled_return_is_not_flagged_when_order_is_cancelled(shop):
    shop.ledger(
        make_posting("DEVOLUCAO", 1, order=1),
        make_posting("DEVOLUCAO", 2, order=2),
        make_posting("FORA DE ALCANCE", 0, order=2),
        make_posting("VENDA  PDV", -4, order=2),
        make_posting(RETURN, 8, order=3),
    )
    expected = [
        ("missed_return", 1, 1, 0),
        ("false_cancellation", 1, 0, 0),
        ("missed_sale", 1, 0, 4),
    ]
    assert_rows(
        shop.run("misread_reasons"), "finding row_count units_in units_out", expected
    )


def test_duplicate_postings_distinguishes_null_from_empty_string(shop):
    users = [None, "", None, "u1"]
    late_duplicate = make_posting(SALE, -1, user=None, posted="2025-12-11 08:00")
    shop.ledger(*[make_posting(SALE, -1, user=user) for user in users], late_duplicate)
    assert_rows(
        shop.run("duplicate_postings"),
        "seq original_seq copy_number",
        [(3, 1, 2), (5, 1, 3)],
    )


def test_catalogue_key_check(shop):
    products = [
        (1, "", 7, 1),
        (2, "", 7, None),
        (3, None, None, 1),
        (4, None, 1, 1),
        (5, " ", 1, 1),
    ]
    shop.table("produtos", "codigo referencia grupo marca", *products)
    shop.table("grupos", "codigo", (1,), (None,), (None,))
    shop.table("marcas", "codigo", (1,), (9,), (9,))
    expected = [
        ("repeated_reference", "", 2),
        ("unknown_group", "7", 2),
        ("repeated_brand", "9", 2),
    ]
    assert_rows(shop.run("catalogue_key_check"), None, expected)
