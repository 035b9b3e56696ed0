"""Tests for stock, outflow and valuation reports on a ledger small enough to verify by hand."""

from datetime import date

import pytest

from tests import samples
from tests.support import (
    assert_rows,
    assert_frames_equal,
    erp_table,
    collect_rows,
    query_tables,
)
from tillstock.plans.erp import ErpSource
from tillstock.plans.extracts import decode_legacy_text
from tillstock.reports.catalogue import product_dimension, product_valuation
from tillstock.reports.outflow import outflow_by_variant, outflow_movements
from tillstock.reports.returns import return_to_sale_match
from tillstock.reports.stock import stock_by_variant
from tillstock.reports.stock_health import store_transfer_plan


@pytest.fixture
def ledger(spark):
    return samples.ledger(spark)


@pytest.fixture
def dimension(spark):
    return product_dimension(samples.sample_products(spark))


def test_stock_aggregates_across_stores_and_clamps_at_zero(ledger, dimension):
    assert_rows(
        stock_by_variant(ledger, dimension),
        "variant store balance cost_value retail_value last_user last_day",
        [
            ("A-P", 1, 7, 56, 119, "u1", "2025-01-09"),
            ("B_UNICO", 1, 4, 0, 20, "u2", "2025-01-07"),
            ("D-M", 1, 0, 0, 0, "u1", "2025-01-09"),
        ],
    )


def test_cancellations_void_withdrawals_but_not_pos_sales(ledger, dimension):
    assert_rows(
        outflow_by_variant(ledger, dimension),
        "variant day user_name kind store quantity markup revenue cost profit margin_ratio",
        [
            ("A-P", "2025-01-06", "u1", "VENDA", 2, 3, 2.12, 51, 24, 27, 2.12),
            ("A-P", "2025-01-07", "u1", "DEVOLUCAO", 1, 1, 2.12, 17, 8, 9, 2.12),
            ("A-P", "2025-01-07", "u1", "VENDA", 1, 0, 2.12, 0, 0, 0, 0),
            ("C_UNICO", "2025-01-09", "u1", "VENDA", 1, 4, 0, 0, 0, 0, 0),
        ],
    )


def test_valuation_lists_every_product(spark):
    assert_rows(
        product_valuation(samples.sample_products(spark)),
        "code quantity retail_value status level",
        [
            (1, 12.5, 212.5, "COMPRA", "PEDIDO 12X4"),
            (2, None, None, "ESTOQUE", None),
            (3, 3.333, 3333.33, None, None),
            (4, None, None, None, None),
        ],
    )


def test_missing_catalogue_omits_attributes_and_zeroes_amounts(ledger):
    stock_df = stock_by_variant(ledger)
    outflow_df = outflow_by_variant(ledger)
    attributes = {"unit", "unit_cost", "unit_price", "group_name", "subgroup", "brand"}
    assert attributes.isdisjoint(stock_df.columns + outflow_df.columns)
    assert set(collect_rows(stock_df, "cost_value retail_value")) == {(0, 0)}
    assert set(collect_rows(outflow_df, "markup revenue cost profit margin_ratio")) == {
        (0, 0, 0, 0, 0)
    }


def test_duplicate_lookup_keys_fan_out_and_null_keys_do_not_match(spark, ledger):
    brands_df = erp_table(
        spark, "marcas", "codigo nome_marca", (7, "M"), (7, "M"), (None, "none")
    )
    stock_df = stock_by_variant(
        ledger, product_dimension(samples.sample_products(spark), brands=brands_df)
    )
    assert "group_name" not in stock_df.columns
    expected = [("A-P", "M"), ("A-P", "M"), ("B_UNICO", None), ("D-M", None)]
    assert_rows(stock_df, "variant brand", expected)


@pytest.mark.parametrize("report", [stock_by_variant, outflow_by_variant])
def test_first_and_last_values_do_not_depend_on_partitioning(spark, messy_dir, report):
    df = ErpSource(spark, messy_dir).read("kardex")
    assert_frames_equal(report(df.repartition(7)), report(df.orderBy(df.seq.desc())))


def test_return_matching_excludes_self_and_sales_older_than_30_days(spark):
    ledger_df = erp_table(
        spark,
        "kardex",
        "seq loja data_movimento historico qtde_saida",
        (9, 1, "2025-01-01", "VENDA PDV", 1),
        (2, 1, "2025-01-31", "DEVOLUÇÃO", 0),
        (3, 1, "2025-02-01", "DEVOLUÇÃO VENDA PDV", 1),
        (4, 1, "2025-02-01", "DEVOLUÇÃO", 0),
        (5, 2, "2025-02-01", "DEVOLUÇÃO", 0),
    )
    matched_df = return_to_sale_match(outflow_movements(ledger_df))
    expected = [(2, 9, 30), (3, None, None), (4, 3, 0), (5, None, None)]
    assert_rows(matched_df, "return_seq sale_seq days_between", expected)


@pytest.mark.parametrize("tables", ["medium_dir", "messy_dir"])
def test_each_extract_uses_first_charset_that_decodes_all_rows(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    codecs = {
        "UTF8": "utf-8",
        "WIN1252": "cp1252",
        "ISO8859_1": "latin-1",
        "DOS850": "cp850",
    }
    rows_by_extract = {}
    for row in query_tables(
        data_dir, "from kardex_legado order by registro"
    ).to_pylist():
        rows_by_extract.setdefault(row["extracao"], []).append(list(row.values()))

    def try_decode_rows(rows, charset):
        def decode_value(raw):
            return None if raw is None else raw.decode(codecs[charset])

        try:
            return [(*row[:2], charset, *map(decode_value, row[3:])) for row in rows]
        except UnicodeDecodeError:
            return None

    expected = []
    for rows in rows_by_extract.values():
        candidates = [name for name in [rows[0][2], *codecs] if name in codecs]
        expected += next(
            filter(None, [try_decode_rows(rows, charset) for charset in candidates])
        )
    assert_rows(decode_legacy_text(spark, data_dir), None, expected)


def test_transfers_fill_largest_shortfalls_from_largest_surpluses_as_of_date(spark):
    receipts = [
        (store, "ENTRADA NF", units, 0) for store, units in {1: 5, 2: 3.5, 3: 1}.items()
    ]
    sales = [
        (store, "VENDA PDV", 0, units) for store, units in {4: 4, 5: 4, 6: 2.5}.items()
    ]
    ledger_df = erp_table(
        spark,
        "kardex",
        "seq data_movimento loja historico qtde_entrada qtde_saida",
        *[(seq, "2025-01-05", *row) for seq, row in enumerate(receipts + sales)],
        (9, "2025-01-10", 4, "ENTRADA NF", 50, 0),
    )
    transfers_df = store_transfer_plan(ledger_df, date(2025, 1, 9))
    assert_rows(
        transfers_df,
        "from_store to_store units",
        [(1, 4, 4), (1, 5, 1), (2, 5, 3), (3, 6, 1)],
    )
