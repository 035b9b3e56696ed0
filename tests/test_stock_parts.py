"""Tests for the partial stock aggregation over each input split of the ledger."""

from tests.support import assert_rows, erp_table
from tillstock.reports.stock import compute_stock_partials
from tillstock.sources import ParquetSource


def test_partial_aggregation_has_no_redundant_columns(spark, messy_dir):
    partials = compute_stock_partials(ParquetSource(spark, messy_dir).read("kardex"))
    columns = (
        partials._jdf.queryExecution().optimizedPlan().child().schema().fieldNames()
    )
    keys = "variant posted_under can_be_superseded"
    measures = "seq day delta flags"
    attributes = "store description colour size user_name time_of_day"
    assert sorted(columns) == sorted(f"{keys} {measures} {attributes}".split())


def test_packed_flags_are_counted_separately(spark):
    ledger = erp_table(
        spark,
        "kardex",
        "seq historico codigo_produto cod_grade qtde_entrada",
        (1, "INCLUSÃO DE GRADE", "P", None, 2),
        (2, "BALANÇO", "P", "V", 5),
        (3, None, "P", "V", 3),
    )
    expected = [
        ("P_UNICO", "P", 2, True, 0, 1),
        (None, None, 5, False, 1, 0),
        ("V", "P", 3, False, 0, 0),
    ]
    columns = "variant product delta opens_variant stock_counts filled_keys"
    assert_rows(compute_stock_partials(ledger), columns, expected)
