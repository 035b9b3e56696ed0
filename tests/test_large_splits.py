"""Tests for per-task sort size when a ledger's input splits exceed the row limit for a task."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_frames_equal, erp_table
from tillstock.reports.outflow import outflow_by_variant
from tillstock.reports.stock import stock_by_variant
from tillstock.runtime import slices
from tillstock.runtime.scratch import materialise


@pytest.fixture(scope="module")
def ledger(spark):
    """Return 12,000 postings in one split, with some null products and withdrawal cancellations."""
    columns = "nome_usuario data_movimento qtde_saida"
    template_df = erp_table(spark, "kardex", columns, ("ANA", "2025-01-06", 1))
    column_exprs = {
        "seq": "id",
        "numero_pedido": "id div 10",
        "historico": "if(id % 100 = 0, 'CANC.', if(id % 7 = 0, 'RETIRADA', 'VENDA PDV'))",
        "codigo_produto": "string(nullif(id % 500, 1))",
        "cod_grade": "string(nullif(id % 1500, 1))",
    }
    df = spark.range(12_000).crossJoin(template_df)
    df = df.withColumns({name: F.expr(sql) for name, sql in column_exprs.items()})
    return materialise(df.drop("id").coalesce(1))


@pytest.mark.parametrize("report", [stock_by_variant, outflow_by_variant])
def test_large_split_is_sorted_in_bounded_partitions(ledger, monkeypatch, report):
    expected_df = report(ledger)
    task_row_counts = []
    original_key_ranges = slices.key_ranges

    def key_ranges_spy(stored_df, keys):
        task_row_counts.extend(
            file_df.count() for file_df in slices.split_by_file(stored_df)
        )
        return original_key_ranges(stored_df, keys)

    monkeypatch.setattr(slices, "key_ranges", key_ranges_spy)
    monkeypatch.setattr(slices, "LARGE_BYTES", 0)
    monkeypatch.setattr(slices, "ROWS_PER_TASK", 4000)
    assert_frames_equal(report(ledger), expected_df)
    assert max(task_row_counts) < 5000
