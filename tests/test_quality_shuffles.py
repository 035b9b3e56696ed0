"""Tests that data quality checks avoid shuffling the full ledger."""

from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    erp_table,
    executed_plan,
    plans_written_by,
    settings,
)
from tillstock.reports import quality


def test_only_postings_with_duplicate_hash_are_shuffled(spark, dest):
    template_df = erp_table(spark, "kardex", "historico", ("VENDA PDV",))
    id_columns = {"seq": F.col("id"), "numero_pedido": F.col("id") % 50_000}
    spark.range(50_002).crossJoin(template_df).withColumns(id_columns).drop(
        "id"
    ).write.parquet(dest)
    with settings(spark, autoBroadcastJoinThreshold=5000), plans_written_by(
        "parquet"
    ) as plans:
        duplicates_df = quality.duplicate_postings(spark.read.parquet(dest))
    (semi_join_plan,) = [plan for plan in plans if "LeftSemi" in plan]
    assert "Exchange hashpartitioning" not in semi_join_plan
    assert_rows(
        duplicates_df, "seq original_seq copy_number", [(50_000, 0, 2), (50_001, 1, 2)]
    )


def test_skewed_product_code_is_aggregated_before_shuffle(spark):
    codes = [("bag",)] * 50 + [("typo",), ("typo",), (None,)]
    ledger = erp_table(spark, "kardex", "codigo_produto", *codes)
    products = erp_table(
        spark, "produtos", "referencia", ("bag",), ("bag",), ("idle",), (None,)
    )
    unknown_df = quality.unknown_products(ledger, products)
    plan = executed_plan(unknown_df)
    assert "Join" not in plan and "HashAggregate" in plan.rpartition("Exchange")[2]
    assert_rows(unknown_df, None, [("typo",)])
