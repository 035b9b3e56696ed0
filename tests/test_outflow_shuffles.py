"""Tests for shuffle behaviour when building the outflow report from the ledger."""

from pyspark.sql import functions as F

from tests.support import erp_table, executed_plan, settings
from tillstock.reports import outflow


def withdrawals(spark):
    """Build a ledger of 20,000 orders for one variant by 1,000 users, the first two cancelled."""
    columns = "cod_grade data_movimento qtde_saida"
    template_df = erp_table(spark, "kardex", columns, ("bag", "2025-01-06", 1))
    return (
        spark.range(-2, 20_000)
        .crossJoin(template_df)
        .withColumns(
            {
                "seq": F.xxhash64("id"),
                "numero_pedido": F.expr("if(id < 0, id + 2, id)"),
                "historico": F.expr("if(id < 0, 'CANC.', 'RETIRADA')"),
                "nome_usuario": F.expr("string(id % 1000)"),
            }
        )
    )


def test_withdrawals_are_not_shuffled_when_cancellations_can_be_broadcast(spark):
    with settings(spark, autoBroadcastJoinThreshold=5000):
        movements = outflow.outflow_movements(withdrawals(spark))
        assert "Exchange hashpartitioning" not in executed_plan(movements)
    assert movements.count() == 19_998


def test_movements_are_range_partitioned_once_and_skewed_variant_is_split(spark):
    with settings(spark, adaptive_coalescePartitions_enabled=False):
        totals = outflow.outflow_totals(outflow.outflow_movements(withdrawals(spark)))
        downstream, _, upstream = executed_plan(totals).partition(
            "Exchange rangepartitioning"
        )
        assert (
            "Exchange" not in downstream
            and "Sort [" in upstream
            and "Aggregate" not in upstream
        )
        assert totals.select(F.spark_partition_id()).distinct().count() == 8
    assert tuple(totals.agg(F.count("*"), F.sum("quantity")).first()) == (1000, 19_998)


def test_cancellable_postings_are_stored_with_zstd_compression(spark):
    movements = outflow.outflow_movements(withdrawals(spark))
    zstd_files = [
        path for path in movements.inputFiles() if path.endswith(".zstd.parquet")
    ]
    assert zstd_files and spark.read.parquet(*zstd_files).count() == 20_002
