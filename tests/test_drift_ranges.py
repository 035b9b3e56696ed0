"""Tests for drift detection between two large outflow datasets."""

from tests.support import assert_rows, executed_plan, plans_written_by, settings
from tillstock.jobs.outflow_refresh import OutflowStore
from tillstock.reports.reconciliation import incremental_drift


def outflow(spark, start: int, end: int, quantity_expr: str):
    return spark.range(start, end).selectExpr(
        "if(id % 2 = 0, 'bag', string(id)) as variant",
        "date'2025-01-06' as day",
        "string(id) as user_name",
        "'VENDA' as kind",
        f"cast({quantity_expr} as decimal(18, 3)) as quantity",
    )


def test_large_outflows_are_compared_without_shuffle(spark):
    stored_df = outflow(spark, 0, 30_000, "0")
    drift_df = incremental_drift(
        stored_df.union(stored_df), outflow(spark, 1, 30_001, "int(id = 777)")
    )
    assert "Exchange" not in executed_plan(drift_df)
    expected = [
        ("0", 0, None, "stale"),
        ("777", 0, 1, "changed"),
        ("30000", None, 0, "missed"),
    ]
    assert_rows(drift_df, "user_name stored_quantity full_quantity drift", expected)


def test_stored_table_is_compared_without_copying(spark, dest):
    store = OutflowStore(spark, dest)
    store.table.replace_unless_empty(outflow(spark, 0, 30_000, "0"))
    with settings(spark, maxMetadataStringLength=2000), plans_written_by(
        "parquet"
    ) as plans:
        drift_df = incremental_drift(store.read(), outflow(spark, 1, 30_000, "0"))
    assert plans and not any(store.table.path in plan for plan in plans)
    assert "Exchange" not in executed_plan(drift_df)
    assert_rows(drift_df, "user_name drift", [("0", "stale")])


def test_drift_handles_null_keys_duplicates_and_empty_inputs(spark, dest):
    def null_key_outflow(start: int, end: int, quantity_expr: str):
        return outflow(spark, start, end, quantity_expr).replace(
            ["bag", "0", "1"], None
        )

    store = OutflowStore(spark, dest)
    full_df = null_key_outflow(0, 30_000, "int(id < 2)")
    assert incremental_drift(store.read(), full_df.limit(0)).isEmpty()
    assert (
        incremental_drift(store.read(), full_df).where("drift = 'missed'").count()
        == 29_999
    )
    store.table.replace_unless_empty(
        null_key_outflow(0, 30_000, "0").union(null_key_outflow(0, 9, "0"))
    )
    expected = [(None, None, "changed")]
    assert_rows(
        incremental_drift(store.read(), full_df), "variant user_name drift", expected
    )
