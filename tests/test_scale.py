"""Tests for physical plan properties that affect scalability on a cluster."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import executed_plan, settings
from tillstock.plans.erp import ErpSource
from tillstock.plans.index import all_plans
from tillstock.reports import outflow, sales, stock
from tillstock.reports.catalogue import enrich_with_product
from tillstock.runtime import scratch


@pytest.fixture
def erp(spark, small_dir):
    return ErpSource(spark, small_dir)


def test_daily_detail_scans_each_table_once_with_pushdown_and_shuffles_once(spark, erp):
    with settings(spark, maxMetadataStringLength=2000):
        measures = sales.sales_measures(
            erp.read("pedidos"), erp.read("movcaixa"), "2025-01-01"
        )
        plan = executed_plan(sales.daily_detail(measures))
    assert plan.count("FileScan") == 2
    assert plan.count("Exchange hashpartitioning") == 1
    assert "GreaterThanOrEqual(data_venda,2025-01-01T00:00)" in plan
    assert "GreaterThanOrEqual(data_hora,2025-01-01T00:00)" in plan
    assert "nome_vendedor" not in plan


@pytest.fixture
def plans_of(spark, small_dir, monkeypatch):
    """Return a query runner that captures plans for writes, intermediate and final collects."""
    plans = []

    def record_plans(cls, method_name, get_df):
        original_method = getattr(cls, method_name)

        def wrapper(instance, *args, **kwargs):
            plans.append(get_df(instance)._jdf.queryExecution().sparkPlan().toString())
            return original_method(instance, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    record_plans(DataFrameWriter, "parquet", lambda writer: writer._df)
    record_plans(DataFrameWriter, "csv", lambda writer: writer._df)
    record_plans(type(spark.range(0)), "collect", lambda df: df)

    def run_query(name: str) -> str:
        with settings(spark, maxMetadataStringLength=2000):
            all_plans()[name](spark, small_dir).collect()
        return "\n".join(plans)

    return run_query


@pytest.mark.parametrize(
    "name", ["stock_ageing", "margin_rollup", "stock_summary", "ledger_audit"]
)
def test_reports_prune_unused_columns_and_avoid_python_udfs_and_cross_joins(
    plans_of, name
):
    plan = plans_of(name)
    assert "hora_movimento" not in plan
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


LEDGER_SCANS = {
    **dict.fromkeys(
        ["stock_by_variant", "stock_summary", "broken_size_grids", "misread_reasons"], 1
    ),
    **dict.fromkeys(
        ["stock_movements", "outflow_movements", "outflow_by_variant", "stock_cover"], 2
    ),
    **dict.fromkeys(
        ["dead_stock", "size_curve", "purchase_batch_sell_through", "stock_turnover"], 2
    ),
    **dict.fromkeys(
        ["store_transfer_plan", "replenishment_plan", "sales_line_fact"], 2
    ),
    **dict.fromkeys(["stock_roll_forward", "stock_count_variance"], 2),
}


@pytest.mark.parametrize(("name", "scans"), LEDGER_SCANS.items())
def test_ledger_is_scanned_at_most_twice(plans_of, name, scans):
    assert plans_of(name).count("kardex.parquet") == scans


@pytest.fixture
def cluster_like(spark):
    """Disable automatic broadcast joins and lower the AQE skew threshold to a few kilobytes."""
    with settings(
        spark,
        autoBroadcastJoinThreshold=-1,
        shuffle_partitions=32,
        adaptive_skewJoin_skewedPartitionThresholdInBytes="8k",
        adaptive_advisoryPartitionSizeInBytes="8k",
    ):
        yield


@pytest.fixture
def hot_rows(spark):
    """Return skewed data where a third of the rows share a null order number and one product."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "xxhash64(id) as seq",
        "if(id % 3 = 0, null, id) as order_number",
        "if(id % 3 = 0, 'bag', string(id)) as product",
        "true as opens_product",
        "id % 3 = 1 as opens_variant",
    )


@pytest.mark.usefixtures("cluster_like")
def test_skewed_order_is_split_across_tasks(hot_rows):
    cancelled = hot_rows.where("opens_variant").select("order_number").distinct()
    assert "skew=true" in executed_plan(outflow.exclude_cancelled(hot_rows, cancelled))


@pytest.mark.usefixtures("cluster_like")
def test_skewed_product_opening_balances_are_split_across_tasks(hot_rows):
    assert "skew=true" in executed_plan(stock.drop_superseded_openings(hot_rows))


@pytest.mark.usefixtures("cluster_like")
def test_skew_join_applies_between_aggregations_on_join_key(hot_rows):
    prices = hot_rows.groupBy("product").agg(F.min("seq").alias("unit_price"))
    enriched_df = enrich_with_product(hot_rows, prices)
    totals = enriched_df.groupBy("product").agg(F.max("seq"), F.max("unit_price"))
    assert "skew=true" in executed_plan(totals)


def test_stock_by_store_aggregates_variants_across_stores_without_window(plans_of):
    assert "Window" not in plans_of("stock_by_store")


def fake_session(master, checkpoint_dir=None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    assert (
        scratch.scratch_root(fake_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_root(fake_session("yarn"))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_root(fake_session("local-cluster[2,1,1024]"))


def test_temporary_folder_is_deleted_on_context_exit(spark):
    with scratch.passing_folder(spark, "trial") as folder:
        assert scratch.materialise(spark.range(3), folder).count() == 3
    assert not Path(folder.removeprefix("file:")).exists()


@pytest.mark.parametrize(
    "name",
    ["outflow_by_variant", "stock_by_variant", "sales_line_fact", "ledger_repair"],
)
def test_job_cleans_up_scratch_tables(spark, small_dir, tmp_path, monkeypatch, name):
    monkeypatch.setattr(scratch, "scratch_root", lambda _: f"{tmp_path}/scratch")
    assert not all_plans()[name](spark, small_dir, f"{tmp_path}/dest").isEmpty()
    assert not list((tmp_path / "scratch").iterdir())
