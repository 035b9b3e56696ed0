"""Tests that sketch-based estimates stay within their stated error bounds."""

import math

import pytest

from tests.support import query_tables
from tillstock.plans import estimates as plans
from tillstock.plans.sql import build_statement
from tillstock.reports.estimates import best_sellers


@pytest.fixture(params=["medium_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir, select_list, source, sql_suffix=""):
    sql = f"select {select_list} from ({build_statement(source)}) {sql_suffix}"
    return [tuple(row.values()) for row in query_tables(data_dir, sql).to_pylist()]


def test_distinct_counts_merge_across_months(spark, data_dir):
    exact_rows = query_exact_rows(
        data_dir,
        "period, count(*), count(distinct variant), count(distinct order_number), "
        "count(distinct user_name)",
        "outflow_movements",
        ", unnest([strftime(day, '%Y-%m'), strftime(day, '%Y'), 'all']) p(period) "
        "where day is not null group by all order by period",
    )
    estimates = sorted(plans.approx_outflow_distincts(spark, data_dir).collect())
    for estimate, exact in zip(estimates, exact_rows, strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=0.5)


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    groups = query_tables(
        data_dir,
        """select date_trunc('month', data_venda)::date, upper(trim(situacao, ' ')) as status,
                  list(valor_final)
           from pedidos
           where data_venda is not null and valor_final is not null
               and status in ('VENDA SEPD', 'PEDIDO DE VENDA', 'VDA HOMOLOG')
           group by all order by 1, 2""",
    )
    estimates = sorted(plans.approx_order_value_quantiles(spark, data_dir).collect())
    for estimate, group in zip(estimates, groups.to_pylist(), strict=True):
        month, status, values = group.values()
        assert estimate[:3] == (month, status, len(values))
        for quantile, value in zip([0.5, 0.9, 0.99], estimate[3:]):
            assert value in values
            assert sum(v < value for v in values) <= math.ceil(
                (quantile + 0.005) * len(values)
            )
            assert sum(v <= value for v in values) >= math.floor(
                (quantile - 0.005) * len(values)
            )


def assert_best_sellers(actual_df, exact_counts):
    """Check estimates against exact (store, product, movements, store_movements) tuples."""
    estimates = {(row.store, row.product): row for row in actual_df.collect()}
    for store, product, movements, store_movements in exact_counts:
        estimate = estimates.pop((store, product), None)
        if estimate is None:
            assert movements < 0.005 * store_movements
        else:
            assert movements >= 0.004 * store_movements
            assert estimate.store_movements == store_movements
            assert abs(estimate.movements - movements) <= 0.001 * store_movements
    assert not estimates


def test_best_sellers(spark, data_dir):
    exact_counts = query_exact_rows(
        data_dir,
        "store, product, count(*), (sum(count(*)) over (partition by store))::bigint",
        "outflow_movements",
        "where kind = 'VENDA' and quantity > 0 and store is not null and product is not null "
        "group by store, product",
    )
    assert_best_sellers(plans.approx_best_sellers(spark, data_dir), exact_counts)


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    total = 400_000
    product_expr = "case when id % 200 = 0 then 'in' when id % 256 = 1 then 'out' else string(id) end"
    sales_df = spark.range(total).selectExpr(
        "1 as store", "'VENDA' as kind", "1 as quantity", f"{product_expr} as product"
    )
    assert_best_sellers(
        best_sellers(sales_df), [(1, "in", 2000, total), (1, "out", 1563, total)]
    )
