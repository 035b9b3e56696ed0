"""Approximate aggregations using sketches, whose size is bounded regardless of group size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.functions.aggregates import total
from tillstock.functions.dates import month_start
from tillstock.functions.numbers import COUNT
from tillstock.operators.joins import union_by_name
from tillstock.reports.outflow import IS_POSITIVE_SALE
from tillstock.reports.sales import classify_orders

_DISTINCTS = {"variants": "variant", "orders": "order_number", "users": "user_name"}

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_REGISTER_BITS = 14

# Each task emits one sketch per group. Merge them in two stages, by shard first, so that a
# group present in every task does not send all of its sketches to a single reducer.
_SHARD = "pmod(spark_partition_id(), 256) as shard"

# Number of evenly spaced quantiles that summarise a shard, each accurate to within one step.
_QUANTILE_STEPS = 1000


def monthly_outflow_sketches(outflows: DataFrame) -> DataFrame:
    """Compute monthly movement counts and mergeable HLL sketches of variants, orders and users."""
    # Hash the values first: sketches skip empty strings, which count as a value here.
    sketches = [
        F.hll_sketch_agg(
            F.expr(f"nvl2({col}, xxhash64({col}), null)"), _REGISTER_BITS
        ).alias(name)
        for name, col in _DISTINCTS.items()
    ]
    return (
        outflows.where("day is not null")
        .select(month_start(), *_DISTINCTS.values(), F.expr(_SHARD))
        .groupBy("month_start", "shard")
        .agg(F.expr("count(*) as movements"), *sketches)
        .groupBy("month_start")
        .agg(
            total("movements", COUNT),
            *[F.hll_union_agg(name).alias(name) for name in _DISTINCTS],
        )
    )


def outflow_distincts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct variants, orders and users per month, year and overall from sketches."""
    periods = "array(date_format(month_start, 'yyyy-MM'), date_format(month_start, 'yyyy'), 'all')"
    total_placeholder = sketches.sparkSession.range(1, numPartitions=1).selectExpr(
        "'all' as period"
    )
    estimates = [
        F.expr(f"hll_sketch_estimate(hll_union_agg({n})) as {n}") for n in _DISTINCTS
    ]
    return (
        union_by_name(
            sketches.selectExpr("*", f"explode({periods}) as period"), total_placeholder
        )
        .groupBy("period")
        .agg(total("movements", COUNT), *estimates)
    )


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of sale value per month and status.

    Each quantile represents an equal share of its shard's orders, so the final stage ranks a
    bounded number of weighted values per group. The rank error is at most 0.2%.
    """
    probabilities = [step / _QUANTILE_STEPS for step in range(1, _QUANTILE_STEPS + 1)]
    quantiles = f"approx_percentile(valor_final, array{tuple(probabilities)}, {_QUANTILE_STEPS})"
    window = "partition by month_start, status"
    return (
        classify_orders(orders)
        .where("is_sale and day is not null and valor_final is not null")
        .select(month_start(), "status", "valor_final", F.expr(_SHARD))
        .groupBy("month_start", "status", "shard")
        .agg(F.expr("count(*) as weight"), F.expr(f"{quantiles} as steps"))
        .selectExpr("month_start", "status", "weight", "explode(steps) as value")
        .selectExpr(
            "*",
            f"sum(weight) over ({window} order by value) / sum(weight) over ({window}) as rank",
        )
        .groupBy("month_start", "status")
        .agg(
            F.expr(f"sum(weight) div {_QUANTILE_STEPS} as orders"),
            *[
                F.expr(f"min(if(rank >= {p / 100}, value, null)) as p{p}")
                for p in (50, 90, 99)
            ],
        )
    )


def best_sellers(
    outflows: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find the products that account for at least ``min_share`` of each store's sale movements.

    Products up to ``tolerance`` below that threshold may also be included. The count error is
    less than half of ``tolerance`` times the store's movement count.
    """
    # A frequent-items sketch tracking n items has an error below 3 / n of the total count.
    max_items_tracked = math.ceil(8 / tolerance)
    top_k = math.ceil(1 / (min_share - tolerance))
    store_sketches = (
        outflows.where(
            f"{IS_POSITIVE_SALE} and store is not null and product is not null"
        )
        .selectExpr("store", "product", _SHARD)
        .groupBy("store", "shard")
        .agg(
            F.expr(f"approx_top_k_accumulate(product, {max_items_tracked}) as sketch"),
            F.expr("count(*) as store_movements"),
        )
        .groupBy("store")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) as sketch"),
            total("store_movements", COUNT),
        )
    )
    top_k_expr = (
        f"inline(approx_top_k_estimate(sketch, {top_k})) as (product, movements)"
    )
    return store_sketches.selectExpr("store", top_k_expr, "store_movements").where(
        f"movements >= {min_share - tolerance / 2} * store_movements"
    )
