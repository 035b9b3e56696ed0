"""Exact counts of frequent item pairs, without a full self-join of every basket.

Three optimisations keep the cost close to the size of the output:

* Items below the minimum support are pruned before any pair is generated.
* A pair that shares ``n`` baskets shares one that is among neither item's ``n - 1`` largest
  (the prefix filter of Chaudhuri et al., 2006). Rows for those largest baskets are deferred: they
  generate no candidate pairs and are only checked against existing candidates, so one very large
  order costs a join rather than a quadratic number of pairs.
* The rest of a large basket is split into blocks, and each pair of blocks is its own join key.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstock.operators.joins import null_safe_join
from tillstock.runtime.scratch import materialise, materialise_with_metrics
from tillstock.runtime.threads import run_concurrently

BLOCK_ITEMS = 256


def frequent_pairs(
    df: DataFrame, min_baskets: int, block_size: int = BLOCK_ITEMS
) -> DataFrame:
    """Find item pairs that co-occur in at least ``min_baskets`` baskets.

    The input has non-null ``basket`` and ``item`` columns, and duplicate rows count once.
    The output has ``item_a < item_b``, the number of ``baskets`` containing both items,
    each item's support in ``baskets_a`` and ``baskets_b``, and the total in ``all_baskets``.
    """
    basket_items = materialise(df.select("basket", "item").distinct())
    supports = basket_items.groupBy("item").agg(F.expr("count(*) as support"))
    sizes = basket_items.groupBy("basket").agg(F.expr("count(*) as size"))
    frequent_items, (sizes, metrics) = run_concurrently(
        basket_items.sparkSession,
        [
            lambda: materialise(supports.where(f"support >= {min_baskets}")),
            lambda: materialise_with_metrics(sizes, F.expr("count(*) as baskets")),
        ],
    )
    basket_items = null_safe_join(basket_items, frequent_items, ["item"], "left_semi")
    counts = _count_candidates(
        basket_items, sizes.where(f"size > {block_size}"), min_baskets, block_size
    )

    pairs = counts.where(f"baskets >= {min_baskets}")
    for side in "ab":
        support = frequent_items.toDF(f"item_{side}", f"baskets_{side}")
        pairs = null_safe_join(pairs, support, [f"item_{side}"], "inner")
    return pairs.withColumn("all_baskets", F.lit(metrics["baskets"]).cast("bigint"))


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.expr("count(*) as baskets"))


def _small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Generate the item pairs for baskets known to fit in a single block."""
    baskets = basket_items.groupBy("basket").agg(
        F.expr("sort_array(collect_list(item)) as items")
    )
    return baskets.selectExpr(
        "items", "posexplode(items) as (position, item_a)"
    ).selectExpr("item_a", "explode(slice(items, position + 2, size(items))) as item_b")


def _count_candidates(
    basket_items: DataFrame, large_sizes: DataFrame, min_baskets: int, block_size: int
) -> DataFrame:
    """Count candidate pairs, a superset of the pairs in at least ``min_baskets`` baskets."""
    small_baskets = null_safe_join(basket_items, large_sizes, ["basket"], "left_anti")
    large_baskets = materialise(
        null_safe_join(basket_items, large_sizes, ["basket"], "inner")
    )
    largest_first = Window.partitionBy("item").orderBy(F.desc("size"), F.desc("basket"))
    deferred = materialise(
        large_baskets.withColumn("place", F.row_number().over(largest_first))
        .where(f"place < {min_baskets}")
        .select("basket", "item")
    )
    prefix = null_safe_join(
        large_baskets, deferred, ["basket", "item"], "left_anti"
    ).drop("size")
    candidates = materialise(
        _count_pairs(
            _small_basket_pairs(small_baskets).unionByName(
                _pairs_by_block(prefix, block_size)
            )
        )
    )
    return (
        candidates.unionByName(
            _count_pairs(_deferred_pairs(candidates, deferred, large_baskets))
        )
        .groupBy("item_a", "item_b")
        .agg(F.expr("sum(baskets) as baskets"))
    )


def _pairs_by_block(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Generate item pairs for baskets of any size, about ``block_size`` squared per join key."""
    block_counts = basket_items.groupBy("basket").agg(
        F.expr(f"ceil(count(*) / {block_size}) as blocks")
    )
    replicated = null_safe_join(
        basket_items, block_counts, ["basket"], "inner"
    ).selectExpr(
        "basket",
        "item",
        "pmod(xxhash64(item), blocks)",
        "explode(sequence(0, blocks - 1))",
    )
    left = replicated.toDF("basket", "item_a", "block_a", "block_b")
    right = replicated.toDF("basket", "item_b", "block_b", "block_a")
    joined = left.join(right.hint("merge"), ["basket", "block_a", "block_b"])
    return joined.where("item_a < item_b").select("item_a", "item_b")


def _deferred_pairs(
    candidates: DataFrame, deferred: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and shared basket in which either item was deferred."""
    directed_pairs = candidates.selectExpr(
        "item_a",
        "item_b",
        "stack(2, item_a, item_b, item_b, item_a) as (item, partner)",
    )
    probes = null_safe_join(directed_pairs, deferred, ["item"], "inner").drop("item")
    partner_baskets = large_baskets.selectExpr("basket", "item as partner")
    matched = probes.join(partner_baskets, ["basket", "partner"], "left_semi")
    return matched.drop("partner").distinct()
