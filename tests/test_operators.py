"""Tests for the generic operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_rows, assert_frames_equal, collect_rows, settings
from tillstock.operators import graph
from tillstock.operators.filters import filter_period, filter_since, preview_rows
from tillstock.operators.joins import null_safe_join
from tillstock.operators.merge import append_keep_last, upsert, upsert_counts
from tillstock.operators.pairs import frequent_pairs
from tillstock.operators.running import (
    running_max,
    running_min,
    running_rank,
    running_sum,
    with_running_aggregates,
)
from tillstock.runtime.literals import create_literal_df


@pytest.fixture
def moments(spark):
    times = [
        None,
        datetime(2025, 1, 4, 23, 59),
        datetime(2025, 1, 5),
        datetime(2025, 1, 9, 23, 59),
    ]
    return create_literal_df(spark, enumerate(times), "id int, at timestamp_ntz")


def test_period_bounds_are_inclusive_and_optional(moments):
    assert collect_rows(
        filter_period(moments, "at", "2025-01-05", "2025-01-09"), "id"
    ) == [(2,), (3,)]
    assert collect_rows(filter_period(moments, "at", end=date(2025, 1, 4)), "id") == [
        (1,)
    ]
    assert filter_period(moments, "at").count() == 4


def test_filter_since_applies_both_cutoff_and_days(moments):
    cutoff = datetime(2025, 1, 5, 18)
    today = date(2025, 1, 10)
    assert filter_since(moments, "at", cutoff, 30, today).count() == 2
    assert filter_since(moments, "at", cutoff, 1, today).count() == 1
    assert filter_since(moments, "at", days=0).count() == 4
    with pytest.raises(ValueError, match="positive"):
        filter_since(moments, "at", days=-1, today=today)


@pytest.mark.parametrize(("size", "shown"), [(3, 3), (50, 10), (51, 5)])
def test_preview_depends_on_table_size(spark, size, shown):
    assert collect_rows(preview_rows(spark.range(size), order_by="id")) == [
        (n,) for n in range(shown)
    ]


def test_null_safe_join_matches_null_with_null_but_not_with_zero(spark):
    left = create_literal_df(spark, [(None,), (0,), (1,)], "k int")
    right = create_literal_df(spark, [(None, "found")], "k int, v string")
    assert_rows(
        null_safe_join(left, right, ["k"], "left"),
        None,
        [(None, "found"), (0, None), (1, None)],
    )


@pytest.fixture
def sides(spark):
    old_rows = [("a", "bc", 1), ("a", "bc", 1), (None, "x", 2), (None, "x", 3)]
    new_rows = [("ab", "c", "n"), (None, "x", "n"), (None, "x", "n")]
    return (
        create_literal_df(spark, old_rows, "k string, j string, old int"),
        create_literal_df(spark, new_rows, "k string, j string, new string"),
    )


def test_upsert_preserves_duplicates_and_merges_schemas(sides):
    merged_df = upsert(*sides, ["k", "j"])
    unchanged = ("a", "bc", 1, None)
    updated = (None, "x", None, "n")
    assert_rows(
        merged_df,
        None,
        [unchanged, unchanged, updated, updated, ("ab", "c", None, "n")],
    )
    assert_frames_equal(upsert(merged_df, sides[1], ["k", "j"]), merged_df)
    assert collect_rows(upsert_counts(*sides, ["k", "j"])) == [(4, 3, 1, 1, 5)]


def test_upsert_handles_empty_inputs(sides):
    old_df, new_df = sides
    assert upsert(old_df, new_df.limit(0), ["k", "j"]).count() == 4
    assert collect_rows(upsert_counts(old_df.limit(0), new_df.limit(0), ["k"])) == [
        (0, 0, 0, 0, 0)
    ]


def test_append_keep_last_prefers_newer_table_then_later_line(spark):
    schema = "k string, line int, v int"
    old_df = create_literal_df(
        spark, [("a", 9, 1), (None, 1, 8), (None, 2, None)], schema
    )
    new_df = create_literal_df(spark, [("a", 1, 5), ("a", 2, 4)], schema)
    assert_rows(
        append_keep_last([old_df, new_df], ["k"], ["line"]),
        None,
        [("a", 4), (None, None)],
    )


@pytest.mark.parametrize("keys", [["k"], []])
def test_running_aggregates_match_window_functions_across_many_partitions(spark, keys):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([None, "hot", "hot", str(n % 30)]),
            rng.choice([None, 1, 2]),
            n,
            value,
        )
        for n in range(400)
        for value in [rng.choice([None, *range(-9, 9)])]
    ]
    df = create_literal_df(spark, rows, "k string, day int, n int, v int")
    window = Window.partitionBy(*keys).orderBy("day", "n")
    with settings(
        spark, shuffle_partitions=23, adaptive_coalescePartitions_enabled=False
    ):
        aggregates = {
            "total": running_sum("v"),
            "low": running_min("v"),
            "high": running_max("v"),
        }
        aggregated_df = with_running_aggregates(df, keys, ["day", "n"], **aggregates)
        ranked_df = with_running_aggregates(
            df, keys, [F.desc("v")], place=running_rank()
        )
    expected_columns = {
        "total": F.zeroifnull(F.sum("v").over(window)),
        "low": F.min("v").over(window),
        "high": F.max("v").over(window),
    }
    assert_frames_equal(aggregated_df, df.withColumns(expected_columns))
    expected_rank = (
        F.rank().over(Window.partitionBy(*keys).orderBy(F.desc("v"))).cast("bigint")
    )
    assert_frames_equal(ranked_df, df.withColumn("place", expected_rank))


def random_edges(seed, n_nodes, max_edges):
    rng = random.Random(seed)
    return sorted(
        {(rng.randrange(n_nodes), rng.randrange(n_nodes)) for _ in range(max_edges)}
    )


def reference_distances(edges):
    distances = {}
    for start in {src for src, _ in edges}:
        frontier, distance = {start}, 0
        while frontier:
            distance += 1
            frontier = {
                dst
                for src, dst in edges
                if src in frontier and (start, dst) not in distances
            }
            distances.update({(start, node): distance for node in frontier})
    return distances


CHAIN_EDGES = list(pairwise(range(100, 170)))


@pytest.mark.parametrize("seed", [1, 2])
def test_shortest_distances(spark, seed):
    edges = random_edges(seed, 25, 35) + CHAIN_EDGES + [(169, 130), (200, 200)]
    result = graph.shortest_distances(
        create_literal_df(spark, edges, "src int, dst int")
    )
    assert_rows(
        result, None, [(*pair, n) for pair, n in reference_distances(edges).items()]
    )


@pytest.mark.parametrize("depth", [1, 2, 4, 5, 69])
def test_expand_to_leaves_handles_any_depth_and_excludes_cycles(spark, depth):
    cycle_edges = [*pairwise(range(300, 311)), (310, 300), (299, 300), (299, 0)]
    edges = (
        random_edges(depth, 30, 32) + CHAIN_EDGES[:depth] + cycle_edges + [(200, 200)]
    )
    weights = {edge: 1 + sum(edge) % 3 / 2 for edge in edges}
    distances = reference_distances(edges)
    nodes_reaching_cycle = {src for src, dst in distances if (dst, dst) in distances}

    def find_leaf_paths(node):
        out_edges = [edge for edge in edges if edge[0] == node]
        paths = [
            (leaf, w * weights[e], n + 1)
            for e in out_edges
            for leaf, w, n in find_leaf_paths(e[1])
        ]
        return paths or [(node, 1.0, 0)]

    totals = defaultdict(float)
    depths = defaultdict(int)
    for node in {src for src, _ in edges} - nodes_reaching_cycle:
        for leaf, weight, length in find_leaf_paths(node):
            totals[node, leaf] += weight
            depths[node, leaf] = max(depths[node, leaf], length)

    weighted_edges = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = create_literal_df(
        spark, weighted_edges, "src int, dst int, weight double"
    )
    expanded_df, excluded_df = graph.expand_to_leaves(edges_df)
    rows = expanded_df.collect()
    assert {(row.src, row.dst): row.weight for row in rows} == pytest.approx(totals)
    assert {(row.src, row.dst): row.depth for row in rows} == depths
    assert_rows(excluded_df, None, [(node,) for node in nodes_reaching_cycle])


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components(spark, seed):
    shuffled_chain = list(pairwise(random.Random(seed).sample(range(500, 580), 80)))
    star_edges = [(900, spoke) for spoke in range(800, 840)]
    edges = (
        random_edges(seed, 60, 40)
        + CHAIN_EDGES
        + shuffled_chain
        + star_edges
        + [(200, 200)]
    )
    undirected = [
        pair for src, dst in edges if src != dst for pair in [(src, dst), (dst, src)]
    ]
    component_ids = {}
    for node, other in reference_distances(undirected):
        component_ids[node] = min(component_ids.get(node, node), other)
    result = graph.connected_components(
        create_literal_df(spark, edges, "src int, dst int")
    )
    assert_rows(result, None, list(component_ids.items()))


@pytest.mark.parametrize(
    ("block", "min_baskets"), [(256, 3), (6, 3), (1, 3), (4, 1), (5, 5)]
)
def test_frequent_pairs_are_exact_for_any_block_size(spark, block, min_baskets):
    rng = random.Random(block)
    baskets = [
        rng.choices(range(45), k=size)
        for size in [1, 2, 3, 5, 8] * 12 + [30, 50, 70, 200]
    ]
    item_counts = Counter(item for items in baskets for item in set(items))
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(set(items)), 2)
    )
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    assert_rows(
        frequent_pairs(
            create_literal_df(spark, rows, "basket int, item int"), min_baskets, block
        ),
        "item_a item_b baskets baskets_a baskets_b all_baskets",
        [
            (a, b, count, item_counts[a], item_counts[b], len(baskets))
            for (a, b), count in pair_counts.items()
            if count >= min_baskets
        ],
    )


def test_frequent_pairs_avoids_quadratic_blowup_on_basket_with_all_items(spark):
    n_items = 100_000
    pair_baskets = spark.range(n_items).selectExpr(
        "explode(array(id div 2, -1 - id div 2))", "id"
    )
    full_basket = spark.range(n_items).selectExpr(f"bigint({n_items})", "id")
    pairs = frequent_pairs(
        pair_baskets.union(full_basket).toDF("basket", "item"), min_baskets=3
    )
    assert collect_rows(pairs.groupBy("baskets").count()) == [(3, n_items // 2)]
