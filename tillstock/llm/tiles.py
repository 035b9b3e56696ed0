"""Exact comparison of candidate sets in bounded-size tiles, without materialising candidate pairs.

Candidates arrive as buckets of items. Buckets with the same minimum item (the leader) are merged
into one group, so near-duplicates that share many buckets are shuffled only once. Each group is
compared in two passes:

1. The group is hash-partitioned into blocks, and the leader is replicated to each block. Most
   groups fit in one block and need no second pass. In a large near-duplicate cluster, almost all
   members are resolved by comparison with the leader.
2. In multi-block groups, unresolved (``open``) members are compared with all other members.

A near-duplicate cluster therefore takes linear work, and no pair that could change the result is
skipped.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstock.llm.cells import (
    BUNDLE_SCHEMA,
    group_by_cell,
    choose_cell_count,
    map_cells,
)
from tillstock.llm.ragged import from_binary, segment_ids, to_binary
from tillstock.llm.workers import Batches, map_batches, split_batches, rebatch_by_key
from tillstock.operators.joins import null_safe_join

BLOCK_ITEMS = 128

# A set counts as one extra item per this many elements, which also bounds a block's size in bytes.
_ELEMENTS_PER_ITEM = 1024
_CROSS_BLOCK_FACTOR = 4
_MATRIX_CELLS = 1 << 22

LinkStrategy = Callable[[np.ndarray], np.ndarray]


def exact_threshold(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction so that ties are compared exactly."""
    if not 0 < threshold <= 1:
        raise ValueError("a similarity threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10_000)


def _item_load() -> Column:
    return 1 + F.floor(F.col("size") / _ELEMENTS_PER_ITEM)


def group_by_leader(postings: DataFrame, block_items: int) -> DataFrame:
    """Group materialised ``bucket, item, size`` rows into ``leader, item, size, n_blocks``."""
    leaders = postings.groupBy("bucket").agg(F.min("item").alias("leader"))
    members = (
        null_safe_join(postings, leaders, ["bucket"], "inner").drop("bucket").distinct()
    )
    n_blocks = F.least(F.ceil(F.sum(_item_load()) / block_items), F.count("*") - 1)
    block_counts = (
        members.groupBy("leader").agg(n_blocks.alias("n_blocks")).where("n_blocks > 0")
    )
    return null_safe_join(members, block_counts, ["leader"], "inner")


def leader_tiles(members: DataFrame) -> DataFrame:
    """Return first-pass ``tile, item`` rows, one tile per block from :func:`group_by_leader`."""
    blocks = "if(item = leader, sequence(0, n_blocks - 1), array(pmod(xxhash64(item), n_blocks)))"
    assignments = members.selectExpr("leader", "item", f"explode({blocks}) as block")
    return assignments.selectExpr("xxhash64(leader, block) as tile", "item")


def cross_tiles(
    df: DataFrame, group_col: str, load: Column, block_load: int
) -> DataFrame:
    """Replicate materialised rows so each ``open`` row shares a ``tile`` with every group member.

    Open rows are assigned to a group's first blocks and closed rows to the rest. A tile is a pair
    of blocks, at least one of them open, so a group without open rows produces no tiles.
    """

    def count_blocks(condition: Column) -> Column:
        n_required = F.ceil(F.sum(F.when(condition, load).otherwise(0)) / block_load)
        return F.least(n_required, F.count_if(condition))

    block_counts = df.groupBy(group_col).agg(
        count_blocks(F.col("open")).alias("n_open"),
        count_blocks(~F.col("open")).alias("n_closed"),
    )
    block_expr = "if(open, pmod(xxhash64(item), n_open), n_open + pmod(xxhash64(item), n_closed))"
    return (
        null_safe_join(df, block_counts.where("n_open > 0"), [group_col], "inner")
        .withColumn("own", F.expr(block_expr))
        .withColumn(
            "other", F.expr("explode(sequence(0, n_open + if(open, n_closed, 0) - 1))")
        )
        .where("own <> other or n_open + n_closed = 1")
        .withColumn(
            "tile",
            F.xxhash64(group_col, F.least("own", "other"), F.greatest("own", "other")),
        )
        .drop("n_open", "n_closed", "own", "other", "open")
    )


def remaining_tiles(members: DataFrame, block_items: int) -> DataFrame:
    """Return second-pass ``tile, item`` rows from materialised members with an ``open`` flag."""
    tiled = cross_tiles(
        members, "leader", _item_load(), _CROSS_BLOCK_FACTOR * block_items
    )
    return tiled.select("tile", "item")


def residual_candidates(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame | None:
    """Return members that were not fully compared in the first pass and could still match.

    Sets that only share boilerplate have too many unique elements to reach the threshold. Counting
    those elements takes linear time and prunes such sets from the second pass. Returns None if no
    group has multiple blocks.
    """
    candidates = members.where("n_blocks > 1 and item <> leader").drop("n_blocks")
    n_elements = candidates.agg(F.sum("size")).first()[0]
    if n_elements is None:
        return None
    # Elements are mapped to their set by item hash. Sets with colliding hashes are never pruned.
    candidate_sets = sets.join(candidates, "item", "left_semi").selectExpr(
        "xxhash64(item) as holder", "elements"
    )
    n_cells = choose_cell_count(n_elements)
    elements = map_batches(candidate_sets, _partition_elements, BUNDLE_SCHEMA, n_cells)
    unique_owners = map_cells(
        elements, _partition_unique_owners, BUNDLE_SCHEMA, n_cells
    )
    unshared_counts = map_cells(
        unique_owners, _count_unshared_elements, "holder long, n_unshared long"
    )
    unmatchable = (
        candidates.groupBy(F.xxhash64("item").alias("holder"))
        .agg(F.expr("max(size) as size"), F.expr("min(item) = max(item) as is_one_set"))
        .join(unshared_counts, "holder")
        .where("is_one_set")
        .where(
            f"(size - n_unshared) * {threshold.denominator} < size * {threshold.numerator}L"
        )
    )
    return candidates.join(
        unmatchable.select("holder"), F.expr("xxhash64(item) = holder"), "left_anti"
    )


def _find_unique_owners(
    elements: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct elements and the owner of each, or 0 where there are multiple owners."""
    distinct, first_indices, counts = np.unique(
        elements, return_index=True, return_counts=True
    )
    return distinct, owners[first_indices] * (counts == 1)


def _partition_elements(batches: Batches, n_cells: int) -> Iterator[dict]:
    for batch in split_batches(batches, "elements"):
        elements, offsets = from_binary(batch["elements"], np.int64)
        distinct, owners = _find_unique_owners(
            elements, batch["holder"].to_numpy()[segment_ids(offsets)]
        )
        cells, order, offsets = group_by_cell(distinct, n_cells)
        pairs = np.column_stack([distinct, owners])[order]
        yield {"cell": cells, "records": to_binary(pairs.ravel(), 2 * offsets)}


def _partition_unique_owners(batch: pa.RecordBatch, n_cells: int) -> dict:
    pairs, _ = from_binary(batch["records"], np.int64)
    _, owners = _find_unique_owners(pairs[::2], pairs[1::2])
    owners = owners[owners != 0]
    cells, order, offsets = group_by_cell(owners, n_cells)
    return {"cell": cells, "records": to_binary(owners[order], offsets)}


def _count_unshared_elements(batch: pa.RecordBatch) -> dict:
    owners, counts = np.unique(
        from_binary(batch["records"], np.int64)[0], return_counts=True
    )
    return {"holder": owners, "n_unshared": counts}


def link_in_tiles(
    tiles: DataFrame, sets: DataFrame, threshold: Fraction, link: LinkStrategy
) -> DataFrame:
    """Return ``item, partner`` links, at most one per item in each tile.

    ``sets`` holds each item's ``elements`` as packed 64-bit integers. ``link`` takes a tile's
    boolean similarity matrix, sorted by item, and returns the index of each item's partner, or the
    item's own index if it has none.
    """
    item_type = dict(sets.dtypes)["item"]
    tiled_sets = (
        tiles.join(sets, "item")
        .repartition("tile")
        .sortWithinPartitions("tile", "item")
    )
    return map_batches(
        tiled_sets,
        _link_batches,
        f"item {item_type}, partner {item_type}",
        threshold,
        link,
    )


def _link_batches(
    batches: Batches, threshold: Fraction, link: LinkStrategy
) -> Iterator[dict]:
    for batch, tile_offsets in rebatch_by_key(
        split_batches(batches, "elements"), "tile"
    ):
        elements, offsets = from_binary(batch["elements"], np.int64)
        partners = np.arange(batch.num_rows)
        for start, end in pairwise(tile_offsets):
            set_offsets = offsets[start : end + 1]
            is_similar = similarity_matrix(
                elements[set_offsets[0] : set_offsets[-1]],
                set_offsets - set_offsets[0],
                threshold,
            )
            partners[start:end] = start + link(is_similar)
        linked = np.flatnonzero(partners != np.arange(batch.num_rows))
        yield {
            "item": batch["item"].take(linked),
            "partner": batch["item"].take(partners[linked]),
        }


def similarity_matrix(
    elements: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix marking set pairs with Jaccard similarity >= ``threshold``."""
    sizes = np.diff(offsets)
    codes, _ = pd.factorize(elements)
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    row = segment_ids(offsets)[shared_mask]
    column = (np.cumsum(is_shared) - 1)[codes[shared_mask]]

    intersection = np.zeros((len(sizes), len(sizes)), np.int64)
    n_shared = np.count_nonzero(is_shared)
    chunk_size = _MATRIX_CELLS // len(sizes) + 1
    for start in range(0, n_shared, chunk_size):
        incidence = np.zeros(
            (len(sizes), min(chunk_size, n_shared - start)), np.float32
        )
        in_chunk = (column >= start) & (column < start + chunk_size)
        incidence[row[in_chunk], column[in_chunk] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection, sizes)
    union = sizes[:, None] + sizes - intersection
    return intersection * threshold.denominator >= union * threshold.numerator
