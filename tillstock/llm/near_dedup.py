"""Cluster near-duplicate documents using BagMinHash, LSH banding and exact Jaccard verification."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.llm import tiles
from tillstock.llm.bag_minhash import (
    SHINGLE_WORDS,
    Bags,
    shingle_hashes,
    minhash_signatures,
)
from tillstock.llm.documents import (
    DOCUMENT_KEY_TYPE,
    describe_groups,
    deduplicate_documents,
    keyed_texts,
    with_texts,
)
from tillstock.llm.ragged import to_binary, to_lists
from tillstock.llm.storage import Store, stored, workspace
from tillstock.llm.words import SET_DIGEST_TYPE, STRIDE, Words, mix64, set_digests
from tillstock.llm.workers import Batches, map_batches, split_batches
from tillstock.operators.graph import connected_components
from tillstock.operators.joins import null_safe_join

THRESHOLD = 0.8

# BagMinHash samples about 1,000 points even for very short texts, so also cap batches by row count.
_TEXTS_PER_BATCH = 512


def near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    bands: int = 32,
    band_slots: int = 5,
    block_items: int = tiles.BLOCK_ITEMS,
) -> DataFrame:
    """Assign every document to a near-duplicate cluster.

    Returns ``doc_id, keep_id, group_size, kept, document, rows``.

    Two documents share an edge if their bags (multisets) of word shingles have a weighted Jaccard
    similarity of at least ``threshold``. Clusters are the connected components, and the first
    document in each is kept. Every edge is verified. With the default bands, the false negative
    rate is about 3e-6 for a pair at similarity 0.8 and 1e-8 at 0.85. LSH buckets are never capped.

    Texts shorter than one shingle match texts with the same words. Texts with no words match only
    identical texts, with null treated as empty. Duplicate rows produce one output row, but each
    counts toward ``group_size``; see :mod:`tillstock.llm.documents`.
    """
    with workspace(docs.sparkSession, "near-dedup") as store:
        schema = f"document {DOCUMENT_KEY_TYPE}, bag {SET_DIGEST_TYPE}, size long, buckets array<long>"
        hashed_docs = store(
            map_batches(
                keyed_texts(docs),
                _compute_lsh_buckets,
                schema,
                shingle_words,
                bands,
                band_slots,
            )
        )
        # Collapse documents with identical bags into one item, keyed by the smallest document key.
        bags = store(
            hashed_docs.groupBy("bag", "size").agg(
                F.min("document").alias("item"), F.first("buckets").alias("buckets")
            )
        )
        members = store(
            tiles.group_by_leader(store(_filter_shared_buckets(bags)), block_items)
        )
        texts = with_texts(members.selectExpr("item as document").distinct(), docs)
        shingle_sets = map_batches(
            texts,
            _build_shingle_sets,
            f"item {DOCUMENT_KEY_TYPE}, elements binary",
            shingle_words,
        )
        shingle_sets = store(shingle_sets.distinct())
        clusters = _cluster_candidates(
            members, shingle_sets, tiles.exact_threshold(threshold), block_items, store
        )

        representatives = bags.join(clusters, "item", "left").selectExpr(
            "bag", "nvl(first, item) as keeper"
        )
        documents = hashed_docs.groupBy("document", "bag").agg(
            F.count("*").alias("rows")
        )
        assignments = null_safe_join(
            documents, representatives, ["bag"], "inner"
        ).select("document", "keeper")
        return stored(describe_groups(documents, assignments))


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Keep one row of ``docs`` per :func:`near_duplicates` cluster, preserving all columns."""
    return deduplicate_documents(docs, near_duplicates(docs, threshold))


def _filter_shared_buckets(bags: DataFrame) -> DataFrame:
    postings = bags.select(F.explode("buckets").alias("bucket"), "item", "size")
    shared_buckets = postings.groupBy("bucket").count().where("count > 1").drop("count")
    return null_safe_join(postings, shared_buckets, ["bucket"], "left_semi")


def _cluster_candidates(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    block_items: int,
    store: Store,
) -> DataFrame:
    """Map each ``item`` with a verified match to the ``first`` item in its connected component."""

    def find_edges(tiled: DataFrame) -> DataFrame:
        return tiles.link_in_tiles(
            tiled, shingle_sets, threshold, _component_roots
        ).toDF("src", "dst")

    clusters = connected_components(
        store(find_edges(tiles.leader_tiles(members)))
    ).toDF("item", "first")
    residual = tiles.residual_candidates(members, shingle_sets, threshold)
    if residual is None:
        return clusters
    residual = residual.join(clusters, "item", "left")
    residual = store(residual.withColumn("first", F.coalesce("first", "item")))
    # Edges within a candidate group's largest cluster are redundant, so mark only the rest as open.
    sizes = residual.groupBy("leader", "first").count()
    largest = sizes.groupBy("leader").agg(
        F.expr("max(struct(count, first)).first as largest")
    )
    residual = null_safe_join(residual, largest, ["leader"], "inner")
    residual = store(
        residual.selectExpr("leader", "item", "size", "first <> largest as open")
    )
    if residual.where("open").isEmpty():
        return clusters
    residual_edges = store(find_edges(tiles.remaining_tiles(residual, block_items)))
    return connected_components(residual_edges.union(clusters)).toDF("item", "first")


def _component_roots(similar: np.ndarray) -> np.ndarray:
    """Return the smallest index in each item's connected component within a tile."""
    roots = similar.argmax(axis=1)
    while True:
        new_roots = roots[np.where(similar, roots, len(roots)).min(axis=1)]
        if np.array_equal(new_roots, roots):
            return roots
        roots = new_roots


def _compute_lsh_buckets(
    batches: Batches, shingle_words: int, bands: int, band_slots: int
) -> Iterator[dict]:
    for input_batch in split_batches(batches):
        for start in range(0, input_batch.num_rows, _TEXTS_PER_BATCH):
            batch = input_batch.slice(start, _TEXTS_PER_BATCH)
            bags = Bags.of(*shingle_hashes(Words.of(batch["text"]), shingle_words))
            signatures = minhash_signatures(bags, bands * band_slots).reshape(
                -1, bands, band_slots
            )
            buckets = np.arange(1, bands + 1, dtype=np.uint64) * STRIDE
            for slot in range(band_slots):
                buckets = mix64(buckets + signatures[:, :, slot])
            yield {
                "document": batch["document"],
                "bag": set_digests(*bags.as_sets()),
                "size": bags.totals(),
                "buckets": to_lists(
                    buckets.ravel().view(np.int64),
                    bands * np.arange(batch.num_rows + 1),
                ),
            }


def _build_shingle_sets(batches: Batches, shingle_words: int) -> Iterator[dict]:
    for batch in split_batches(batches):
        bags = Bags.of(*shingle_hashes(Words.of(batch["text"]), shingle_words))
        yield {"item": batch["document"], "elements": to_binary(*bags.as_sets())}
