from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_random_words,
    generate_text,
    shingle_bag,
    weighted_jaccard,
)
from tests.support import assert_rows
from tillstock.llm import queries
from tillstock.llm.bag_minhash import Bags, minhash_signatures
from tillstock.llm.near_dedup import drop_near_duplicates, near_duplicates
from tillstock.llm.ragged import offsets_from_sizes
from tillstock.llm.tiles import cross_tiles
from tillstock.llm.words import mix64


def compute_signatures(*bags: dict[int, int], n_slots: int) -> np.ndarray:
    elements = mix64(
        np.array([element + 1 for bag in bags for element in bag], np.uint64)
    )
    weights = np.array([weight for bag in bags for weight in bag.values()])
    return minhash_signatures(
        Bags(elements, weights, offsets_from_sizes([*map(len, bags)])), n_slots
    )


def brute_force_near_duplicates(texts: dict[int, str]) -> list[tuple]:
    bags, cluster_by_id = {
        doc_id: shingle_bag(text) for doc_id, text in texts.items()
    }, {doc_id: doc_id for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        low, high = sorted((cluster_by_id[left_id], cluster_by_id[right_id]))
        if low != high and weighted_jaccard(bags[left_id], bags[right_id]) >= Fraction(
            4, 5
        ):
            cluster_by_id = {
                doc_id: low if cluster == high else cluster
                for doc_id, cluster in cluster_by_id.items()
            }
    sizes = Counter(cluster_by_id.values())
    return [
        (doc_id, cluster, sizes[cluster], doc_id == cluster)
        for doc_id, cluster in cluster_by_id.items()
    ]


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ({0: 1}, {0: 3}),
        ({0: 5}, {0: 6}),
        ({0: 700_000, 1: 3}, {0: 1_000_000}),
        ({0: 9, 1: 1, 2: 40}, {0: 2, 2: 33, 3: 17}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(first, second):
    first_signature, second_signature = compute_signatures(first, second, n_slots=8192)
    similarity = float(weighted_jaccard(Counter(first), Counter(second)))
    std_error = (similarity * (1 - similarity) / 8192) ** 0.5
    assert np.mean(first_signature == second_signature) == pytest.approx(
        similarity, abs=4 * std_error
    )


def test_signature_is_independent_of_batch():
    single = compute_signatures({1: 2, 2: 7}, n_slots=64)
    batched = compute_signatures({5: 1}, {2: 7, 1: 2}, n_slots=64)
    assert single[0].tolist() == batched[1].tolist()


@pytest.mark.parametrize("block_items", [2, 128])
def test_clusters_match_brute_force(spark, block_items):
    base_text = generate_text(1, 200)
    boilerplate = generate_text(2, 100)
    edit_chain = [generate_text(3, 100)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 2))
    texts = [
        *[replace_random_words(base_text, seed, 5 - seed % 4) for seed in range(60)],
        *[
            f"{boilerplate} {generate_text(seed, 5 + seed % 20)}"
            for seed in range(100, 140)
        ],
        *edit_chain[::2],
        *edit_chain[1::2],
        *[
            "ab " * 104,
            "AB, " * 84,
            "ab " * 60,
            "few words",
            "Few words!",
            "few other words",
        ],
    ]
    texts = dict(enumerate(texts))
    actual_df = near_duplicates(
        make_documents(spark, texts.items()), block_items=block_items
    )
    assert_rows(
        actual_df, "doc_id keep_id group_size kept", brute_force_near_duplicates(texts)
    )


def test_bounded_tiles_pair_open_rows_with_all_group_members(spark):
    items_df = spark.range(90).selectExpr(
        "id as item", "id % 3 as crowd", "id % 3 > 0 and id < 40 as open"
    )
    tiles_df = (
        cross_tiles(items_df, "crowd", F.lit(1), 4)
        .groupBy("tile")
        .agg(F.collect_list("item"))
    )
    tiles = [items for _, items in tiles_df.collect()]
    covered_pairs = {pair for items in tiles for pair in combinations(sorted(items), 2)}
    assert covered_pairs >= {
        (a, b) for a, b in combinations(range(90), 2) if a < 40 and 0 < a % 3 == b % 3
    }
    assert all(len(items) == len(set(items)) <= 16 and items[0] % 3 for items in tiles)


def test_handles_edge_case_rows(spark):
    docs = make_documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (9, replace_random_words(EDGE_CASE_ROWS[-2][1], 1, 500)),
            (10, "?!"),
            (11, "!?"),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(
        deduped_df, "doc_id text", [*(set(EDGE_CASE_ROWS) - {(2, "")}), (11, "!?")]
    )


def test_handles_empty_input(spark):
    assert near_duplicates(make_documents(spark, [])).isEmpty()


def test_full_table_matches_brute_force(spark, small_dir):
    texts = dict(
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_rows(
        queries.near_duplicates(spark, small_dir),
        None,
        brute_force_near_duplicates(texts),
    )
