import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text, words
from tests.support import assert_matches_sql, assert_rows
from tillstock.llm import queries, sql
from tillstock.llm.interval_search import PostingLists, search_top_k
from tillstock.llm.lexical_search import search
from tillstock.runtime.literals import create_literal_df


class TrackingPostingLists(PostingLists):
    """Posting lists that record which documents are scored at each search step."""

    def __init__(self, impacts):
        super().__init__(*np.nonzero(impacts), impacts[impacts > 0], len(impacts))
        self.steps = []

    def seek(self, start, document):
        self.steps.append(set(document))
        return super().seek(start, document)

    def best(self, k):
        n_terms = len(self.bounds) - 1
        hits = search_top_k(
            self, np.arange(n_terms), np.r_[0, n_terms], k, np.ones(1, np.int64)
        )
        return list(zip(hits.document, hits.score))


def brute_force_top_k(impacts, k):
    scored = [
        (document, score) for document, score in enumerate(impacts.sum(axis=0)) if score
    ]
    return sorted(scored, key=lambda hit: -hit[1])[:k]


def item_table(spark, rows, id_type="long"):
    items_df = create_literal_df(spark, rows, f"item_id {id_type}, text string")
    return items_df.withColumns(
        {name: F.lit(name) for name in ("doc_id", "rank", "block", "size")}
    )


def brute_force_search(rows, items, k):
    docs = [(doc_id, Counter(words(text))) for doc_id, text in rows if words(text)]
    n_docs = len(docs)
    n_terms = sum(term_freqs.total() for _, term_freqs in docs)
    doc_freqs = Counter(term for _, term_freqs in docs for term in term_freqs)

    def compute_bm25(term_freqs, query_terms):
        length_norm = 50 + 50 * term_freqs.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + 20 * length_norm))
            for term in query_terms & term_freqs.keys()
        )

    for query_id in {item_id for item_id, _ in items}:
        query_terms = {
            term
            for item_id, text in items
            if item_id == query_id
            for term in words(text)
        }
        scored = [
            (doc_id, compute_bm25(term_freqs, query_terms))
            for doc_id, term_freqs in docs
        ]
        scored.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        yield from [
            (query_id, rank, *hit) for rank, hit in enumerate(scored[:k], 1) if hit[1]
        ]


def test_sparse_tables_return_maximum_for_every_range():
    postings = TrackingPostingLists(np.random.default_rng(1).integers(0, 9, (3, 40)))
    for list_start, list_end in zip(postings.bounds, postings.bounds[1:]):
        start, stop = (
            np.array(np.triu_indices(list_end - list_start + 1, 1)) + list_start
        )
        max_impacts = postings.impact_of_rank[postings.highest_rank(start, stop)]
        assert max_impacts.tolist() == [
            postings.impact[a:b].max() for a, b in zip(start, stop)
        ]


@settings(deadline=None, database=None)
@given(
    arrays(
        np.int64,
        array_shapes(min_dims=2, max_dims=2, max_side=30),
        elements=st.integers(0, 3),
    ),
    st.integers(1, 8),
)
def test_interval_search_matches_brute_force(impacts, k):
    assert TrackingPostingLists(impacts).best(k) == brute_force_top_k(impacts, k)


def test_pruning_skips_most_documents():
    rng = np.random.default_rng(2)
    rarity = np.array([[1], [2], [10], [100], [500]])
    has_term = rng.random((5, 50_000)) * rarity < 1
    impacts = has_term * rng.integers(50, 100, has_term.shape) * rarity
    postings = TrackingPostingLists(impacts)
    assert postings.best(10) == brute_force_top_k(impacts, 10)
    assert sum(map(len, postings.steps)) < 500


def test_search_over_many_duplicates_takes_few_steps():
    postings = TrackingPostingLists(np.full((3, 50_000), 7))
    assert postings.best(5) == [(document, 21) for document in range(5)]
    assert len(postings.steps) < 60


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 1000, "shard_bytes": 2000}])
def test_search_matches_brute_force_across_block_and_shard_sizes(spark, sizes):
    rows = [(1000 - n, generate_text(n % 170, 5 + n % 170, 400)) for n in range(400)]
    rows += [*EDGE_CASE_ROWS, (None, rows[3][1]), (-4, rows[3][1])]
    items = [(n, generate_text(n, 12, 400)) for n in range(10)]
    items += [(doc_id and doc_id + 20, text) for doc_id, text in EDGE_CASE_ROWS]
    actual_df = search(
        make_documents(spark, rows), item_table(spark, items), k=6, **sizes
    )
    assert_rows(actual_df, None, list(brute_force_search(rows, items, 6)))


def test_term_in_every_document_has_zero_weight(spark):
    rows = [(n, "the" if n else "THE end") for n in range(600)]
    items_df = item_table(spark, [("a", "the"), ("b", "the END")], "string")
    assert_rows(
        search(make_documents(spark, rows), items_df),
        "item_id rank doc_id",
        [("b", 1, 0)],
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "a")], [(1, None)])],
)
def test_empty_or_null_input_returns_no_hits(spark, rows, items):
    actual_df = search(make_documents(spark, rows), item_table(spark, items))
    assert (actual_df.columns, actual_df.count()) == (
        ["item_id", "rank", "doc_id", "score"],
        0,
    )


def test_full_table_matches_sql(spark, medium_dir):
    assert_matches_sql(
        queries.best_matches(spark, medium_dir), medium_dir, sql.BEST_MATCHES
    )
