import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tests.support import assert_matches_sql, assert_rows
from tillstock.llm import queries, sql
from tillstock.llm.source_divergence import (
    compute_source_divergence,
    clustering_order,
    run_length_encode,
    share,
)
from tillstock.runtime.literals import create_literal_df

DIGITS_TO_LETTERS = str.maketrans("0123456789", "aBcdéÉ文🙂￭z")


def make_source_documents(spark, rows):
    df = create_literal_df(
        spark, rows, "lang string, source string, text string"
    ).repartition(3)
    return df.withColumns(
        {name: F.lit(name) for name in "term item value rank band".split()}
    )


def reference_divergence(rows, min_documents, top_terms):
    counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for lang, source, text in ([cell or "" for cell in row] for row in rows):
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        counts[lang, source].update(terms)
        doc_freqs[lang].update(set(terms))

    def smoothed_shares(lang, term_counts):
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        total = sum(term_counts[term] + 5 for term in vocabulary)
        return {
            term: 1 + 10**9 * (term_counts[term] + 5) // total for term in vocabulary
        }

    for (lang, source), term_counts in counts.items():
        peers = {key[1]: counts[key] for key in counts if key[0] == lang}
        source_shares, lang_shares = smoothed_shares(
            lang, term_counts
        ), smoothed_shares(lang, sum(peers.values(), Counter()))
        pairs = {
            peer: sum(
                abs(source_shares[term] - q)
                for term, q in smoothed_shares(lang, peer_counts).items()
            )
            for peer, peer_counts in peers.items()
            if peer != source
        }
        terms = {
            term: p - lang_shares[term]
            for term, p in source_shares.items()
            if term_counts[term] and p > lang_shares[term]
        }
        for part, values, limit in (("pair", pairs, None), ("term", terms, top_terms)):
            ranked = sorted(values.items(), key=lambda kv: (-kv[1], kv[0].encode()))[
                :limit
            ]
            for rank, (item, value) in enumerate(ranked, 1):
                yield lang, source, part, item, value, rank


@pytest.mark.parametrize("sizes", [{}, {"cells_per_block": 60, "sources_per_panel": 3}])
def test_run_length_encoded_divergence_matches_reference(spark, sizes):
    rows = [
        (
            ("en", None, "")[n % 3],
            f"s{n * n % 11}",
            generate_text(n, 60, 300).translate(DIGITS_TO_LETTERS),
        )
        for n in range(150)
    ]
    rows += [("en", None, text) for _, text in EDGE_CASE_ROWS]
    rows += [
        ("en", "wordless", "12 3"),
        ("en", "twin", rows[0][2]),
        ("en", "twin2", rows[0][2]),
    ]
    rows += [("rare", "a", "once"), ("rare", "b", None), *[("alone", "a", "x9y X")] * 4]
    divergence_df = compute_source_divergence(
        make_source_documents(spark, rows), min_documents=3, top_terms=7, **sizes
    )
    assert_rows(divergence_df, None, list(reference_divergence(rows, 3, 7)))


def test_clustering_order_improves_run_length_compression():
    counts = np.random.default_rng(1).poisson([[9], [0.1], [1], [0.3]], (4, 20_000))
    clustered = counts[:, clustering_order(counts)]
    ends, values, bounds = run_length_encode(clustered)
    assert len(ends) < len(run_length_encode(counts)[0]) / 20
    for row, start, stop in zip(clustered, bounds, bounds[1:]):
        assert (
            np.repeat(values[start:stop], np.diff(ends[start:stop], prepend=0)) == row
        ).all()


def test_share_is_exact_when_product_exceeds_64_bits(spark):
    count, total = 7 * 10**13 - 6, 10**14 - 50
    share_df = spark.range(1).select(share(F.lit(count), F.lit(total), F.lit(10), 5))
    assert share_df.first()[0] == 700_000_000


@pytest.mark.parametrize("rows", [[], [("en", "a", None)]])
def test_input_without_terms_returns_empty_result(spark, rows):
    divergence_df = compute_source_divergence(make_source_documents(spark, rows))
    assert (divergence_df.columns, divergence_df.count()) == (
        "lang source part item value rank".split(),
        0,
    )


def test_source_divergences_query_matches_sql(spark, medium_dir, written_plans):
    divergence_df = queries.source_divergences(spark, medium_dir)
    assert_matches_sql(divergence_df, medium_dir, sql.SOURCE_DIVERGENCES)
    assert not re.search("Cartesian|NestedLoop", "".join(written_plans))
