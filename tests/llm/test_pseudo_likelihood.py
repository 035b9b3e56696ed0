import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text, words
from tests.support import assert_rows
from tillstock.llm import queries
from tillstock.llm.pseudo_likelihood import (
    score_documents,
    train_masked_language_model,
    word_keys,
)
from tillstock.llm.window_network import WindowNetwork
from tillstock.llm.words import Words

NETWORK = WindowNetwork()
N_TOKENS = BEYOND_TEXT = NETWORK.n_tokens


def random_weights() -> np.ndarray:
    return np.random.default_rng(1).normal(
        0, 0.3, len(NETWORK.initial_weights(np.ones(N_TOKENS)))
    )


def generate_counting_text(seed: int) -> str:
    """Generate a cyclic sequence in which either neighbour fully determines each word."""
    return " ".join(f"n{(seed + step) % 50}" for step in range(100))


def test_context_is_bidirectional_and_excludes_target_and_other_documents():
    context = NETWORK.neighbours(
        np.array([1, 2, 3, 4], np.uint16), np.array([0, 3, 3, 4])
    )
    zero_padded = np.where(context == BEYOND_TEXT, 0, context).tolist()
    assert zero_padded == [[0, 0, 2, 3], [0, 1, 3, 0], [1, 2, 0, 0], [0, 0, 0, 0]]


def test_probabilities_sum_to_one():
    context = np.tile([5, 9, BEYOND_TEXT, 70], (N_TOKENS, 1))
    tokens = np.arange(N_TOKENS)[::-1]
    assert np.exp(
        NETWORK.log_probabilities(random_weights(), context, tokens)
    ).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    weights = random_weights()
    tokens = rng.integers(N_TOKENS, size=300).astype(np.uint16)
    examples = NETWORK.neighbours(tokens, np.array([0, 100, 300])), tokens
    for perturbation in rng.normal(0, 1e-6, (3, len(weights))):
        log_prob_minus, log_prob_plus = (
            NETWORK.log_probabilities(weights + delta, *examples).mean()
            for delta in (-perturbation, perturbation)
        )
        assert NETWORK.gradient(weights, *examples) @ perturbation == pytest.approx(
            (log_prob_minus - log_prob_plus) / 2, rel=1e-4
        )


def test_ordered_text_has_lower_perplexity_than_shuffled_text(spark):
    model = train_masked_language_model(
        make_documents(
            spark, [(seed, generate_counting_text(seed)) for seed in range(1500)]
        )
    )
    shuffled_text = " ".join(
        random.Random(1).sample(generate_counting_text(7).split(), 100)
    )
    scored_df = score_documents(
        make_documents(spark, [(1, generate_counting_text(7)), (2, shuffled_text)]),
        model,
    )
    ordered_row, shuffled_row = scored_df.orderBy("doc_id").collect()
    assert ordered_row.perplexity < 2
    assert shuffled_row.perplexity > 50


def test_untrained_model_matches_corpus_unigram_frequencies(spark):
    rows = [(seed, generate_text(seed, 20_000, vocabulary=300)) for seed in range(10)]
    docs = make_documents(spark, rows)
    word_counts = Counter(word for _, text in rows for word in words(text))
    scored_df = score_documents(
        docs, train_masked_language_model(docs, epochs=0, broadcast_words=50)
    )
    for row, (_, text) in zip(scored_df.orderBy("doc_id").collect(), rows, strict=True):
        expected = sum(
            math.log(word_counts[word] / (word_counts.total() + N_TOKENS))
            for word in words(text)
        )
        assert row.log_likelihood == pytest.approx(expected, rel=1e-3)


def test_handles_edge_case_rows(spark):
    docs = make_documents(spark, [*EDGE_CASE_ROWS, (9, EDGE_CASE_ROWS[4][1])])
    scored_df = score_documents(
        docs, train_masked_language_model(docs, broadcast_words=10)
    )
    expected = [
        (doc_id, len(words(text)))
        for doc_id, text in {*EDGE_CASE_ROWS, (9, EDGE_CASE_ROWS[4][1])}
    ]
    assert_rows(scored_df, "doc_id n_words", expected)
    rows_by_id = {row.doc_id: row for row in scored_df.collect()}
    assert {rows_by_id[doc_id][2:] for doc_id in (1, 2, 3, 4)} == {(0, None)}
    assert rows_by_id[5].log_likelihood == pytest.approx(rows_by_id[9].log_likelihood)
    assert all(
        1 < rows_by_id[doc_id].perplexity < math.inf for doc_id in (None, 6, 7, 8)
    )


def test_model_trained_on_empty_corpus_can_score(spark):
    model = train_masked_language_model(make_documents(spark, []))
    assert score_documents(make_documents(spark, []), model).isEmpty()
    scored_df = score_documents(make_documents(spark, [(1, "never seen")]), model)
    assert scored_df.first().perplexity == pytest.approx(N_TOKENS, rel=1e-4)


def test_training_reduces_held_out_perplexity(spark, medium_dir):
    docs = queries.read_table(spark, medium_dir, "documents")
    train_df = docs.where("hash(text) % 5 <> 0")
    held_out_df = docs.where("hash(text) % 5 = 0")
    unigram_perplexity, trained_perplexity = (
        score_documents(
            held_out_df, train_masked_language_model(train_df, epochs=epochs)
        )
        .selectExpr("exp(-sum(log_likelihood) / sum(n_words))")
        .first()[0]
        for epochs in (0, 1)
    )
    assert trained_perplexity < 0.7 * unigram_perplexity


def test_model_is_independent_of_partition_count(spark):
    rows = [(seed, generate_text(seed, 100, 600)) for seed in range(600)]
    small_network = WindowNetwork(n_classes=16, class_size=20)
    baseline_weights, *other_weights = (
        train_masked_language_model(
            make_documents(spark, rows, n), small_network, 64, shard_words=1000
        ).weights
        for n in (1, 4, 48)
    )
    assert all((baseline_weights == weights).all() for weights in other_weights)


def test_full_table_matches_per_word_reference(spark, small_dir):
    docs = queries.read_table(spark, small_dir, "documents")
    model = train_masked_language_model(docs)
    words_by_id = {row.doc_id: words(row.text) for row in docs.collect()}
    word_counts = Counter(
        word for doc_words in words_by_id.values() for word in doc_words
    )
    keys = word_keys(Words.of(pa.array(word_counts)), model.lexicon.n_shared)
    token_by_word = dict(zip(word_counts, model.lexicon.look_up(keys)[0].tolist()))
    token_counts = Counter(range(model.lexicon.n_own, N_TOKENS))
    for word, count in word_counts.items():
        token_counts[token_by_word[word]] += count
    embeddings, hidden_weights, bias, class_weights, member_weights = NETWORK._layers(
        model.weights.astype(float)
    )

    def compute_log_probability(word, context):
        hidden = np.r_[np.tanh(embeddings[context].ravel() @ hidden_weights + bias), 1]
        class_id, member_id = divmod(token_by_word[word], NETWORK.class_size)
        class_scores = np.exp(class_weights @ hidden)
        member_scores = np.exp(member_weights[class_id] @ hidden)
        token_prob = (
            class_scores[class_id]
            / class_scores.sum()
            * member_scores[member_id]
            / member_scores.sum()
        )
        return math.log(
            token_prob * word_counts[word] / token_counts[token_by_word[word]]
        )

    for row in queries.pseudo_likelihoods(spark, small_dir).collect():
        doc_words = words_by_id.pop(row.doc_id)
        padded = (
            [BEYOND_TEXT] * 2
            + [token_by_word[word] for word in doc_words]
            + [BEYOND_TEXT] * 2
        )
        contexts = (
            padded[i : i + 2] + padded[i + 3 : i + 5] for i in range(len(doc_words))
        )
        expected = sum(map(compute_log_probability, doc_words, contexts))
        assert row.log_likelihood == pytest.approx(expected, rel=1e-5)
    assert not words_by_id
