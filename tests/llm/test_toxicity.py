import random
import re
from itertools import groupby, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_random_words,
    generate_text,
)
from tests.support import assert_rows
from tillstock.llm import queries, toxicity
from tillstock.llm.crf import forward_backward, word_features
from tillstock.llm.storage import stored
from tillstock.llm.toxic_tokens import FULL_WEIGHT
from tillstock.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tillstock.llm.words import Words
from tillstock.runtime.literals import create_literal_df


def generate_toxic_text(seed: int) -> str:
    """Generate text with synthetic insults: a fixed word, or a stem with a random suffix."""
    rng = random.Random(seed)
    words = generate_text(seed, 80).split()
    for _ in range(3):
        insult = rng.choice(["blorp", f"znarf{rng.randrange(1000)}"])
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def label_table(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    toxic = {doc_id: generate_toxic_text(doc_id) for doc_id in range(100, 160)}
    toxic |= {
        doc_id: replace_random_words(f"{generate_toxic_text(1)} teapot", doc_id, 1)
        for doc_id in range(500, 560)
    }
    clean = {doc_id: generate_text(doc_id, 80) for doc_id in range(200, 500)}
    labels = [*[(doc_id, 1) for doc_id in toxic], *[(doc_id, 0) for doc_id in clean]]
    labels += [(1, 1), (2, 0), (5, 0), (5, 0), (6, None), (None, 1), (999, 1)]
    docs_df = make_documents(spark, [*toxic.items(), *clean.items(), *EDGE_CASE_ROWS])
    return train_toxicity(docs_df, label_table(spark, labels))


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 6.0])
def test_forward_backward_matches_brute_force(coupling):
    emissions = np.random.default_rng(1).normal(-1, 3, 10)
    has_previous = np.array([0, 1, 1, 1, 1, 1, 0, 0, 1, 1], bool)
    tag_sequences = np.array(list(product([0, 1], repeat=10)))
    pair_counts = (tag_sequences * np.roll(tag_sequences, 1, axis=1)) @ has_previous
    weights = np.exp(tag_sequences @ emissions + coupling * pair_counts)

    marginals, expected_pairs, log_partition = forward_backward(
        emissions, coupling, has_previous
    )
    assert marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert expected_pairs == pytest.approx(weights @ pair_counts / weights.sum())
    assert log_partition == pytest.approx(np.log(weights.sum()))


def test_span_offsets_match_toxic_words(spark, model):
    texts = {1: "é🙂 w1 BLORP, w2 w3 znarfling w4", 2: "blorp", 3: "文 w5 w1 blorp"}
    scored_rows = score_toxicity(
        make_documents(spark, texts.items(), 1), model
    ).collect()
    span_texts = {
        row.doc_id: [texts[row.doc_id][span.start : span.end] for span in row.spans]
        for row in scored_rows
    }
    assert span_texts == {1: ["BLORP", "znarfling"], 2: ["blorp"], 3: ["blorp"]}


def brute_force_score_and_spans(text, model):
    """Compute a text's score and spans by enumerating every possible tag sequence."""
    tagger = model.tagger
    word_matches = list(re.finditer(r"\w+", text))
    feature_weights = dict(zip(tagger.features, tagger.weights))
    feature_table, rows = word_features(Words.of(pa.array([text])))
    emissions = [
        tagger.bias
        + sum(feature_weights.get(feature, 0) for feature in feature_table[row])
        for row in rows
    ]
    tag_sequences = np.array(list(product([0, 1], repeat=len(word_matches))))
    pair_counts = (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
    weights = np.exp(tag_sequences @ emissions + tagger.coupling * pair_counts)
    marginals = weights @ tag_sequences / weights.sum()

    max_marginal = marginals.max()
    pooled_features = [
        max_marginal,
        np.log1p(marginals @ marginals),
        max_marginal * np.log1p(len(word_matches)),
        1,
    ]
    result = [1 / (1 + np.exp(-model.pooling @ pooled_features))]
    for is_toxic, run in groupby(
        zip(word_matches, marginals), lambda pair: pair[1] >= 0.5
    ):
        span_matches, probabilities = zip(*run)
        result += (
            [span_matches[0].start(), span_matches[-1].end(), max(probabilities)]
            if is_toxic
            else []
        )
    return result


def test_scores_and_spans_match_brute_force(spark, model):
    rng = random.Random(3)
    vocabulary = ["blorp", "znarf7", "w1", "w20", "teapot", "é"]
    texts = [" ".join(rng.choices(vocabulary, k=1 + i % 10)) for i in range(40)]
    for row in score_toxicity(make_documents(spark, enumerate(texts)), model).collect():
        actual = [row.score, *(value for span in row.spans for value in span)]
        assert actual == pytest.approx(
            brute_force_score_and_spans(texts[row.doc_id], model)
        )


def test_sampling_keeps_all_labelled_texts_and_downweights_only_near_duplicates(spark):
    rows = [
        (n, f"{generate_text(n, 200)} {generate_text(-1, 12)}") for n in range(100, 200)
    ]
    rows += [(n, replace_random_words(generate_text(0, 200), n, 1)) for n in range(50)]
    labels_df = create_literal_df(
        spark, [(n, n < 50) for n, _ in rows], "doc_id long, toxic boolean"
    )
    sample_df = toxicity._sample_training_examples(
        make_documents(spark, rows), labels_df, stored, per_label=100
    )
    totals_df = sample_df.groupBy("toxic").agg(
        F.count("*"), F.round(F.sum("weight") / FULL_WEIGHT)
    )
    assert_rows(totals_df, None, [(False, 100, 100), (True, 50, 1)])


def test_detects_toxicity_at_end_of_long_text(spark, model):
    rows = [
        (1, f"{generate_text(1, 50_000)} {generate_toxic_text(7)}"),
        (2, generate_text(1, 50_000)),
    ]
    assert_rows(drop_toxic(make_documents(spark, rows), model), "doc_id", [(2,)])


def test_does_not_overfit_to_near_duplicate_toxic_texts(spark, model):
    assert (
        drop_toxic(make_documents(spark, [(1, "w1 teapot w2 teapot")]), model).count()
        == 1
    )


def test_edge_case_rows_are_scored_and_preserved(spark, model):
    docs_df = make_documents(spark, [*EDGE_CASE_ROWS, (None, generate_toxic_text(8))])
    scores_df = score_toxicity(docs_df, model)
    assert_rows(scores_df.where("score = 0"), "doc_id", [(1,), (2,), (3,), (4,)])
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df, "doc_id text", EDGE_CASE_ROWS)


def test_untrained_model_flags_no_documents(spark):
    untrained_model = train_toxicity(make_documents(spark, []), label_table(spark, []))
    assert score_toxicity(make_documents(spark, []), untrained_model).isEmpty()
    assert (
        drop_toxic(
            make_documents(spark, [(1, generate_toxic_text(1))]), untrained_model
        ).count()
        == 1
    )


def test_holdout_accuracy(spark, medium_dir):
    labels_df = queries.read_table(spark, medium_dir, "labels")
    scores_df = queries.toxicity_scores(spark, medium_dir)
    holdout_rows = (
        scores_df.where("held_out")
        .join(labels_df, "doc_id")
        .orderBy(F.desc("score"))
        .collect()
    )
    toxic, predicted = np.array(
        [(row.toxic, row.predicted) for row in holdout_rows], bool
    ).T
    assert all(
        1 >= high.score >= low.score >= 0 for high, low in pairwise(holdout_rows)
    )
    assert predicted[toxic].mean() >= 0.75
    assert predicted[~toxic].mean() <= 0.02
