"""Toxicity scoring and toxic span detection with a linear-chain conditional random field (CRF)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstock.llm.bag_minhash import shingle_hashes
from tillstock.llm.crf import SpanTagger, minimise
from tillstock.llm.documents import DOCUMENT_KEY_TYPE, keyed_texts, text_or_empty
from tillstock.llm.ragged import segment_ids, reduce_segments, to_lists
from tillstock.llm.storage import Store, workspace
from tillstock.llm.toxic_tokens import FULL_WEIGHT, build_tagged_passages
from tillstock.llm.words import Words, mix64
from tillstock.llm.workers import (
    SLICE_BYTES,
    Batches,
    slices_by_weight,
    map_batches,
    distribute_package,
    split_batches,
)

THRESHOLD = 0.5

_NUM_MIN_HASHES = 7
_PREDICTION_SCHEMA = (
    "score double, spans array<struct<start: bigint, end: bigint, probability: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and the logistic regression weights that pool its marginals into a score."""

    tagger: SpanTagger
    pooling: np.ndarray


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    max_passages: int = 6000,
) -> ToxicityModel:
    """Train a model from ``labels`` with ``doc_id`` and ``toxic`` (1 or 0), using only the text.

    Training uses a hash-based sample: the documents of up to ``max_documents`` ids per label, and
    up to ``3 * max_passages`` 16-word passages from them. Every sampled document is used, but
    near-duplicates share the weight of one document. Null labels and ids are ignored, and a
    document with conflicting labels counts as toxic. Without toxic examples, the model classifies
    no text as toxic.
    """
    spark = docs.sparkSession
    with workspace(spark, "toxicity") as store:
        doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
        doc_labels = store(doc_labels.agg(F.expr("bool_or(boolean(toxic)) as toxic")))
        examples = _sample_training_examples(docs, doc_labels, store, max_documents)

        passages = build_tagged_passages(examples, store, max_passages).toArrow()
        tags = (
            passages["tags"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        )
        tagger = SpanTagger.fit(Words.of(passages["text"].combine_chunks()), tags)

        broadcast_tagger = spark.sparkContext.broadcast(tagger)
        pooled_features = map_batches(
            examples,
            _extract_pooled_features,
            "toxic boolean, weight long, summary array<double>",
            broadcast_tagger,
        )
        label_counts = dict(doc_labels.groupBy("toxic").count().collect())
        return ToxicityModel(
            tagger, _fit_pooling(sorted(pooled_features.collect()), label_counts)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the full text of each row and return ``doc_id, score, spans``.

    Scores range from 0 to 1. ``spans`` lists runs of consecutive words that are more likely toxic
    than not. Each has zero-based ``start, end`` code point offsets (end exclusive) and its maximum
    word ``probability``. Text that is null, empty or has no words scores 0. Rows are scored
    independently, so duplicate rows and null ids are preserved. Other columns are ignored
    regardless of their names, and empty input produces empty output.
    """
    return docs.select("doc_id", _prediction_column(docs, model).alias("it")).select(
        "doc_id", "it.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
    return docs.where(_prediction_column(docs, model)["score"] < threshold)


def _sample_training_examples(
    docs: DataFrame, doc_labels: DataFrame, store: Store, per_label: int
) -> DataFrame:
    """Sample ``text, toxic, weight`` rows, down-weighting near-duplicates to avoid overcounting.

    Near-duplicates share most of their MinHash values, while texts with only a passage in common
    share few. A text's duplicate count is therefore estimated as the median number of texts that
    share each of its MinHash values.
    """
    ordered_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id")
    toxic, clean = (
        ordered_labels.where(condition).limit(per_label)
        for condition in ("toxic", "not toxic")
    )
    sampled_ids = F.broadcast(toxic.union(clean))
    sampled_docs = (
        keyed_texts(docs)
        .join(sampled_ids, F.expr("document.doc_id = doc_id"))
        .drop("doc_id")
    )
    schema = (
        f"document {DOCUMENT_KEY_TYPE}, text string, toxic boolean, minima array<long>"
    )
    examples = store(map_batches(sampled_docs.distinct(), _add_min_hashes, schema))

    min_hashes = examples.select(
        "document", "toxic", F.explode("minima").alias("minimum")
    )
    hash_counts = min_hashes.join(
        min_hashes.groupBy("toxic", "minimum").count(), ["toxic", "minimum"]
    )
    weight = F.ceil(FULL_WEIGHT / F.median("count")).alias("weight")
    weighted = examples.join(hash_counts.groupBy("document").agg(weight), "document")
    return store(weighted.select("text", "toxic", "weight"))


def _add_min_hashes(batches: Batches) -> Iterator[dict]:
    for batch in split_batches(batches):
        shingles, offsets = shingle_hashes(Words.of(batch["text"]))
        min_hashes = [
            reduce_segments(np.minimum, mix64(shingles + seed), offsets)
            for seed in range(_NUM_MIN_HASHES)
        ]
        yield {
            **{name: batch[name] for name in batch.column_names},
            "minima": np.column_stack(min_hashes).view(np.int64).tolist(),
        }


def _pool_marginals(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pool word marginals into four features per text.

    These are the maximum marginal, the log of a soft toxic word count (the sum of squared
    marginals), the log word count scaled by the maximum marginal, and a constant 1 (intercept).
    """
    max_prob = reduce_segments(np.maximum, marginals, offsets)
    soft_count = reduce_segments(np.add, marginals * marginals, offsets)
    return np.column_stack(
        [
            max_prob,
            np.log1p(soft_count),
            max_prob * np.log1p(np.diff(offsets)),
            max_prob**0,
        ]
    )


def _extract_pooled_features(batches: Batches, tagger: Broadcast) -> Iterator[dict]:
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        features = _pool_marginals(tagger.value.marginals(words), words.bounds)
        yield {
            "toxic": batch["toxic"],
            "weight": batch["weight"],
            "summary": features.tolist(),
        }


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_pooling(examples: list, label_counts: dict[bool, int]) -> np.ndarray:
    """Fit a logistic regression, reweighting the labels to their proportions before sampling.

    With few examples, the L2 penalty keeps the coefficients close to a prior that uses only the
    maximum marginal.
    """
    prior = np.array([10.0, 0.0, 0.0, -5.0])
    toxic = np.array([example.toxic for example in examples], bool)
    features = np.array([example.summary for example in examples]).reshape(
        -1, len(prior)
    )
    weights = np.array([example.weight for example in examples]) / FULL_WEIGHT
    total_weight = weights.sum()
    for label, count in label_counts.items():
        proportion = count / sum(label_counts.values())
        weights[toxic == label] *= (
            proportion * total_weight / max(weights[toxic == label].sum(), 1)
        )

    def loss_and_gradient(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ coefficients
        delta = coefficients - prior
        loss = (
            weights @ (np.logaddexp(0, logits) - toxic * logits) + 0.05 * delta @ delta
        )
        return loss, (weights * (_sigmoid(logits) - toxic)) @ features + 0.1 * delta

    return minimise(loss_and_gradient, prior)


def _prediction_column(docs: DataFrame, model: ToxicityModel) -> Column:
    distribute_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        slices = slices_by_weight(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
        return pa.concat_arrays(
            [_predict_batch(texts[rows], broadcast_model.value) for rows in slices]
        )

    return predict(text_or_empty())


def _predict_batch(texts: pa.Array, model: ToxicityModel) -> pa.StructArray:
    words = Words.of(texts)
    marginals = model.tagger.marginals(words)
    scores = _sigmoid(_pool_marginals(marginals, words.bounds) @ model.pooling)
    scores[np.diff(words.bounds) == 0] = 0
    return pa.StructArray.from_arrays(
        [scores, _extract_spans(words, marginals)], ["score", "spans"]
    )


def _extract_spans(words: Words, marginals: np.ndarray) -> pa.ListArray:
    toxic_idx = np.flatnonzero(marginals >= 0.5)
    text_idx = segment_ids(words.bounds)[toxic_idx]
    is_span_start = (np.diff(toxic_idx, prepend=-2) > 1) | (
        np.diff(text_idx, prepend=-1) > 0
    )
    span_offsets = np.r_[np.flatnonzero(is_span_start), len(toxic_idx)]
    first = toxic_idx[span_offsets[:-1]]
    last = toxic_idx[span_offsets[1:] - 1]
    text_idx = text_idx[is_span_start]

    continuation_bytes = np.flatnonzero(np.frombuffer(words.data, np.uint8) >> 6 == 2)
    byte_offsets = np.array(
        [
            words.origins[text_idx],
            words.start[first],
            words.start[last] + words.length[last],
        ]
    )
    text_start, start, end = byte_offsets - continuation_bytes.searchsorted(
        byte_offsets
    )
    spans = pa.StructArray.from_arrays(
        [
            start - text_start,
            end - text_start,
            reduce_segments(np.maximum, marginals[toxic_idx], span_offsets),
        ],
        ["start", "end", "probability"],
    )
    return to_lists(spans, text_idx.searchsorted(np.arange(len(words.bounds))))
