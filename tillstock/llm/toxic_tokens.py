"""Token-level labels for the toxicity tagger, derived from document-level labels.

A cue is a word or prefix that occurs almost exclusively in toxic documents, and far more often than
expected by chance. A word in a toxic document is labelled toxic if its most specific feature with
sufficient evidence is a cue. All other words are labelled clean.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.llm.crf import word_features
from tillstock.llm.ragged import (
    offsets_from_sizes,
    segment_ids,
    positions_in_segment,
    reduce_segments,
    to_lists,
)
from tillstock.llm.storage import Store
from tillstock.llm.words import Words
from tillstock.llm.workers import Batches, map_batches, split_batches

PASSAGE_WORDS = 16
CUE_PRECISION = 0.8
# Log-likelihood ratio threshold, reached by chance for about 1 in 100,000 features.
MIN_CUE_EVIDENCE = 11.5
# Weight of a document with no duplicates. Integer weights keep sums independent of row order.
FULL_WEIGHT = 1 << 20

_PLAIN, _MISLEADING, _TOXIC = range(3)


def build_tagged_passages(
    examples: DataFrame, store: Store, max_per_kind: int
) -> DataFrame:
    """Split materialised ``text, toxic, weight`` rows into short ``text, tags`` passages.

    Each word gets one tag. At most ``max_per_kind`` distinct passages are sampled from each of
    three kinds: passages with toxic words, passages from clean documents that contain a cue (hard
    negatives), and other passages from clean documents.
    """
    verdicts = examples.sparkSession.sparkContext.broadcast(
        _classify_features(examples, store)
    )
    schema = "kind int, text string, tags array<boolean>"
    passages = store(
        map_batches(examples, _extract_passages, schema, verdicts).distinct()
    )
    samples = [
        passages.where(F.col("kind") == kind)
        .orderBy(F.xxhash64("text"), "text")
        .limit(max_per_kind)
        for kind in (_PLAIN, _MISLEADING, _TOXIC)
    ]
    return reduce(DataFrame.union, samples).drop("kind")


def _classify_features(examples: DataFrame, store: Store) -> pd.Series:
    """Map feature hashes to True for cues and False for features common in clean documents."""
    partial_counts = map_batches(
        examples, _count_features, "feature long, toxic long, clean long"
    )
    sums = [(F.sum(label) / FULL_WEIGHT).alias(label) for label in ("toxic", "clean")]
    counts = store(partial_counts.groupBy("feature").agg(*sums))
    total_toxic, total_clean = counts.selectExpr(
        "nvl(sum(toxic), 0)", "nvl(sum(clean), 0)"
    ).first()
    base_rate = (total_toxic + 1) / (total_toxic + total_clean + 2)
    toxic, clean = F.col("toxic"), F.col("clean")
    precision = toxic / (toxic + clean)
    log_likelihood_ratio = toxic * F.log(precision / base_rate) + F.zeroifnull(
        clean * F.log((1 - precision) / (1 - base_rate))
    )
    is_cue = F.when(
        (precision >= max(CUE_PRECISION, base_rate))
        & (log_likelihood_ratio >= MIN_CUE_EVIDENCE),
        True,
    )
    is_cue = is_cue.when((precision < CUE_PRECISION) & (clean > 1.5), False)
    classified = counts.select("feature", is_cue.alias("is_cue")).dropna().toArrow()
    return pd.Series(
        classified["is_cue"].to_numpy(), classified["feature"].to_numpy(), bool
    )


def _count_features(batches: Batches) -> Iterator[dict]:
    """Sum document weights by feature and label, counting each distinct word once per document."""
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        feature_table, word_codes = word_features(words)
        doc_word_pairs = pd.unique(segment_ids(words.bounds) << 32 | word_codes)
        in_toxic_doc = batch["toxic"].to_numpy(zero_copy_only=False)[
            doc_word_pairs >> 32
        ]
        weights = batch["weight"].to_numpy()[doc_word_pairs >> 32]
        word_idx, _ = np.nonzero(feature_table)
        feature_codes, features = pd.factorize(feature_table[feature_table != 0])
        counts = {"feature": features}
        for label, mask in {"toxic": in_toxic_doc, "clean": ~in_toxic_doc}.items():
            word_weights = np.bincount(
                doc_word_pairs[mask] & 0xFFFFFFFF, weights[mask], len(feature_table)
            )
            counts[label] = np.bincount(
                feature_codes, word_weights[word_idx], len(features)
            ).astype(np.int64)
        yield counts


def _extract_passages(batches: Batches, verdicts: Broadcast) -> Iterator[dict]:
    classified_features = verdicts.value.index
    is_cue = np.r_[verdicts.value.to_numpy(), False]
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        feature_table, word_codes = word_features(words)
        feature_idx = classified_features.get_indexer(feature_table.ravel()).reshape(
            feature_table.shape
        )
        cue_mask = is_cue[feature_idx]
        is_toxic_word = cue_mask[
            np.arange(len(cue_mask)), (feature_idx >= 0).argmax(axis=1)
        ]
        in_toxic_doc = batch["toxic"].to_numpy(zero_copy_only=False)[
            segment_ids(words.bounds)
        ]
        tags = is_toxic_word[word_codes] & in_toxic_doc

        first_word = np.flatnonzero(
            positions_in_segment(np.diff(words.bounds)) % PASSAGE_WORDS == 0
        )
        offsets = np.r_[first_word, len(tags)]
        kind = reduce_segments(
            np.maximum,
            np.where(tags, _TOXIC, cue_mask.any(axis=1)[word_codes]),
            offsets,
        )
        # Toxic documents may contain undetected cues, so they are not used for negative examples.
        usable = (kind == _TOXIC) | ~in_toxic_doc[first_word]
        sizes = np.diff(offsets)
        ends = (words.start + words.length)[offsets[1:] - 1]
        spans = zip(
            words.start[first_word[usable]].tolist(), ends[usable].tolist(), strict=True
        )
        yield {
            "kind": kind[usable],
            "text": [
                words.data[start:end].decode(errors="replace") for start, end in spans
            ],
            "tags": to_lists(
                tags[np.repeat(usable, sizes)], offsets_from_sizes(sizes[usable])
            ),
        }
