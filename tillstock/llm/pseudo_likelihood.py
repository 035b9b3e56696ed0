"""Score documents by masked pseudo-likelihood, using a model trained on the whole corpus.

Each word in turn is masked and predicted from its left and right context, and a document's score
is the sum of those log-probabilities. The most frequent words have dedicated tokens. Other words
share a token by prefix, and each receives a fraction of that token's probability in proportion to
its corpus frequency.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.llm.documents import DOCUMENT_KEY_TYPE, keyed_texts
from tillstock.llm.ragged import from_binary, reduce_segments, to_binary, to_lists
from tillstock.llm.storage import stored, workspace
from tillstock.llm.window_network import Adam, WindowNetwork
from tillstock.llm.word_counts import count_words
from tillstock.llm.words import Words, common_words, mix64
from tillstock.llm.workers import Batches, map_batches, map_groups, split_batches
from tillstock.operators.joins import null_safe_join

_FIRST_RATE, _LAST_RATE = 0.02, 0.005
_MIN_SHARDS = 4
_COPIES_PER_MEAN = 16


@dataclass(frozen=True)
class Lexicon:
    """The vocabulary data broadcast to executors: the most frequent words and per-token counts.

    The last ``n_shared`` tokens are shared, and each of the others maps to one frequent word.
    """

    common: pd.Series
    token_counts: np.ndarray
    n_shared: int

    @property
    def n_own(self) -> int:
        """The number of words that can have a dedicated token."""
        return len(self.token_counts) - self.n_shared

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map :func:`word_keys` to token IDs and to ranks in ``common`` (-1 if absent)."""
        rank = self.common.index.get_indexer(keys)
        shared_ids = self.n_own + (keys.view(np.int64) & self.n_shared - 1)
        return (
            np.where((rank >= 0) & (rank < self.n_own), rank, shared_ids).astype(
                np.uint16
            ),
            rank,
        )


@dataclass(frozen=True)
class MaskedModel:
    """A trained network and the materialised ``vocabulary`` of all words and their counts."""

    vocabulary: DataFrame
    lexicon: Lexicon
    network: WindowNetwork
    weights: np.ndarray


def train_masked_language_model(
    docs: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    shared_tokens: int = 1024,
    epochs: int = 1,
    shard_words: int = 1 << 20,
    broadcast_words: int = 1 << 18,
) -> MaskedModel:
    """Build a vocabulary from ``docs`` and train on all of their words for ``epochs`` passes.

    The vocabulary has ``network.n_tokens`` tokens, 4,096 by default. ``shared_tokens`` of them, a
    power of two, represent word prefixes, and the rest represent the most frequent words.

    Documents are hash-partitioned into shards of about ``shard_words`` words. Each round trains one
    model replica on each of its shards and averages their weights, so the model does not depend on
    how ``docs`` is partitioned or ordered. With zero epochs or no words, the result is a unigram
    model.
    """
    if shared_tokens.bit_count() != 1 or shared_tokens > network.n_tokens:
        raise ValueError(
            "the shared tokens must be a power of two that the network has room for"
        )
    sc = docs.sparkSession.sparkContext
    texts = keyed_texts(docs)
    vocabulary = stored(count_words(texts, partial(word_keys, n_shared=shared_tokens)))
    lexicon = _build_lexicon(
        vocabulary, broadcast_words, network.n_tokens, shared_tokens
    )
    weights = network.initial_weights(lexicon.token_counts)
    words_seen = 0
    n_shards = int(lexicon.token_counts.sum()) // shard_words + _MIN_SHARDS
    rounds = [*_schedule_rounds(n_shards)] * epochs
    with workspace(docs.sparkSession, "masked-model") as store:
        hashed = texts.select(F.xxhash64("document").alias("key"), "text")
        schema = "key long, tokens binary"
        encoded = map_batches(hashed, _encode_batches, schema, sc.broadcast(lexicon))
        encoded = encoded.withColumn("shard", F.pmod("key", F.lit(n_shards)))
        # Sort by shard so that each round reads contiguous data pages and skips the rest.
        encoded = store(encoded.sortWithinPartitions("shard"))
        for shards, rate in zip(
            rounds, np.geomspace(_FIRST_RATE, _LAST_RATE, len(rounds))
        ):
            weights, words_seen = _train_round(
                encoded, shards, network, weights, words_seen, float(rate)
            )
    return MaskedModel(vocabulary, lexicon, network, weights)


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id, n_words, log_likelihood, perplexity`` for each document.

    Lower perplexity means more typical text. ``log_likelihood`` is the summed natural
    log-probability of all words. An out-of-vocabulary word is given a count of 1. A null, empty or
    wordless text has a log-likelihood of 0 and a null perplexity. Duplicate rows produce one row;
    see :mod:`tillstock.llm.documents`.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.lexicon, model.network, model.weights)
    )
    schema = (
        f"document {DOCUMENT_KEY_TYPE}, n_words long, partial double, rare array<long>"
    )
    scored = stored(
        map_batches(keyed_texts(docs), _score_batches, schema, broadcast_model)
    )
    # Words too rare for the lexicon were scored with a count of 1; join to get their true counts.
    rare_words = scored.select("document", F.explode("rare").alias("word"))
    rare_counts = null_safe_join(rare_words, model.vocabulary, ["word"], "inner")
    partial_scores = scored.drop("rare").union(
        rare_counts.selectExpr("document", "null", "ln(occurrences)")
    )
    return (
        partial_scores.groupBy("document")
        .agg(
            F.max("n_words").alias("n_words"),
            F.expr("sum(partial) / count(n_words) as total"),
        )
        .selectExpr(
            "document.doc_id",
            "n_words",
            "total as log_likelihood",
            "exp(-try_divide(total, n_words)) as perplexity",
        )
    )


def word_keys(words: Words, n_shared: int) -> np.ndarray:
    """Hash each word. The low bits select its shared token and depend only on its first two bytes."""
    prefix_mask = np.uint64(n_shared - 1)
    return words.hashes() & ~prefix_mask | mix64(words.leading(2)) & prefix_mask


def _build_lexicon(
    vocabulary: DataFrame, n_common: int, n_tokens: int, n_shared: int
) -> Lexicon:
    common = common_words(vocabulary, n_common)
    dedicated = common.iloc[: n_tokens - n_shared]
    counts = np.zeros(n_tokens, np.int64)
    bucket_counts = vocabulary.groupBy(F.pmod("word", n_shared)).agg(
        F.sum("occurrences")
    )
    for bucket, occurrences in bucket_counts.collect():
        counts[bucket - n_shared] = occurrences
    np.subtract.at(
        counts[-n_shared:], dedicated.index.to_numpy() % n_shared, dedicated.to_numpy()
    )
    counts[: len(dedicated)] = dedicated
    return Lexicon(common, counts, n_shared)


def _encode_batches(batches: Batches, lexicon: Broadcast) -> Iterator[dict]:
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        tokens, _ = lexicon.value.look_up(word_keys(words, lexicon.value.n_shared))
        yield {"key": batch["key"], "tokens": to_binary(tokens, words.bounds)}


def _schedule_rounds(n_shards: int) -> Iterator[range]:
    """Yield the shard range for each training round.

    Each round uses half as many shards as all earlier rounds combined, to limit early replica drift.
    """
    next_shard = 0
    while next_shard < n_shards:
        shards = range(next_shard, min(next_shard + max(next_shard // 2, 1), n_shards))
        yield shards
        next_shard = shards.stop


def _train_round(
    encoded: DataFrame,
    shards: range,
    network: WindowNetwork,
    weights: np.ndarray,
    words_seen: int,
    rate: float,
) -> tuple[np.ndarray, int]:
    """Train one replica per shard; return the tree-aggregated mean weights and total words seen."""
    schema = "n_words long, weights binary"
    initial_weights = encoded.sparkSession.sparkContext.broadcast(weights)
    train = partial(
        _train_shard,
        network=network,
        start=initial_weights,
        seen_before=words_seen,
        rate=rate,
    )
    round_df = encoded.where(F.col("shard").between(shards[0], shards[-1]))
    replicas = map_groups(round_df, ["shard"], train, schema)
    n_replicas = len(shards)
    while n_replicas > _COPIES_PER_MEAN:
        n_replicas = -(-n_replicas // _COPIES_PER_MEAN)
        grouped = replicas.withColumn("shard", F.col("shard") % n_replicas)
        replicas = map_groups(grouped, ["shard"], _average_weights, schema)
    trained = replicas.where("n_words > 0").toArrow()
    initial_weights.destroy()
    if not trained.num_rows:
        return weights, words_seen
    (n_words,), (mean,) = _average_weights(trained).values()
    return np.frombuffer(mean, np.float32), words_seen + n_words


def _train_shard(
    shard: pa.Table,
    network: WindowNetwork,
    start: Broadcast,
    seen_before: int,
    rate: float,
) -> dict:
    tokens, offsets = from_binary(
        shard.sort_by("key")["tokens"].combine_chunks(), np.uint16
    )
    contexts = network.neighbours(tokens, offsets)
    order = np.random.default_rng(0).permutation(len(tokens))
    optimiser, words_seen = Adam(start.value, rate), 0
    while words_seen < len(tokens):
        # Increase the batch size as training progresses to reduce both gradient noise and cost.
        batch_idx = order[
            words_seen : words_seen
            + np.clip((seen_before + words_seen) // 256, 512, 8192)
        ]
        examples = contexts.take(batch_idx, axis=0), tokens[batch_idx]
        optimiser.step(network.gradient(optimiser.weights, *examples))
        words_seen += len(batch_idx)
    return {"n_words": [words_seen], "weights": [optimiser.weights.tobytes()]}


def _average_weights(copies: pa.Table) -> dict:
    """Average the replicas, weighted by word count, in a fixed order for deterministic rounding."""
    copies = copies.sort_by("weights")
    n_words = copies["n_words"].to_numpy()
    weights, _ = from_binary(copies["weights"].combine_chunks(), np.float32)
    mean = n_words / max(n_words.sum(), 1) @ weights.reshape(len(n_words), -1)
    return {
        "n_words": [int(n_words.sum())],
        "weights": [mean.astype(np.float32).tobytes()],
    }


def _score_batches(batches: Batches, shared: Broadcast) -> Iterator[dict]:
    lexicon, network, weights = shared.value
    log_counts = np.log(np.r_[lexicon.common.to_numpy(), 1])
    # Each shared token reserves one count for out-of-vocabulary words.
    is_shared = np.arange(network.n_tokens) >= lexicon.n_own
    log_totals = np.log(np.maximum(lexicon.token_counts + is_shared, 1))
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        keys = word_keys(words, lexicon.n_shared)
        tokens, rank = lexicon.look_up(keys)
        token_log_probs = network.log_probabilities(
            weights, network.neighbours(tokens, words.bounds), tokens
        )
        word_log_probs = token_log_probs + log_counts[rank] - log_totals[tokens]
        rare_idx = np.flatnonzero(rank < 0)
        yield {
            "document": batch["document"],
            "n_words": np.diff(words.bounds),
            "partial": reduce_segments(np.add, word_log_probs, words.bounds),
            "rare": to_lists(
                keys[rare_idx].view(np.int64), rare_idx.searchsorted(words.bounds)
            ),
        }
