"""Per-document token counts, computed from the subword count of each distinct pre-token."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.llm.documents import DOCUMENT_KEY_TYPE, keyed_texts
from tillstock.llm.ragged import segment_ids, to_lists
from tillstock.llm.storage import stored
from tillstock.llm.tokenizer import (
    TEXT_BATCH_BYTES,
    StretchTokenizer,
    broadcast_tokenizer,
)
from tillstock.llm.words import most_frequent
from tillstock.llm.workers import Batches, map_batches, split_batches

_MAX_BROADCAST_TOKEN_LENGTH = 64


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    limit: int = 2048,
    broadcast_rows: int = 1 << 18,
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens, over_limit`` per document, without storing token ids.

    The subword model runs once per distinct pre-token in the corpus. The subword counts are joined
    to each document's pre-token frequencies and summed. The ``broadcast_rows`` most frequent
    pre-tokens use a broadcast join, which keeps hot keys and most rows out of the shuffle; the
    rest use a regular join.

    Each special token in a text counts as one token, and none are added. Null or empty text has
    zero bytes and zero tokens. Rows are deduplicated; see :mod:`tillstock.llm.documents`.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    texts = keyed_texts(docs)
    piece_counts = stored(pieces_per_pre_token(texts, tokenizer))
    broadcastable = piece_counts.where(
        F.octet_length("pre_token") <= _MAX_BROADCAST_TOKEN_LENGTH
    )
    frequent = most_frequent(broadcastable, "pre_token", broadcast_rows).select(
        "pre_token", "n_pieces"
    )

    # Aggregate each document's frequent pre-tokens into one row; keep one row per rare pre-token.
    subtotals = (
        pre_token_frequencies(texts, tokenizer)
        .join(F.broadcast(frequent), "pre_token", "left")
        .groupBy(
            "document",
            "n_bytes",
            F.expr("if(n_pieces is null, pre_token, null) as rare"),
        )
        .agg(
            F.expr("sum(frequency * nvl(n_pieces, 1)) as weight"),
            F.expr("count_if(nvl(place, 0) = 0) as rows"),
        )
    )
    # Salt null join keys so that rows without a rare pre-token do not skew a single partition.
    salted_condition = F.expr("nvl(rare, string(hash(document))) = pre_token")
    return (
        subtotals.join(piece_counts, salted_condition, "left")
        .groupBy("document", "n_bytes")
        .agg(
            F.expr(
                "nvl(sum(weight * nvl2(rare, n_pieces, 1)), 0) div sum(rows) as n_tokens"
            )
        )
        .select("document.doc_id", "n_bytes", "n_tokens")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )


def pieces_per_pre_token(texts: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Return ``pre_token, occurrences, n_pieces`` for each distinct pre-token in ``texts``."""
    partial_counts = map_batches(
        texts.select("text"),
        _count_pre_tokens,
        "pre_token string, count long",
        tokenizer,
    )
    total_counts = partial_counts.groupBy("pre_token").agg(
        F.sum("count").alias("occurrences")
    )
    schema = "pre_token string, occurrences long, n_pieces long"
    return map_batches(total_counts, _count_pieces, schema, tokenizer)


def pre_token_frequencies(texts: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Return ``document, n_bytes, place, pre_token, frequency`` per document and pre-token.

    The last three columns are null for documents with no tokens.
    """
    entry_type = "struct<pre_token: string, frequency: int>"
    schema = f"document {DOCUMENT_KEY_TYPE}, n_bytes long, entries array<{entry_type}>"
    return (
        map_batches(texts, _count_pre_tokens_per_document, schema, tokenizer)
        .select(
            "document", "n_bytes", F.posexplode_outer("entries").alias("place", "entry")
        )
        .select("document", "n_bytes", "place", "entry.*")
    )


def _count_pre_tokens(batches: Batches, definition: Broadcast) -> Iterator[dict]:
    tokenizer = StretchTokenizer.of(definition.value)
    for batch in split_batches(batches, limit=TEXT_BATCH_BYTES):
        pre_tokens, codes, _ = tokenizer.pre_tokens(batch["text"])
        yield {
            "pre_token": pre_tokens,
            "count": np.bincount(codes, minlength=len(pre_tokens)),
        }


def _count_pieces(batches: Batches, definition: Broadcast) -> Iterator[dict]:
    tokenizer = StretchTokenizer.of(definition.value)
    for batch in batches:
        yield {
            "pre_token": batch["pre_token"],
            "occurrences": batch["occurrences"],
            "n_pieces": tokenizer.pieces(batch["pre_token"]).value_lengths(),
        }


def _count_pre_tokens_per_document(
    batches: Batches, definition: Broadcast
) -> Iterator[dict]:
    tokenizer = StretchTokenizer.of(definition.value)
    for batch in split_batches(batches, limit=TEXT_BATCH_BYTES):
        pre_tokens, codes, offsets = tokenizer.pre_tokens(batch["text"])
        pairs, frequency = np.unique(
            segment_ids(offsets) << 32 | codes, return_counts=True
        )
        entries = pa.StructArray.from_arrays(
            [pre_tokens.take(pairs & 0xFFFFFFFF), frequency.astype(np.int32)],
            ["pre_token", "frequency"],
        )
        yield {
            "document": batch["document"],
            "n_bytes": pc.binary_length(batch["text"]),
            "entries": to_lists(
                entries, pairs.searchsorted(np.arange(len(offsets)) << 32)
            ),
        }
