"""Exact deduplication using polynomial fingerprints computed in chunks.

A fingerprint is the sum of ``byte * HASH_BASE ** position`` over the normalised text, modulo each
of two primes. A chunk's partial hash is its own hash times ``HASH_BASE ** offset``, so the chunks
of a large document can be hashed in separate tasks and summed. Fingerprints only identify candidate
duplicates, which are then verified by comparing every chunk.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.llm.documents import (
    DOCUMENT_KEY_TYPE,
    describe_groups,
    deduplicate_documents,
    keyed_texts,
    with_texts,
)
from tillstock.llm.ragged import (
    offsets_from_sizes,
    from_binary,
    segment_ids,
    positions_in_segment,
    to_binary,
)
from tillstock.llm.storage import Store, stored, workspace
from tillstock.llm.words import lower_ascii
from tillstock.llm.workers import Batches, map_batches, split_batches
from tillstock.operators.joins import null_safe_join
from tillstock.runtime.literals import create_empty_df

HASH_BASE = 1_000_003
PRIMES = (2**31 - 1, 2**31 - 19)
CHUNK_BYTES = 1 << 16

_CHUNK_SCHEMA = f"document {DOCUMENT_KEY_TYPE}, n_bytes long, offset long, chunk binary"
_PARTIAL_HASH_SCHEMA = f"{_CHUNK_SCHEMA}, shares array<long>, text_sha256 string"


def exact_duplicates(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    primes: Sequence[int] = PRIMES,
    digests: bool = False,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, document, rows, text_sha256`` per document.

    Texts are duplicates if they are identical after lower-casing A-Z; null is treated as empty.
    Each group keeps the document with the largest id, or a null id if there is no other. Duplicate
    input rows produce one output row but each counts towards ``group_size``; see
    :mod:`tillstock.llm.documents`. The SHA-256 of the normalised text is informational only, and is
    null unless ``digests`` is true.
    """
    if not 0 < chunk_bytes <= 1 << 24:
        raise ValueError("chunks must hold between 1 byte and 16 MiB")
    spark = docs.sparkSession
    with workspace(spark, "exact-dedup") as store:
        fingerprints = store(
            compute_fingerprints(docs, store, chunk_bytes, primes, digests)
        )
        shared_fingerprints = (
            fingerprints.groupBy("fingerprint").count().where("count > 1").drop("count")
        )
        candidates = fingerprints.select("document", "fingerprint")
        candidates = store(
            null_safe_join(
                candidates, shared_fingerprints, ["fingerprint"], "left_semi"
            )
        )
        texts = with_texts(candidates.select("document"), docs)
        chunks = store(
            map_batches(texts, _split_into_chunks, _CHUNK_SCHEMA, chunk_bytes)
            .drop("n_bytes")
            .distinct()
        )

        # Resolve hash collisions by regrouping candidates that differ from the canonical document.
        groups = [
            create_empty_df(
                spark, f"document {DOCUMENT_KEY_TYPE}, keeper {DOCUMENT_KEY_TYPE}"
            )
        ]
        while not candidates.isEmpty():
            compared = store(_verify_candidates(candidates, chunks))
            groups.append(compared.where("same").select("document", "keeper"))
            candidates = compared.where("not same").select("document", "fingerprint")
        return stored(
            describe_groups(
                fingerprints, reduce(DataFrame.union, groups), "text_sha256"
            )
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row of ``docs`` per :func:`exact_duplicates` group, preserving all columns."""
    return deduplicate_documents(docs, exact_duplicates(docs))


def compute_fingerprints(
    docs: DataFrame,
    store: Store,
    chunk_bytes: int = CHUNK_BYTES,
    primes: Sequence[int] = PRIMES,
    digests: bool = False,
) -> DataFrame:
    """Return ``document, text_sha256, rows, fingerprint``, independent of the chunk size.

    A text's first chunk is hashed in the task that reads it. Only the remaining chunks are
    rebalanced across tasks, so the text of a single-chunk document is never shuffled.
    """
    digest = F.when(F.lit(digests), F.sha2(lower_ascii(F.col("text")), 256))
    texts = keyed_texts(docs).withColumn("text_sha256", digest)
    first_pass = store(
        map_batches(
            texts, _hash_first_chunks, _PARTIAL_HASH_SCHEMA, chunk_bytes, primes
        )
    )
    remaining_chunks = first_pass.where("offset > 0").drop("shares").hint("rebalance")
    hashed = first_pass.where("offset = 0").union(
        map_batches(
            remaining_chunks, _hash_chunks, _PARTIAL_HASH_SCHEMA, chunk_bytes, primes
        )
    )
    row_count = "count_if(offset = 0)"
    hash_exprs = [
        f"sum(shares[{i}]) div {row_count} % {prime}" for i, prime in enumerate(primes)
    ]
    return hashed.groupBy("document", "text_sha256").agg(
        F.expr(f"{row_count} as rows"),
        F.expr(f"struct(max(n_bytes), {', '.join(hash_exprs)}) as fingerprint"),
    )


def _verify_candidates(candidates: DataFrame, chunks: DataFrame) -> DataFrame:
    """Flag each candidate as ``same`` if its text equals that of its canonical document.

    The canonical document is the one with the largest key for that fingerprint. Chunks are compared
    pairwise as they stream through the join, and large duplicate groups are split across tasks.
    """
    canonical_docs = candidates.groupBy("fingerprint").agg(
        F.max("document").alias("document")
    )
    canonical_chunks = canonical_docs.join(chunks, "document").selectExpr(
        "fingerprint", "offset", "document as keeper", "chunk as original"
    )
    pairs = null_safe_join(
        candidates.join(chunks, "document"),
        canonical_chunks,
        ["fingerprint", "offset"],
        "inner",
    )
    return pairs.groupBy("document", "fingerprint", "keeper").agg(
        F.expr("bool_and(chunk = original) as same")
    )


def _split_into_chunks(batches: Batches, chunk_bytes: int) -> Iterator[dict]:
    """Split each normalised text into byte chunks; an empty text yields one empty chunk."""
    for batch in split_batches(batches):
        data, bounds = from_binary(pc.ascii_lower(batch["text"]), np.uint8)
        n_bytes = np.diff(bounds)
        n_chunks = np.maximum(-(-n_bytes // chunk_bytes), 1)
        row_idx, offset = (
            segment_ids(offsets_from_sizes(n_chunks)),
            positions_in_segment(n_chunks) * chunk_bytes,
        )
        yield {
            **{
                name: batch[name].take(row_idx)
                for name in batch.column_names
                if name != "text"
            },
            "n_bytes": n_bytes[row_idx],
            "offset": offset,
            "chunk": to_binary(data, np.r_[bounds[row_idx] + offset, len(data)]),
        }


def _hash_first_chunks(
    batches: Batches, chunk_bytes: int, primes: Sequence[int]
) -> Iterator[dict]:
    powers = _base_powers(chunk_bytes, primes)
    for chunks in _split_into_chunks(batches, chunk_bytes):
        first_mask = chunks["offset"] == 0
        partial_hashes = [
            _partial_hash(chunk, 0, powers, primes) if is_first else None
            for chunk, is_first in zip(
                chunks["chunk"].to_pylist(), first_mask, strict=True
            )
        ]
        unhashed = pc.if_else(
            first_mask, pa.scalar(None, pa.large_binary()), chunks["chunk"]
        )
        yield {**chunks, "chunk": unhashed, "shares": partial_hashes}


def _hash_chunks(
    batches: Batches, chunk_bytes: int, primes: Sequence[int]
) -> Iterator[dict]:
    powers = _base_powers(chunk_bytes, primes)
    for batch in split_batches(batches, "chunk"):
        rows = zip(batch["chunk"].to_pylist(), batch["offset"].to_pylist(), strict=True)
        yield {
            **{name: batch[name] for name in batch.column_names},
            "chunk": pa.nulls(batch.num_rows, pa.binary()),
            "shares": [
                _partial_hash(chunk, offset, powers, primes) for chunk, offset in rows
            ],
        }


def _partial_hash(
    chunk: bytes, offset: int, powers: np.ndarray, primes: Sequence[int]
) -> list[int]:
    """Return the chunk's hash times ``HASH_BASE ** offset``, modulo each prime."""
    hashes = (
        powers[:, : len(chunk)] @ np.frombuffer(chunk, np.uint8).astype(np.int64)
    ).tolist()
    return [
        value * pow(HASH_BASE, offset, prime) % prime
        for value, prime in zip(hashes, primes, strict=True)
    ]


def _base_powers(count: int, primes: Sequence[int]) -> np.ndarray:
    """Precompute at least ``count`` modular powers of ``HASH_BASE``, with one row per prime."""
    powers = np.ones((len(primes), 1), np.int64)
    while (n_powers := powers.shape[1]) < count:
        multiplier = np.array([[pow(HASH_BASE, n_powers, prime)] for prime in primes])
        powers = np.hstack([powers, powers * multiplier % np.array(primes)[:, None]])
    return powers
