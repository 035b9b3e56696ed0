"""Word tokenisation, as a Spark expression and as hashes inside tasks.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lower-cased.
Inside tasks a word is identified by a 64-bit hash, collision-free for words of up to eight bytes.
"""

import string
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstock.llm.ragged import (
    offsets_from_sizes,
    positions_in_segment,
    reduce_segments,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The increment and the two multipliers of the SplitMix64 generator.
STRIDE = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Lower-cases A-Z and maps every word delimiter byte to 0.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_CASE_FOLD_TABLE_NO_DIGITS = _CASE_FOLD_TABLE.translate(
    bytes.maketrans(string.digits.encode(), bytes(10))
)
_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

SET_DIGEST_TYPE = "struct<high: bigint, low: bigint>"

# Histogram buckets per power of two. 64-bit counts fall into at most 1,009 buckets.
_LEVELS_PER_DOUBLING = 16


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column) -> Column:
    """Tokenise a text into an array of words, in order."""
    return F.regexp_extract_all(lower_ascii(text), F.lit(WORD_PATTERN), 0)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def set_digests(hashes: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
    """Compute an order-independent 128-bit digest (:data:`SET_DIGEST_TYPE`) of each segment."""
    halves = [
        reduce_segments(np.add, mix64(hashes + salt), offsets) for salt in _MULTIPLIERS
    ]
    return pa.StructArray.from_arrays(
        [half.view(np.int64) for half in halves], ["high", "low"]
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, as byte offsets into ``data``, the newline-terminated texts.

    Text ``i`` starts at byte ``origins[i]`` and contains words ``bounds[i]`` to ``bounds[i + 1]``.
    """

    data: bytes
    folded: bytes
    origins: np.ndarray
    start: np.ndarray
    length: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, digits: bool = True) -> "Words":
        """Tokenise texts, which must be non-null. If ``digits`` is False, digits are delimiters."""
        data = b"\n".join([*texts.cast(pa.large_binary()).to_pylist(), bytes(8)])
        folded = data.translate(
            _CASE_FOLD_TABLE if digits else _CASE_FOLD_TABLE_NO_DIGITS
        )
        edges = np.flatnonzero(
            np.diff(np.frombuffer(folded, np.uint8) != 0, prepend=False)
        )
        start = edges[::2].copy()
        offsets = offsets_from_sizes(pc.binary_length(texts).to_numpy() + 1)
        return cls(
            data,
            folded,
            offsets,
            start,
            edges[1::2] - start,
            start.searchsorted(offsets),
        )

    def spellings(self) -> pa.Array:
        """Return each word as a string."""
        buffers = offsets_from_sizes(self.length), self.folded.translate(None, b"\0")
        return pa.LargeStringArray.from_buffers(
            len(self.length), *map(pa.py_buffer, buffers)
        )

    def leading(
        self, n_bytes: int, indices: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return each selected word's first ``n_bytes`` as an integer, hashed if over eight."""
        start = self.start[indices]
        length = np.minimum(self.length[indices], n_bytes)
        value = self._read(start, np.minimum(length, 8))
        for offset in range(8, n_bytes, 8):
            block_length = np.clip(length - offset, 0, 8)
            value = mix64(value) + self._read(
                start + np.minimum(length, offset), block_length
            )
        return value

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        hashes = mix64(self.leading(8))
        long_words = np.flatnonzero(self.length > 8)
        n_tail_blocks = (self.length[long_words] - 1) // 8
        block_offsets = 8 * (positions_in_segment(n_tail_blocks) + 1)
        blocks = self._read(
            np.repeat(self.start[long_words], n_tail_blocks) + block_offsets,
            np.minimum(
                np.repeat(self.length[long_words], n_tail_blocks) - block_offsets, 8
            ),
        )
        mixed = mix64(blocks + block_offsets.astype(np.uint64) * STRIDE)
        hashes[long_words] += reduce_segments(
            np.add, mixed, offsets_from_sizes(n_tail_blocks)
        )
        return hashes

    def _read(self, start: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.folded) - 7, "<u8", self.folded, strides=(1,))
        return uint64_view[start] & _LEADING_BYTE_MASKS[n_bytes]


def most_frequent(counts: DataFrame, key: str, limit: int) -> DataFrame:
    """Return up to ``limit`` rows of a materialised count table, by descending ``occurrences``.

    Only keys above a fixed share of all occurrences are ranked, so the final top-k merge task
    reads a bounded number of rows regardless of the partition count.
    """
    total = counts.agg(F.sum("occurrences")).first()[0] or 0
    candidates = counts.where(F.col("occurrences") > total // (64 * limit))
    return candidates.orderBy(F.desc("occurrences"), key).limit(limit)


def common_words(counts: DataFrame, limit: int) -> pd.Series:
    """Collect the counts of the :func:`most_frequent` words, indexed by word."""
    return _collect_word_counts(most_frequent(counts, "word", limit))


def words_above_cutoff(counts: DataFrame, limit: int) -> pd.Series:
    """Collect the counts of up to ``limit`` words, each more frequent than any excluded word.

    The cutoff comes from a histogram of the materialised counts, so no task has to sort the
    vocabulary. The result is unordered, and each histogram bucket is kept or dropped as a whole.
    """
    bucket = F.floor(F.log2("occurrences") * _LEVELS_PER_DOUBLING)
    histogram = dict(sorted(counts.groupBy(bucket).count().collect(), reverse=True))
    cumulative_counts = zip(histogram, accumulate(histogram.values()), strict=True)
    cutoff = next(
        (bucket_id for bucket_id, n_words in cumulative_counts if n_words > limit), -1
    )
    return _collect_word_counts(counts.where(bucket > cutoff))


def _collect_word_counts(top_counts: DataFrame) -> pd.Series:
    table = top_counts.toArrow()
    return pd.Series(
        table["occurrences"].to_numpy(), table["word"].to_numpy().view(np.uint64)
    )
