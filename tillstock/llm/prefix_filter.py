"""Candidate filtering for an exact set-similarity join, using an inverted index of prefixes.

With all sets in one global order, rarest element first, two sets of Jaccard similarity ``t`` share
an element among the first ``size - ceil(t * size) + 1`` of each (Xiao et al., "Efficient Similarity
Joins for Near Duplicate Detection", 2008). Their sizes, the positions of that element and a parity
bitmap of each set then bound their overlap. The filters produce no false negatives.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.llm.cells import (
    BUNDLE_SCHEMA,
    group_by_cell,
    choose_cell_count,
    map_cells,
)
from tillstock.llm.ragged import (
    offsets_from_sizes,
    from_binary,
    segment_ids,
    positions_in_segment,
    reduce_segments,
    to_binary,
)
from tillstock.llm.storage import Store
from tillstock.llm.tiles import cross_tiles
from tillstock.llm.words import words_above_cutoff
from tillstock.llm.workers import Batches, slices_by_weight, map_batches

BLOCK_POSTINGS = 4096
SKETCH_SCHEMA = "size int, prefix binary, bitmap binary"

# A tile ID packs the token into the upper 32 bits and the block into the lower 32 bits.
_POSTING_DTYPE = np.dtype(
    [("tile", "i8"), ("item", "i8"), ("size", "i4"), ("position", "i4")]
)
_POSTING_SCHEMA = "tile long, item long, size int, position int, bitmap binary"
_SPLIT_TOKENS = 1 << 20
_PAIRS_PER_BATCH = 1 << 16
_MAX_BITMAP_WIDTH = 64


def build_sketches(
    elements: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> dict:
    """Build the :data:`SKETCH_SCHEMA` columns for sets already sorted in the global order.

    Each element flips one bit of the bitmap, so the Hamming distance between two bitmaps is at most
    the size of their sets' symmetric difference.
    """
    sizes = np.diff(offsets)
    prefix_sizes = sizes + (-sizes * threshold.numerator) // threshold.denominator + 1
    prefixes = elements[
        np.repeat(offsets[:-1], prefix_sizes) + positions_in_segment(prefix_sizes)
    ]

    widths = _bitmap_widths(sizes, threshold)
    bitmap_offsets = offsets_from_sizes(widths)
    set_ids = segment_ids(offsets)
    word_idx = bitmap_offsets[set_ids] + (
        (elements >> 6).view(np.int64) & (widths - 1)[set_ids]
    )
    bitmaps = np.zeros(bitmap_offsets[-1], np.uint64)
    np.bitwise_xor.at(bitmaps, word_idx, np.uint64(1) << (elements & 63))
    return {
        "size": sizes,
        "prefix": to_binary(
            (prefixes >> 32).astype(np.int32), offsets_from_sizes(prefix_sizes)
        ),
        "bitmap": to_binary(bitmaps, bitmap_offsets),
    }


def find_candidate_postings(
    sketches: DataFrame,
    threshold: Fraction,
    store: Store,
    block_postings: int = BLOCK_POSTINGS,
) -> DataFrame:
    """Return ``token, item`` postings that pass all filters with another item under the same token.

    ``sketches`` is a materialised table of an integer ``item`` and its :data:`SKETCH_SCHEMA`
    columns. Pairs are only enumerated inside tasks, so the result is never larger than the index.
    A hot token with more than ``block_postings`` items is split into blocks, and items with no
    candidate in their own block are then compared with all of the token's other items.
    """
    # A sample of the items is enough to decide which tokens to split, and into how many blocks.
    stride = max(block_postings // 256, 1)
    sample_counts = map_batches(
        sketches.where(f"item % {stride} = 0").select("prefix"),
        _count_prefix_tokens,
        "word long, n long",
    )
    token_counts = store(
        sample_counts.groupBy("word").agg((F.sum("n") * stride).alias("occurrences"))
    )
    n_cells = choose_cell_count(token_counts.agg(F.sum("occurrences")).first()[0] or 0)
    hot_tokens = words_above_cutoff(
        token_counts.where(F.col("occurrences") > block_postings), _SPLIT_TOKENS
    )
    blocks = sketches.sparkSession.sparkContext.broadcast(
        -(-hot_tokens // block_postings)
    )

    def apply_filters(
        df: DataFrame, to_postings: Callable[[Batches], Batches]
    ) -> DataFrame:
        schema = f"{BUNDLE_SCHEMA}, bitmaps binary"
        bundles = map_batches(
            df, lambda batches: _bundle_postings(to_postings(batches), n_cells), schema
        )
        return store(
            map_cells(bundles, _filter_candidates, "token long, item long", threshold)
        )

    sketches = sketches.select("item", "size", "prefix", "bitmap")
    candidates = apply_filters(
        sketches, lambda batches: map(pa.record_batch, _build_postings(batches, blocks))
    )
    if hot_tokens.empty:
        return candidates
    hot_postings = (
        map_batches(sketches, _build_postings, _POSTING_SCHEMA, blocks, True)
        .withColumn("token", F.shiftright("tile", 32))
        .join(
            candidates.distinct().withColumn("open", F.lit(False)),
            ["token", "item"],
            "left",
        )
    )
    tiled = cross_tiles(
        store(hot_postings.fillna(True, "open")), "token", F.lit(1), block_postings
    )
    tiled = tiled.withColumn(
        "tile", F.expr("shiftleft(token, 32) | (tile & 4294967295)")
    )
    return candidates.union(apply_filters(tiled, iter))


def _count_prefix_tokens(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        tokens, counts = np.unique(
            from_binary(batch["prefix"], np.int32)[0], return_counts=True
        )
        yield {"word": tokens, "n": counts}


def _build_postings(
    batches: Batches, blocks: Broadcast, only_split: bool = False
) -> Iterator[dict]:
    split_tokens = blocks.value.index
    n_blocks = np.r_[blocks.value.to_numpy(), 1]
    for batch in batches:
        tokens, offsets = from_binary(batch["prefix"], np.int32)
        tokens = tokens.astype(np.int64)
        split_idx = split_tokens.get_indexer(tokens.view(np.uint64))
        selection = split_idx >= 0 if only_split else slice(None)
        rows = batch.take(segment_ids(offsets)[selection])
        yield {
            "tile": tokens[selection] << 32
            | rows["item"].to_numpy() % n_blocks[split_idx[selection]],
            "position": positions_in_segment(np.diff(offsets))[selection],
            **{name: rows[name] for name in ("item", "size", "bitmap")},
        }


def _bundle_postings(batches: Batches, n_cells: int) -> Iterator[dict]:
    for batch in batches:
        cells, order, offsets = group_by_cell(batch["tile"].to_numpy(), n_cells)
        fields = [batch[name].to_numpy()[order] for name in _POSTING_DTYPE.names]
        words, word_offsets = from_binary(batch["bitmap"].take(order), np.uint64)
        yield {
            "cell": cells,
            "records": to_binary(np.rec.fromarrays(fields, _POSTING_DTYPE), offsets),
            "bitmaps": to_binary(words, word_offsets[offsets]),
        }


def _bitmap_widths(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return bitmap widths, in 64-bit words, large enough to separate unrelated and similar sets."""
    target_bits = (
        2.25 * _max_symmetric_difference(2 * sizes.astype(np.int64), threshold) + 32
    )
    return np.clip(
        2 ** np.ceil(np.log2(target_bits / 64)), 1, _MAX_BITMAP_WIDTH
    ).astype(np.int64)


def _max_symmetric_difference(
    total_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the maximum symmetric difference of two similar sets, given their combined size."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    return total_size * (denominator - numerator) // (denominator + numerator)


def _filter_candidates(batch: pa.RecordBatch, threshold: Fraction) -> dict:
    records, _ = from_binary(batch["records"], _POSTING_DTYPE)
    keys = pd.factorize(records["tile"])[0] << 32 | records["size"]
    order = keys.argsort()
    postings, keys = records[order], keys[order]
    size = keys & 0xFFFFFFFF
    widths = _bitmap_widths(records["size"], threshold)
    bitmaps = _Bitmaps(from_binary(batch["bitmaps"], np.uint64)[0], widths, order)

    # Positional filter: if this is the first element two sets share, the rest of their overlap
    # follows it. That bounds the size of a match; at position 0 it reduces to the length filter.
    numerator = threshold.numerator
    num_plus_denom = threshold.numerator + threshold.denominator
    max_match_size = (size - postings["position"]) * num_plus_denom // numerator - size
    max_keys = keys - size + np.clip(max_match_size, 0, 0xFFFFFFFF)
    n_pairs = np.maximum(
        keys.searchsorted(max_keys, "right") - np.arange(len(keys)) - 1, 0
    )

    is_candidate = np.zeros(len(keys), bool)
    for rows in slices_by_weight(n_pairs, _PAIRS_PER_BATCH):
        small = np.repeat(np.arange(rows.start, rows.stop), n_pairs[rows])
        large = small + 1 + positions_in_segment(n_pairs[rows])
        max_distance = _max_symmetric_difference(size[small] + size[large], threshold)
        passed = bitmaps.close_pairs(small, large, max_distance)
        passed = passed[size[small[passed]] <= max_match_size[large[passed]]]
        is_candidate[small[passed]] = is_candidate[large[passed]] = True
    return {
        "token": postings["tile"][is_candidate] >> 32,
        "item": postings["item"][is_candidate],
    }


class _Bitmaps:
    """Variable-width parity bitmaps. XORing a bitmap's halves gives the set's half-width bitmap."""

    def __init__(self, words: np.ndarray, widths: np.ndarray, order: np.ndarray):
        offsets = offsets_from_sizes(widths)
        self.words = words
        self.starts = offsets[order]
        self.widths = widths[order]
        self.narrowest = reduce_segments(np.bitwise_xor, words, offsets)[order]

    def close_pairs(
        self, small: np.ndarray, large: np.ndarray, max_distance: np.ndarray
    ) -> np.ndarray:
        """Return the indices of pairs whose Hamming distance is at most ``max_distance``.

        Bitmaps are compared at the smaller set's width.
        """
        lower_bound = np.bitwise_count(self.narrowest[small] ^ self.narrowest[large])
        pairs = np.flatnonzero(lower_bound <= max_distance)
        width_keys = self.widths[small[pairs]] << 16 | self.widths[large[pairs]]
        matches = [pairs[:0]]
        for width_key in np.unique(width_keys).tolist():
            group = pairs[width_keys == width_key]
            width = width_key >> 16
            large_bitmaps = self._rows(large[group], width_key & 0xFFFF).reshape(
                len(group), -1, width
            )
            diff_bits = np.bitwise_xor.reduce(large_bitmaps, axis=1) ^ self._rows(
                small[group], width
            )
            matches.append(
                group[np.bitwise_count(diff_bits).sum(axis=1) <= max_distance[group]]
            )
        return np.concatenate(matches)

    def _rows(self, indices: np.ndarray, width: int) -> np.ndarray:
        return self.words[self.starts[indices, None] + np.arange(width)]
