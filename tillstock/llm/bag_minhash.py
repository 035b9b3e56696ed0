"""Bags (multisets) of word shingles and their BagMinHash signatures (Ertl, 2018).

A shingle's weight is its occurrence count. Each of its weight levels 1, 2, 3, ... has a Poisson
process of rate 1 whose points are assigned to random signature slots. Each slot keeps the earliest
point from the levels present in the bag. Two bags match in a slot exactly when that point comes
from a level present in both, which happens with probability equal to their weighted Jaccard
similarity.

Levels are not enumerated individually. A range of levels is treated as one process with their
combined rate, and is split in two only if its first point falls within the time horizon.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash

from tillstock.llm.ragged import (
    offsets_from_sizes,
    segment_ids,
    positions_in_segment,
    reduce_segments,
)
from tillstock.llm.words import STRIDE, Words, mix64

SHINGLE_WORDS = 5

_UNFILLED = np.iinfo(np.uint64).max


def shingle_hashes(
    words: Words, width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ``width``-word shingle and the per-document offsets.

    A shorter document yields one shingle of all its words. A document with no words yields one
    shingle hashed from its raw bytes.
    """
    n_words = np.diff(words.bounds)
    padded_hashes = np.zeros(words.bounds[-1] + width * len(n_words), np.uint64)
    padded_hashes[np.arange(words.bounds[-1]) + width * segment_ids(words.bounds)] = (
        words.hashes()
    )
    doc_starts = words.bounds[:-1] + width * np.arange(len(n_words))
    for doc_index in np.flatnonzero(n_words == 0):
        content = words.data[words.origins[doc_index] : words.origins[doc_index + 1]]
        padded_hashes[doc_starts[doc_index]] = xxhash.xxh64_intdigest(content)

    n_windows = len(padded_hashes) - width + 1
    rolling_hashes = padded_hashes[:n_windows].copy()
    for step in range(1, width):
        rolling_hashes *= STRIDE
        rolling_hashes += padded_hashes[step : step + n_windows]
    n_shingles = np.maximum(n_words - width + 1, 1)
    return mix64(
        rolling_hashes[
            np.repeat(doc_starts, n_shingles) + positions_in_segment(n_shingles)
        ]
    ), offsets_from_sizes(n_shingles)


@dataclass(frozen=True)
class Bags:
    """Non-empty bags, stored as flat arrays of distinct ``elements`` and their ``weights``."""

    elements: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, offsets: np.ndarray) -> "Bags":
        """Build one bag per segment by counting the occurrences of each hash."""
        codes, unique_hashes = pd.factorize(hashes)
        packed_keys, weights = np.unique(
            segment_ids(offsets) << 32 | codes, return_counts=True
        )
        bag_offsets = packed_keys.searchsorted(np.arange(len(offsets)) << 32)
        return cls(unique_hashes[packed_keys & 0xFFFFFFFF], weights, bag_offsets)

    def totals(self) -> np.ndarray:
        """Return the total weight of each bag."""
        return reduce_segments(np.add, self.weights, self.bounds)

    def as_sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Expand bags into sets with one member per element and level, preserving their overlap."""
        levels = positions_in_segment(self.weights).astype(np.uint64)
        return np.repeat(
            self.elements, self.weights
        ) + levels * STRIDE, offsets_from_sizes(self.totals())


def minhash_signatures(bags: Bags, n_slots: int) -> np.ndarray:
    """Compute a signature of ``n_slots`` 32-bit values for each bag.

    Points are sampled up to a time horizon by which most bags have filled every slot. The remaining
    bags are retried with twice the horizon, which reproduces the same points and adds later ones.
    """
    bag_ids = segment_ids(bags.bounds)
    horizon = n_slots * (np.log(n_slots) + 2) / bags.totals()
    slots = np.full((len(horizon), n_slots), _UNFILLED)
    while (is_pending := (slots == _UNFILLED).any(axis=1)[bag_ids]).any():
        levels = _early_levels(
            bag_ids[is_pending],
            bags.elements[is_pending],
            bags.weights[is_pending],
            horizon,
        )
        _record_points(slots, *levels, horizon)
        horizon *= 2
    return slots.astype(np.uint32)


def _waiting_times(random_bits: np.ndarray) -> np.ndarray:
    """Convert the upper bits of random integers to exponential variates of rate 1."""
    return -np.log(((random_bits >> 11).view(np.int64) + 1) * 2.0**-53)


def _early_levels(
    bag_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray, horizon: np.ndarray
) -> list[np.ndarray]:
    """Return the bag ID, seed and first arrival time of each level with a point within the horizon.

    The hierarchy starts from the ranges (0, 1], (1, 2], (2, 4], (4, 8], ... When a range is split,
    one half, chosen uniformly at random, inherits its first point. The other half samples a new
    waiting time from that point.
    """
    n_ranges = np.frexp(weights - 1)[1] + 1
    range_index = positions_in_segment(n_ranges)
    bag_ids, elements, weights = (
        np.repeat(column, n_ranges) for column in (bag_ids, elements, weights)
    )
    lower_bounds = (1 << range_index) >> 1
    remaining_weights, widths = weights - lower_bounds, np.maximum(lower_bounds, 1)
    seeds = mix64(elements + (range_index + 1).astype(np.uint64) * STRIDE)
    times = _waiting_times(seeds) / widths

    levels = []
    while len(bag_ids):
        is_active = (times <= horizon[bag_ids]) & (remaining_weights > 0)
        is_leaf, needs_split = is_active & (widths == 1), is_active & (widths > 1)
        levels.append((bag_ids[is_leaf], seeds[is_leaf], times[is_leaf]))
        bag_ids, seeds, times, remaining_weights, widths = (
            np.repeat(column[needs_split], 2)
            for column in (bag_ids, seeds, times, remaining_weights, widths // 2)
        )
        is_upper = np.arange(len(bag_ids), dtype=np.uint64) % 2
        inherits_point = seeds % 2 == is_upper
        seeds = mix64(seeds - (is_upper + 1) * STRIDE)
        times = np.where(inherits_point, times, times + _waiting_times(seeds) / widths)
        remaining_weights = np.where(
            is_upper, remaining_weights - widths, remaining_weights
        )
    return [np.concatenate(column) for column in zip(*levels, strict=True)]


def _record_points(
    slots: np.ndarray,
    bag_ids: np.ndarray,
    seeds: np.ndarray,
    start_times: np.ndarray,
    horizon: np.ndarray,
) -> None:
    """Sample each level's points up to the horizon and keep the earliest point per slot.

    Points are sampled in batches of increasing size. A slot stores the point's time in its upper
    32 bits, for ordering, and its identifier in the lower 32 bits.
    """
    n_slots, n_sampled = slots.shape[1], 0
    while len(bag_ids):
        counters = np.arange(n_sampled + 1, 2 * n_sampled + 2, dtype=np.uint64)
        random_bits = mix64(seeds + counters[:, None] * STRIDE)
        times = np.cumsum(
            np.vstack([start_times, _waiting_times(mix64(random_bits))]), axis=0
        )
        in_horizon = times <= horizon[bag_ids]
        points = random_bits[in_horizon[:-1]]
        point_bag_ids = np.broadcast_to(bag_ids, random_bits.shape)[in_horizon[:-1]]
        time_bits = (
            times[:-1][in_horizon[:-1]]
            .astype(np.float32)
            .view(np.uint32)
            .astype(np.uint64)
        )
        slot_ids = ((points >> 32) * n_slots >> 32).view(np.int64)
        np.minimum.at(
            slots.ravel(),
            point_bag_ids * n_slots + slot_ids,
            time_bits << 32 | points & 0xFFFFFFFF,
        )
        bag_ids = bag_ids[in_horizon[-1]]
        seeds = seeds[in_horizon[-1]]
        start_times = times[-1][in_horizon[-1]]
        n_sampled += len(counters)
