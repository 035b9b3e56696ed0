"""Exact top-k search over one shard of posting lists, using best-first branch and bound.

The score of any document in an interval is bounded by the sum of the maximum impacts of the query's
posting lists in that interval. A sparse table answers each range maximum query in constant time.
The intervals with the highest upper bounds are split at their highest-impact document, which is
scored during the split. An interval is pruned once its upper bound cannot beat the k-th best hit.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillstock.llm.ragged import offsets_from_sizes, segment_ids, reduce_segments
from tillstock.llm.words import mix64


class PostingLists:
    """Concatenated posting lists, each sorted by document, with a sparse table for range maxima.

    The table stores impact ranks, which also identify the document. Ties are broken by hash so that
    a run of duplicate documents is split near its middle rather than at one end.
    """

    def __init__(
        self, term: np.ndarray, document: np.ndarray, impact: np.ndarray, n_terms: int
    ):
        keys = term.astype(np.int64) << 32 | document
        order = keys.argsort()
        self.keys = keys[order]
        self.impact = impact[order]
        self.bounds = offsets_from_sizes(np.bincount(term, minlength=n_terms))

        tiebreaker = (mix64(self.keys.view(np.uint64)) >> 44).view(np.int64)
        impact_order = (self.impact << 20 | tiebreaker).argsort()
        self.impact_of_rank = self.impact[impact_order]
        self.document_of_rank = document[order[impact_order]]

        n_levels = int(np.diff(self.bounds).max(initial=1)).bit_length()
        self._highest = np.zeros((n_levels, len(keys)), np.int32)
        self._highest[0, impact_order] = np.arange(len(keys))
        for level in range(1, n_levels):
            previous = self._highest[level - 1]
            half = 1 << level - 1
            np.maximum(
                previous[:-half], previous[half:], out=self._highest[level, :-half]
            )

    def highest_rank(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return the maximum impact rank in each posting list range. Ranges must be non-empty."""
        level = np.frexp(stop - start)[1] - 1
        table = self._highest.ravel()
        offset = level.astype(np.int64) * len(self.keys)
        return np.maximum(table[offset + start], table[offset + stop - (1 << level)])

    def seek(
        self, start: np.ndarray, document: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's insertion point and found flag in the list containing ``start``."""
        search_keys = self.keys[start] >> 32 << 32 | document
        positions = self.keys.searchsorted(search_keys)
        return positions, self.keys.take(positions, mode="clip") == search_keys


class Hits(NamedTuple):
    """Scored query-document pairs, stored as parallel arrays."""

    query: np.ndarray
    document: np.ndarray
    score: np.ndarray


class _TopKTracker:
    """Tracks each query's current top ``k`` hits and the threshold a new hit must beat."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.k = k
        self.hits = Hits(*np.zeros((3, 0), np.int64))
        self.score = min_scores
        self.document = np.full(len(min_scores), np.iinfo(np.int64).max)

    def admits(
        self, query: np.ndarray, document: np.ndarray, score: np.ndarray
    ) -> np.ndarray:
        return score + (document < self.document[query]) > self.score[query]

    def offer(self, hits: Hits) -> None:
        admitted = self.admits(*hits)
        if not admitted.any():
            return
        query, document, score = (
            np.r_[old, new[admitted]] for old, new in zip(self.hits, hits)
        )
        order = np.lexsort((document, -score, query))
        rank = np.arange(len(order)) - query[order].searchsorted(query[order])
        top_k = order[rank < self.k]
        kth = order[rank == self.k - 1]
        self.hits = Hits(query[top_k], document[top_k], score[top_k])
        self.score[query[kth]], self.document[query[kth]] = score[kth], document[kth]


@dataclass(frozen=True)
class _Intervals:
    """Document intervals starting at ``first``, each with the posting list ranges it covers."""

    query: np.ndarray
    first: np.ndarray
    bound: np.ndarray
    pivot: np.ndarray
    n_stretches: np.ndarray
    start: np.ndarray
    stop: np.ndarray

    @classmethod
    def measure(
        cls,
        index: PostingLists,
        query: np.ndarray,
        first: np.ndarray,
        interval_ids: np.ndarray,
        start: np.ndarray,
        stop: np.ndarray,
    ) -> "_Intervals":
        """Compute the upper bound and pivot of each interval, dropping those with no postings.

        ``interval_ids`` maps each posting list range to its interval.
        """
        nonempty = np.flatnonzero(start < stop)
        start, stop = start[nonempty], stop[nonempty]
        sizes = np.bincount(interval_ids[nonempty], minlength=len(query))
        active = np.flatnonzero(sizes)
        rank = index.highest_rank(start, stop)
        offsets = offsets_from_sizes(sizes[active])
        upper_bound = reduce_segments(np.add, index.impact_of_rank[rank], offsets)
        pivot = index.document_of_rank[reduce_segments(np.maximum, rank, offsets)]
        return cls(
            query[active], first[active], upper_bound, pivot, sizes[active], start, stop
        )

    @classmethod
    def concatenate(cls, *parts: "_Intervals") -> "_Intervals":
        return cls(*map(np.concatenate, zip(*[vars(part).values() for part in parts])))

    def where(self, mask: np.ndarray) -> "_Intervals":
        *fields, start, stop = vars(self).values()
        range_mask = np.repeat(mask, self.n_stretches)
        return _Intervals(
            *[values[mask] for values in fields], start[range_mask], stop[range_mask]
        )

    def split(self, index: PostingLists) -> tuple["_Intervals", Hits, "_Intervals"]:
        """Split at each pivot and return the left intervals, scored pivots and right intervals."""
        offsets = offsets_from_sizes(self.n_stretches)
        interval_ids = segment_ids(offsets)
        pos, found = index.seek(self.start, self.pivot[interval_ids])
        scores = reduce_segments(
            np.add, index.impact.take(pos, mode="clip") * found, offsets
        )
        return (
            self.measure(index, self.query, self.first, interval_ids, self.start, pos),
            Hits(self.query, self.pivot, scores),
            self.measure(
                index, self.query, self.pivot + 1, interval_ids, pos + found, self.stop
            ),
        )


def search_top_k(
    index: PostingLists,
    terms: np.ndarray,
    offsets: np.ndarray,
    k: int,
    min_scores: np.ndarray,
) -> Hits:
    """Return the top ``k`` documents for each query, breaking ties by lowest document index.

    Each query is a segment of distinct ``terms`` delimited by ``offsets``. Hits scoring below the
    query's entry in ``min_scores`` are excluded. That entry is raised in place to the k-th best
    score, so searches of later shards can start from the tighter threshold.

    To vectorize the search, each iteration splits every interval whose upper bound is at least the
    mean over its query's unpruned intervals, rather than one interval at a time.
    """
    top_k = _TopKTracker(min_scores, k)
    queries = np.arange(len(min_scores))
    ranges = segment_ids(offsets), index.bounds[terms], index.bounds[terms + 1]
    frontier = _Intervals.measure(index, queries, np.zeros_like(queries), *ranges)
    while (
        is_active := top_k.admits(frontier.query, frontier.first, frontier.bound)
    ).any():
        should_split = is_active & _at_least_mean(
            frontier.query, frontier.bound * is_active
        )
        left, hits, right = frontier.where(should_split).split(index)
        top_k.offer(hits)
        frontier = _Intervals.concatenate(
            frontier.where(is_active & ~should_split), left, right
        )
    return top_k.hits


def _at_least_mean(query: np.ndarray, upper_bound: np.ndarray) -> np.ndarray:
    """Return a mask of the upper bounds that are at least the mean of their query's nonzero bounds.

    The tolerance prevents rounding errors from excluding the maximum.
    """
    mean = np.bincount(query, upper_bound) / np.maximum(
        np.bincount(query, upper_bound > 0), 1
    )
    return upper_bound >= 0.999 * mean[query]
