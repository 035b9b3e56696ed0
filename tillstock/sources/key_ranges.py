"""Key ranges with balanced row counts, for reading a database table in parallel.

A single outlier order number or date skews equal-width ranges. Instead, the database computes a
histogram of the keys, and oversized bins are split until each holds a small fraction of one
partition. Only counts and min/max values are fetched, a bounded number per connection.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import accumulate

Key = int | float | Decimal | date | datetime

_BINS_PER_RANGE = 4
_SECOND = timedelta(seconds=1)


@dataclass(frozen=True)
class Bin:
    """A histogram bin with its minimum key, maximum key and row count."""

    low: Key
    high: Key
    rows: int


def build_range_predicates(
    run_query: Callable[[str], Iterable[Sequence]],
    table: str,
    column: str,
    where: str,
    n_ranges: int,
) -> list[str] | None:
    """Build up to ``n_ranges`` predicates that match each row once, including null keys.

    ``run_query`` executes SQL on the database. Rows matching ``where`` are split as evenly as
    duplicate keys allow. The last range is capped at the maximum key found, which excludes rows
    inserted with higher keys during the read or before a task retry.

    Return None if there are no non-null keys.
    """

    def compute_histogram(split_points: Sequence[Key]) -> tuple[list[Bin], int]:
        subquery = f"select {column} k, {_bin_index_sql(column, split_points)} b from {table} where {where}"
        aggregates = "min(k) lo, max(k) hi, count(k) keyed, count(*) total"
        stats = [
            tuple(row)
            for row in run_query(
                f"select {aggregates} from ({subquery}) binned group by b"
            )
        ]
        bins = [
            Bin(low, high, int(n_non_null))
            for low, high, n_non_null, _ in stats
            if n_non_null
        ]
        return sorted(bins, key=lambda b: b.low), sum(
            int(row[3] - row[2]) for row in stats
        )

    bins, n_null = compute_histogram([])
    if not bins:
        return None
    n_rows = n_null + sum(b.rows for b in bins)
    max_rows = math.ceil(n_rows / (n_ranges * _BINS_PER_RANGE))
    while new_splits := {
        point
        for b in bins
        if b.rows > max_rows
        for point in _get_split_points(b, max_rows)
    }:
        bins, _ = compute_histogram(
            sorted(
                new_splits.union(
                    _floor(b.low) for b in _merge_small_bins(bins, max_rows)
                )
            )
        )

    row_offsets = list(accumulate((b.rows for b in bins[:-1]), initial=n_null))
    boundary_indices = {
        min(
            range(len(bins)),
            key=lambda i: abs(row_offsets[i] - n_rows * step / n_ranges),
        )
        for step in range(1, n_ranges)
    }
    bounds = [
        _literal(_floor(bins[i].low))
        for i in sorted(boundary_indices)
        if row_offsets[i]
    ]
    max_key_filter = f"{column} <= {_literal(_ceiling(bins[-1].high))}"
    upper_filters = [*[f"{column} < {bound}" for bound in bounds], max_key_filter]
    remaining_ranges = [
        f"{column} >= {bound} and {upper}"
        for bound, upper in zip(bounds, upper_filters[1:], strict=True)
    ]
    return [f"({upper_filters[0]} or {column} is null)", *remaining_ranges]


def _get_split_points(large_bin: Bin, max_rows: int) -> set[Key]:
    """Return evenly spaced split points, each with at least one of the bin's keys on both sides."""
    low = _floor(large_bin.low)
    high = _floor(large_bin.high)
    n_splits = 4 * large_bin.rows // max_rows
    offsets = [(high - low) * (n / n_splits) for n in range(n_splits)]
    points = [
        _floor(low + offset) if isinstance(low, date) else low + int(offset)
        for offset in offsets
    ]
    return {point for point in (*points, high) if point > large_bin.low}


def _merge_small_bins(bins: Sequence[Bin], max_rows: int) -> list[Bin]:
    """Merge adjacent bins, up to ``max_rows`` rows each, to keep the histogram small."""
    merged = [bins[0]]
    for next_bin in bins[1:]:
        if (n_rows := merged[-1].rows + next_bin.rows) <= max_rows:
            merged[-1] = Bin(merged[-1].low, next_bin.high, n_rows)
        else:
            merged.append(next_bin)
    return merged


def _bin_index_sql(column: str, split_points: Sequence[Key], offset: int = 0) -> str:
    """Build a SQL expression that finds a key's bin index by binary search."""
    if not split_points:
        return str(offset)
    mid = len(split_points) // 2
    left = _bin_index_sql(column, split_points[:mid], offset)
    right = _bin_index_sql(column, split_points[mid + 1 :], offset + mid + 1)
    return f"case when {column} < {_literal(split_points[mid])} then {left} else {right} end"


def _floor(key: Key) -> Key:
    """Round down to a whole number, day or second, which all databases parse consistently."""
    if isinstance(key, datetime):
        return key.replace(microsecond=0)
    return key if isinstance(key, date) else math.floor(key)


def _ceiling(key: Key) -> Key:
    if isinstance(key, datetime):
        return _floor(key) + _SECOND if key < datetime.max - _SECOND else key
    return key if isinstance(key, date) else math.ceil(key)


def _literal(key: Key) -> str:
    return f"'{key}'" if isinstance(key, date) else str(key)
