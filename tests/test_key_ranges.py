"""Tests for balanced key range partitioning, using DuckDB as the source database."""

from collections import Counter
from datetime import date, datetime, timedelta

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillstock.sources.key_ranges import build_range_predicates


def measure_key_ranges(keys: list, n_ranges: int) -> tuple[list[int], int]:
    """Assert each row is in exactly one range, then return the range sizes and query count."""
    with duckdb.connect() as conn:
        conn.register("t", pa.table({"id": range(len(keys)), "key": keys}))
        queries = []

        def run_query(sql: str) -> list:
            queries.append(sql)
            return conn.sql(sql).fetchall()

        predicates = build_range_predicates(
            run_query, "t", "key", "1 = 1", n_ranges
        ) or ["true"]
        range_rows = [
            conn.sql(f"select id from t where {pred}").fetchall() for pred in predicates
        ]
    assert sorted(row_id for rows in range_rows for (row_id,) in rows) == list(
        range(len(keys))
    )
    assert len(predicates) <= n_ranges
    return [len(rows) for rows in range_rows], len(queries)


@pytest.mark.parametrize(
    "keys",
    [
        [*range(4000), 2**63 - 1],
        [-(2**63), *range(4000), *[None] * 300],
        [int(1.01**power) + power for power in range(4000)],
        [date.max, *[date(2025, 1, 1) + timedelta(days=n % 365) for n in range(4000)]],
        [
            datetime.min,
            *[datetime(2025, 1, 1) + timedelta(seconds=n * 1.7) for n in range(4000)],
        ],
    ],
)
def test_ranges_stay_balanced_with_outliers_and_skewed_keys(keys):
    range_sizes, n_queries = measure_key_ranges(keys, 8)
    assert len(range_sizes) == 8 and max(range_sizes) <= 1.3 * len(keys) / 8
    assert n_queries <= 16


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.one_of(
        st.lists(st.none() | key_strategy, min_size=1)
        for key_strategy in (
            st.integers(-(2**63), 2**63 - 1),
            st.integers(0, 9),
            st.decimals(-99, 99, places=2),
            st.dates(),
            st.datetimes(),
        )
    ),
    st.integers(2, 9),
)
def test_every_row_is_in_exactly_one_range(keys, count):
    range_sizes, _ = measure_key_ranges(keys, count)
    if all(isinstance(key, int) for key in keys):
        assert (
            max(range_sizes)
            <= 1.5 * len(keys) / count + max(Counter(keys).values()) + 1
        )
