"""Data skipping for key lookups in large clustered tables.

A key determines its partition, and its hash determines the bucket. Within that bucket's sorted
file, Parquet's row group and page min/max statistics narrow the scan to about one page.
"""

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstock.sinks.buckets import BUCKET

# Maximum keys to push down as equality predicates. Larger key sets use a range predicate.
MAX_PUSHDOWN_KEYS = 256

# Rows to probe. Usually enough to tell whether the keys fit the limit without a full scan.
_PROBE_ROWS = 8 * MAX_PUSHDOWN_KEYS


@dataclass(frozen=True)
class Search:
    """A key lookup: the ``partitions`` to scan and a filter ``condition`` that the keys satisfy.

    For small key sets, ``named`` holds each key's partition, hash and ``leading`` column values.
    """

    partitions: Collection[int]
    condition: Column
    leading: Sequence[str] = ()
    named: Collection[tuple] = ()

    @classmethod
    def of(
        cls, lookup_df: DataFrame, columns: Sequence[str], partition_sql: str
    ) -> "Search":
        """Build a search for a materialised DataFrame's keys. May match extra rows, never fewer."""
        leading_cols = columns[:2]
        first_col = F.col(columns[0])
        hash_sql = f"hash({', '.join(columns)})"
        keys_df = lookup_df.selectExpr(
            f"{partition_sql} as _partition", hash_sql, *leading_cols
        )
        probe_rows = keys_df.take(_PROBE_ROWS)
        distinct_keys = set(probe_rows)
        if len(probe_rows) == _PROBE_ROWS and len(distinct_keys) <= MAX_PUSHDOWN_KEYS:
            distinct_keys = keys_df.distinct().take(MAX_PUSHDOWN_KEYS + 1)
        if len(distinct_keys) <= MAX_PUSHDOWN_KEYS:
            condition = _matches_any_key(
                leading_cols, {key[2:] for key in distinct_keys}
            )
            return cls(
                {key[0] for key in distinct_keys},
                condition,
                leading_cols,
                distinct_keys,
            )
        partition_ids, low, high = keys_df.agg(
            F.collect_set("_partition"), F.min(first_col), F.max(first_col)
        ).first()
        return cls(
            set(partition_ids), first_col.between(low, high) | first_col.isNull()
        )

    def in_buckets(
        self, partition_ids: Collection[int], n_buckets: int
    ) -> tuple[str, Column]:
        """Return the bucket file glob and scan filter for the ``named`` keys in these partitions.

        Every bucket has a page whose range covers a given key, so the filter ties keys to buckets.
        """
        keys = {
            (pid * n_buckets + key_hash % n_buckets, *values)
            for pid, key_hash, *values in self.named
            if pid in partition_ids
        }
        bucket_ids = ",".join({f"{bucket % n_buckets:05}" for bucket, *_ in keys})
        return f"*_{{{bucket_ids}}}.*", _matches_any_key([BUCKET, *self.leading], keys)


def _matches_any_key(columns: Sequence[str], keys: Collection[Sequence]) -> Column:
    """Match keys by equality, since Parquet prunes pages by only the range of a long IN list."""
    first_col, *other_cols = columns
    suffixes = defaultdict(list)
    for value, *suffix in keys:
        suffixes[value].append(suffix)
    predicates = {value: F.col(first_col).eqNullSafe(value) for value in suffixes}
    return _balanced_or(
        [
            (
                predicates[v] & _matches_any_key(other_cols, suffixes[v])
                if other_cols
                else predicates[v]
            )
            for v in suffixes
        ]
    )


def _balanced_or(conditions: Sequence[Column]) -> Column:
    """OR the conditions as a balanced tree; a chain of hundreds is too deep for the planner."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    mid = len(conditions) // 2
    return _balanced_or(conditions[:mid]) | _balanced_or(conditions[mid:])
