"""Distribute stored rows across tasks with filters instead of a full shuffle.

A report row is several times larger in a shuffle than in Parquet. When the files are sorted, a key
range filter skips nearly all of their pages, so each task can read its own range directly from
storage.
"""

import math
from collections.abc import Callable, Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillstock.runtime import files
from tillstock.runtime.scratch import COMPRESSION_OPTIONS, materialise, passing_folder

# Up to this size on disk, a shuffle is cheaper than the extra steps needed to avoid it.
LARGE_BYTES = 32 << 20

# Rows sorted per task. Input splits are sized in bytes on disk, a poor proxy for row count.
ROWS_PER_TASK = 1_000_000
MIN_ROWS_PER_TASK = 25_000

# Each task opens every file, which is only worthwhile if it reads about this many rows from each.
MIN_ROWS_PER_READ = 500

# Parquet writer options for files that still need sorting, and for sorted files.
BOUNDED_FILE_OPTIONS = {**COMPRESSION_OPTIONS, "maxRecordsPerFile": str(ROWS_PER_TASK)}
SORTED_FILE_OPTIONS = {**COMPRESSION_OPTIONS, "parquet.page.row.count.limit": "4096"}


def is_large(rows: DataFrame) -> bool:
    """Return whether the input files of ``rows`` total more than :data:`LARGE_BYTES`."""
    sizes = (
        files.get_total_bytes(rows.sparkSession, unquote(uri))
        for uri in rows.inputFiles()
    )
    return any(total_bytes > LARGE_BYTES for total_bytes in accumulate(sizes))


def observe_splits(source_df: DataFrame, observation: Observation) -> DataFrame:
    """Attach an observation of the largest split's row count, for :func:`subdivide_splits`."""
    # Spark reserves 2^33 IDs per partition and assigns them to its rows consecutively.
    row_number = F.monotonically_increasing_id() % 2**33 + 1
    return source_df.observe(observation, F.max(row_number).alias("most_rows"))


def subdivide_splits(
    rows: DataFrame, column: str, source: DataFrame | Observation
) -> DataFrame:
    """Divide ``rows``, derived from ``source``, into tasks of about :data:`ROWS_PER_TASK` rows.

    An oversized split is read by several tasks, each keeping one hash bucket of ``column``. Equal
    values stay together, so they still compress well after sorting. To avoid counting the source
    table, pass the observation from :func:`observe_splits` instead.
    """
    if isinstance(source, Observation):
        max_rows = source.get["most_rows"]
    else:
        max_rows = (
            source.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
    n_buckets = math.ceil((max_rows or 0) / ROWS_PER_TASK)
    if n_buckets <= 1:
        return rows
    bucket = F.pmod(F.xxhash64(column), F.lit(n_buckets))
    return concat_partitions([rows.where(bucket == i) for i in range(n_buckets)])


def summarise_ranges(
    rows: DataFrame,
    keys: Sequence[str],
    summarise: Callable[[DataFrame], DataFrame],
    folder: str | None = None,
) -> DataFrame:
    """Apply ``summarise`` to each key range and materialise the result. Equal keys share a range.

    ``rows`` is sorted within partitions; see :func:`subdivide_splits`. If :func:`key_ranges`
    returns no ranges, ``summarise`` receives all rows at once and shuffles them.
    """
    with passing_folder(rows.sparkSession, "sorted") as temp_folder:
        stored = materialise(
            rows.sortWithinPartitions(*keys), temp_folder, SORTED_FILE_OPTIONS
        )
        summaries = [
            summarise(range_df) for range_df in key_ranges(stored, keys) or [stored]
        ]
        return materialise(concat_partitions(summaries), folder, BOUNDED_FILE_OPTIONS)


def materialise_sorted(
    rows: DataFrame, order: Sequence[str], is_bounded: bool = False
) -> DataFrame:
    """Materialise ``rows`` as individually sorted scratch files.

    Rows are first split into files small enough for one task to sort, unless ``is_bounded``
    indicates that every partition is already small enough.
    """
    bounded_df = (
        rows
        if is_bounded
        else read_partition_per_file(materialise(rows, options=BOUNDED_FILE_OPTIONS))
    )
    return materialise(
        bounded_df.sortWithinPartitions(*order), options=SORTED_FILE_OPTIONS
    )


def read_partition_per_file(stored: DataFrame) -> DataFrame:
    """Read an entire Parquet table with one partition per file."""
    return concat_partitions(split_by_file(stored))


def split_by_file(stored: DataFrame) -> list[DataFrame]:
    """Read each Parquet file in full as a single partition, or return ``[stored]`` if none."""
    reader = stored.sparkSession.read.schema(stored.schema)
    return [
        reader.parquet(unquote(uri)).coalesce(1) for uri in stored.inputFiles()
    ] or [stored]


def choose_rows_per_task(
    stored: DataFrame, n_rows: int, fewest_tasks: int = 1
) -> int | None:
    """Return the number of rows each task should read, or None if a shuffle is preferable."""
    cores = stored.sparkSession.sparkContext.defaultParallelism
    task_rows = min(ROWS_PER_TASK, max(math.ceil(n_rows / cores), MIN_ROWS_PER_TASK))
    typical_rows = min(task_rows, n_rows / fewest_tasks)
    is_efficient = n_rows > task_rows and typical_rows >= MIN_ROWS_PER_READ * len(
        stored.inputFiles()
    )
    return task_rows if is_efficient else None


def key_ranges(
    stored: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> list[DataFrame] | None:
    """Split files sorted by ``keys`` into ascending single-partition ranges, with nulls last.

    Bounds come from a sample, which only affects how balanced the ranges are. They use the full
    composite key, so they can split a skewed value of the first column. Returns None when
    :func:`choose_rows_per_task` does. Triggers a count unless ``n_rows`` is given.
    """
    n_rows = stored.count() if n_rows is None else n_rows
    if not (task_rows := choose_rows_per_task(stored, n_rows)):
        return None
    n_ranges = math.ceil(n_rows / task_rows)
    bounds = _compute_range_bounds(
        stored.select(*keys), n_ranges, min(1.0, 200 * n_ranges / n_rows)
    )
    starts = [F.lit(True), *[_is_at_or_after(bound) for bound in bounds]]
    ends = [*[_is_before(bound) for bound in bounds], F.lit(True)]
    return [
        stored.where(start & end).coalesce(1)
        for start, end in zip(starts, ends, strict=True)
    ]


def concat_partitions(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema in order, keeping each partition a separate task."""
    # Spark collapses a union of single partitions into one unless an input is partitioned
    # differently. An empty file scan is, and unlike literals it is not pruned by a later filter.
    empty_scan = dfs[0].sparkSession.read.schema(dfs[0].schema).parquet()
    return _balanced_union([*dfs, empty_scan])


def _balanced_union(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union as a balanced tree, because Spark reanalyses every intermediate union."""
    mid = len(dfs) // 2
    return (
        _balanced_union(dfs[:mid]).union(_balanced_union(dfs[mid:])) if mid else dfs[0]
    )


def _compute_range_bounds(
    keys: DataFrame, n_ranges: int, fraction: float
) -> list[dict[str, Column | None]]:
    """Return evenly spaced ascending keys, collected as valid UTF-8 so that any value is safe."""
    utf8_columns = {
        name: F.make_valid_utf8(name)
        for name, dtype in keys.dtypes
        if dtype == "string"
    }
    sample_df = keys.sample(fraction, seed=0).withColumns(utf8_columns).repartition(1)
    sorted_df = sample_df.sortWithinPartitions(*map(F.asc_nulls_last, keys.columns))
    samples = sorted_df.select(
        [F.col(name).cast("string") for name in keys.columns]
    ).collect()
    return [
        {
            name: None if text is None else F.lit(text).cast(dtype)
            for (name, dtype), text in zip(
                keys.dtypes, samples[len(samples) * i // n_ranges]
            )
        }
        for i in range(1, n_ranges)
    ]


def _is_before(bound: dict[str, Column | None]) -> Column:
    condition = F.lit(False)
    for name, value in reversed(bound.items()):
        key = F.col(name)
        is_less = key.isNotNull() if value is None else key < value
        condition = is_less | (key.eqNullSafe(value) & condition)
    return condition


def _is_at_or_after(bound: dict[str, Column | None]) -> Column:
    condition = F.lit(True)
    for name, value in reversed(bound.items()):
        key = F.col(name)
        is_greater = F.lit(False) if value is None else key.isNull() | (key > value)
        condition = is_greater | (key.eqNullSafe(value) & condition)
    return condition
