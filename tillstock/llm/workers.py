"""Helpers for running NumPy code inside Spark tasks, on batches of bounded size."""

import ctypes
import io
import sys
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstock.runtime.files import resolve_hadoop_path
from tillstock.runtime.scratch import create_scratch_folder

SLICE_BYTES = 1 << 21

Batches = Iterable[pa.RecordBatch]

_contexts_with_package = weakref.WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on all executors, including those added later."""
    context = spark.sparkContext
    if context in _contexts_with_package:
        return
    package = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package.rglob("*.py"):
            zip_file.writestr(
                str(module.relative_to(package.parent)), module.read_bytes()
            )
    folder = create_scratch_folder(spark, package.name)
    path = f"{folder}/{folder.rpartition('/')[2]}.zip"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(archive.getvalue())
    finally:
        stream.close()
    context.addPyFile(fs.makeQualified(hadoop_path).toString())
    _contexts_with_package.add(context)


def map_batches(
    df: DataFrame, func: Callable[..., Iterator[dict]], schema: str, *args
) -> DataFrame:
    """Apply ``func(batches, *args)`` to each partition; it must yield dicts of columns."""
    distribute_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches, *args):
            batch = pa.RecordBatch.from_pydict(columns, arrow_schema)
            if batch.num_rows:
                yield batch
        _release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def _release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each group and prepend the key columns. Callers must keep groups small."""
    distribute_package(df.sparkSession)
    spark_schema = StructType(
        [*df.select(*keys).schema.toNullable(), *StructType.fromDDL(schema)]
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def process_group(group: pa.Table) -> pa.Table:
        columns = func(group)
        first_row_indices = np.zeros(len(next(iter(columns.values()))), np.int64)
        key_columns = {key: group[key].take(first_row_indices) for key in keys}
        return pa.Table.from_pydict(key_columns | columns, arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, spark_schema)


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total weight up to ``limit``; oversized items get their own."""
    cumulative = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(cumulative):
        upper_bound = cumulative[start] - weights[start] + limit
        stop = max(int(np.searchsorted(cumulative, upper_bound, "right")), start + 1)
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Batches, column: str = "text", limit: int = SLICE_BYTES
) -> Batches:
    """Split batches so that each has at most ``limit`` bytes of ``column``, or a single row."""
    for batch in batches:
        for row_slice in slices_by_weight(
            pc.binary_length(batch[column]).to_numpy(), limit
        ):
            yield batch[row_slice]


def coalesce_batches(batches: Batches, column: str, limit: int) -> Batches:
    """Rebatch rows to about ``limit`` bytes per batch, assuming ``column`` dominates the size."""
    buffer, buffered_bytes = [], 0
    for batch in split_batches(batches, column, limit // 4 + 1):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= limit:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_key(
    batches: Batches, key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by ``key`` so no key spans batches; yield each with its group offsets."""
    remainder = None
    for incoming in batches:
        batch = (
            incoming if remainder is None else pa.concat_batches([remainder, incoming])
        )
        keys = batch[key].to_numpy()
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        if len(starts) > 1:
            yield batch[: starts[-1]], starts
        remainder = batch[starts[-1] :]
    if remainder is not None and remainder.num_rows:
        yield remainder, np.array([0, remainder.num_rows])
