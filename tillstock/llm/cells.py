"""Helpers for shuffling many small records by key, in bundles rather than one row per record.

Keys are hashed into buckets (*cells*) with a roughly fixed number of records. Each batch's records
for a cell are shuffled as a single row (a *bundle*), and the receiving task processes whole cells.
"""

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame

from tillstock.llm.words import mix64
from tillstock.llm.workers import Batches, map_batches, split_batches, rebatch_by_key

BUNDLE_SCHEMA = "cell long, records binary"

_RECORDS_PER_CELL = 1 << 16
_MIN_CELLS = 509


def choose_cell_count(n_records: int) -> int:
    """Return the number of cells to use for an estimated record count."""
    return n_records // _RECORDS_PER_CELL + _MIN_CELLS


def group_by_cell(
    keys: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash 64-bit keys into cells; return the distinct cell IDs, sort indices and group offsets."""
    cell_ids = (mix64(keys.view(np.uint64)) % n_cells).view(np.int64)
    order = cell_ids.argsort()
    starts = np.flatnonzero(np.diff(cell_ids[order], prepend=-1))
    return cell_ids[order[starts]], order, np.r_[starts, len(order)]


def map_cells(
    bundles_df: DataFrame, func: Callable[..., dict], schema: str, *args
) -> DataFrame:
    """Apply ``func(batch, *args)`` to :data:`BUNDLE_SCHEMA` batches that contain complete cells."""

    def process_partition(batches: Batches) -> Iterator[dict]:
        for batch, _ in rebatch_by_key(split_batches(batches, "records"), "cell"):
            yield func(batch, *args)

    return map_batches(
        bundles_df.repartition("cell").sortWithinPartitions("cell"),
        process_partition,
        schema,
    )
