"""Running totals and ranks for groups of any size.

A window function processes each group in one task, which fails on heavily skewed data. Instead,
the rows are range-partitioned by sort order into evenly sized slices, so that a skewed group
spans many slices. The window runs within each slice of a group, and its result is combined with
the aggregate of the group's preceding slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstock.operators.joins import null_safe_join
from tillstock.runtime.scratch import materialise

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate, defined by per-slice expressions and the functions that merge them."""

    within_slice: Column
    of_slice: Column
    across_slices: Callable[[str], Column]
    carry_in: Callable[[Column, Column], Column]


def _add_null_as_zero(own: Column, carried: Column) -> Column:
    return F.zeroifnull(own) + F.zeroifnull(carried)


def running_sum(column: str) -> RunningAggregate:
    """Build a cumulative sum up to and including each row, treating nulls as 0."""
    return RunningAggregate(F.sum(column), F.sum(column), F.sum, _add_null_as_zero)


def running_min(column: str) -> RunningAggregate:
    """Build a cumulative minimum up to and including each row, ignoring nulls."""
    return RunningAggregate(F.min(column), F.min(column), F.min, F.least)


def running_max(column: str) -> RunningAggregate:
    """Build a cumulative maximum up to and including each row, ignoring nulls."""
    return RunningAggregate(F.max(column), F.max(column), F.max, F.greatest)


def running_rank() -> RunningAggregate:
    """Build a rank equal to one plus the number of rows that sort strictly earlier."""
    return RunningAggregate(F.rank(), F.count("*"), F.sum, _add_null_as_zero)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **figures: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group. With no keys, the whole table is one group.

    ``order_by`` must be unique within a group, except for ranks. The number of slices is at most
    the session's shuffle partition count.
    """
    # Range boundaries are sampled, so materialise the slices to keep both reads consistent.
    partitioned = rows.repartitionByRange(*keys, *order_by)
    sliced = materialise(partitioned.withColumn(_SLICE_COLUMN, F.spark_partition_id()))

    running_window = (
        Window.partitionBy(_SLICE_COLUMN, *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partial = sliced.withColumns(
        {name: agg.within_slice.over(running_window) for name, agg in figures.items()}
    )
    # Safe to broadcast: at most one row per slice, as only its first group can have begun earlier.
    carried = F.broadcast(_preceding_slice_aggregates(sliced, keys, figures))
    combined = null_safe_join(
        partial, carried, [_SLICE_COLUMN, *keys], "left"
    ).withColumns(
        {
            name: agg.carry_in(F.col(name), F.col(f"_carried_{name}"))
            for name, agg in figures.items()
        }
    )
    return combined.drop(_SLICE_COLUMN, *[f"_carried_{name}" for name in figures])


def _preceding_slice_aggregates(
    sliced: DataFrame, keys: Sequence[str], figures: dict[str, RunningAggregate]
) -> DataFrame:
    """For each slice that continues a group, aggregate that group's preceding slices.

    Each window partition holds one row per slice, regardless of the size of the group.
    """
    per_slice = sliced.groupBy(_SLICE_COLUMN, *keys).agg(
        *[agg.of_slice.alias(name) for name, agg in figures.items()]
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = {
        f"_carried_{name}": agg.across_slices(name).over(preceding_window)
        for name, agg in figures.items()
    }
    return (
        per_slice.withColumns(
            {**carried, "_earlier": F.count("*").over(preceding_window)}
        )
        .where("_earlier > 0")
        .drop("_earlier", *figures)
    )
