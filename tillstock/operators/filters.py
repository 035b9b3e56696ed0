"""Date filters and row previews. Date predicates are pushed down to the Parquet or JDBC scan."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.functions.dates import as_date, day_key

SMALL_TABLE_ROWS = 50
SMALL_TABLE_PREVIEW = 10
LARGE_TABLE_PREVIEW = 5


def filter_period(
    df: DataFrame,
    column: str,
    start: date | str | None = None,
    end: date | str | None = None,
) -> DataFrame:
    """Filter rows to an inclusive date range. Null dates are dropped if either bound is set."""
    if start is not None:
        df = df.where(day_key(column) >= as_date(start))
    if end is not None:
        df = df.where(day_key(column) <= as_date(end))
    return df


def filter_since(
    df: DataFrame,
    column: str,
    cutoff: date | None = None,
    days: int | None = None,
    today: date | None = None,
) -> DataFrame:
    """Filter to rows dated on or after ``cutoff`` and on or after ``today`` minus ``days``.

    The whole cutoff day is included. Both bounds apply if both are given, and ``days=0``
    disables the lookback bound.
    """
    return filter_period(df, column, start=resolve_start_date(cutoff, days, today))


def resolve_start_date(
    cutoff: date | None, days: int | None, today: date | None
) -> date | None:
    """Return the later of the two :func:`filter_since` bounds, or None if neither is set."""
    bounds = [as_date(cutoff)] if cutoff else []
    if days:
        if days < 0 or today is None:
            raise ValueError("days must be positive and needs today's date")
        bounds.append(as_date(today) - timedelta(days=days))
    return max(bounds, default=None)


def preview_rows(
    df: DataFrame, n: int | None = None, order_by: str | None = None
) -> DataFrame:
    """Return the first ``n`` rows, defaulting to ten for a small table and five otherwise."""
    # Only the sort column is read in full. Its upper bound is then pushed down to prune the scan.
    sort_keys = df.select(order_by).orderBy(order_by) if order_by else df.select()
    first_rows = sort_keys.take(SMALL_TABLE_ROWS + 1 if n is None else n)
    if n is None:
        n = (
            SMALL_TABLE_PREVIEW
            if len(first_rows) <= SMALL_TABLE_ROWS
            else LARGE_TABLE_PREVIEW
        )
    if not (order_by and first_rows):
        return df.limit(n)
    key = F.col(order_by)
    upper_bound = first_rows[-1][0]
    return df.where(key.isNull() | (key <= upper_bound)).orderBy(key).limit(n)
