"""Key-based upserts and deduplication. Keys are compared per column with null-safe equality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.functions.aggregates import total
from tillstock.functions.numbers import COUNT
from tillstock.operators.joins import null_safe_join, union_by_name


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key does not occur in ``right``."""
    return null_safe_join(left, right.selectExpr(*keys).distinct(), keys, "left_anti")


def upsert(existing: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all new rows plus the existing rows whose key does not occur in ``new``.

    Duplicates within either input are preserved, and the result has the columns of both.
    """
    return union_by_name(anti_join(existing, new, keys), new)


def upsert_counts(
    existing: DataFrame, new: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a one-row summary of row and key counts for a dry run of :func:`upsert`."""
    combined = union_by_name(
        existing.select(*keys, F.expr("false as is_new")),
        new.select(*keys, F.expr("true as is_new")),
    )
    key_counts = combined.groupBy(*keys).agg(
        F.expr("count_if(not is_new) as stored"), F.expr("count_if(is_new) as arriving")
    )
    return key_counts.agg(
        total("stored", COUNT, "existing_rows"),
        total("arriving", COUNT, "new_rows"),
        F.expr("count_if(arriving > 0 and stored > 0) as updated_keys"),
        F.expr("count_if(arriving > 0 and stored = 0) as inserted_keys"),
        total("if(arriving > 0, arriving, stored)", COUNT, "merged_rows"),
    )


def deduplicate_keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row per key and drop the ordering columns.

    Ties are broken by comparing the remaining columns in order and keeping the greatest row.
    """
    value_columns = [
        column for column in df.columns if column not in (*keys, *order_by)
    ]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_columns)).alias("_last")
    )
    return latest.select(*keys, *[f"_last.`{column}`" for column in value_columns])


def append_keep_last(
    batches: Sequence[DataFrame], keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Union ``batches``, given oldest first, and keep the latest row per key.

    ``order_by`` breaks ties within a batch.
    """
    versioned = [
        df.withColumn("_age", F.lit(version)) for version, df in enumerate(batches)
    ]
    return deduplicate_keep_last(union_by_name(*versioned), keys, ["_age", *order_by])
