"""Join helpers for nullable or skewed keys."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.runtime.scratch import COMPRESSION_OPTIONS, materialise
from tillstock.runtime.slices import split_by_file, concat_partitions

_FILE_COLUMN = "wanted_by_file"


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other.

    If nulls must not match, filter null keys out of ``right`` first.

    Adaptive query execution only splits a skewed partition if neither of the join's shuffles is
    shared. A plain join shares them with any upstream or downstream aggregation on the same key,
    which leaves the hot key in one task. A null-safe join has its own partitioning expressions,
    so it can always be split.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " and ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_by_file(table: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a left :func:`null_safe_join` on a whole Parquet table, with one task per file.

    The table's rows are never shuffled, however large ``lookup`` is. Only each file's distinct
    keys are, and the matching lookup rows are written to a separate partition for that file's task.
    """
    splits = split_by_file(table)
    file_keys = [
        df.select(*keys, F.lit(i).alias(_FILE_COLUMN)).distinct()
        for i, df in enumerate(splits)
    ]
    matched = null_safe_join(concat_partitions(file_keys), lookup, keys, "inner")
    partitioned = materialise(
        matched.repartition(_FILE_COLUMN),
        options=COMPRESSION_OPTIONS,
        partition_by=_FILE_COLUMN,
    )
    paths = defaultdict(list)
    for uri in partitioned.inputFiles():
        paths[uri.split("/")[-2]].append(unquote(uri))
    reader = table.sparkSession.read.schema(matched.drop(_FILE_COLUMN).schema)
    joined = []
    for i, split in enumerate(splits):
        file_lookup = reader.parquet(*paths[f"{_FILE_COLUMN}={i}"]).coalesce(1)
        # Single-partition inputs join without a shuffle. The hint avoids a broadcast via the driver.
        joined.append(
            null_safe_join(split, file_lookup.hint("shuffle_hash"), keys, "left")
        )
    return concat_partitions(joined)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    A union followed by a group-by replaces a full outer join with one pre-aggregated shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
