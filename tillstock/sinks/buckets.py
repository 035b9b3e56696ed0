"""Store partitions as sorted Spark buckets for efficient joins and key lookups.

Spark only writes and recognises buckets through its catalog, so the folders are registered as
external tables under temporary names. Dropping those tables leaves the files intact.
"""

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstock.runtime import files
from tillstock.runtime.slices import (
    SORTED_FILE_OPTIONS,
    concat_partitions,
    choose_rows_per_task,
)

# Bucket ID column stored in lookup-optimised files. IDs are unique across partitions.
BUCKET = "_bucket"

_MIN_BUCKET_BYTES = 2 << 20

# Fall back to a shuffle if more than this many tasks would have to scan the same partition.
_MAX_READERS = 8

# Readers prune row groups and then pages by min/max statistics, so keep both small and their
# indexes compact. Dictionary encoding is off because any page read would load the whole dictionary.
_SMALL_PAGE_OPTIONS = {
    "parquet.block.row.count.limit": "4096",
    "parquet.page.row.count.limit": "256",
    "parquet.statistics.truncate.length": "24",
    "parquet.columnindex.truncate.length": "24",
    "parquet.size.statistics.enabled": "false",
    "parquet.enable.dictionary": "false",
}


def rebalance_by(df: DataFrame, column: str) -> DataFrame:
    """Co-locate rows by ``column`` so that a write produces few files per value.

    The rebalance hint also splits skewed groups, but it is ignored when adaptive query execution
    is off, as in the micro-batches of a stateful stream.
    """
    is_adaptive = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    return df.hint("rebalance", column) if is_adaptive else df.repartition(column)


@dataclass(frozen=True)
class Clustering:
    """Bucketing spec: rows are hash-bucketed by ``columns`` and sorted by them within buckets.

    ``for_lookups`` produces larger files, but allows reading a few keys without a full scan.
    """

    columns: Sequence[str]
    for_lookups: bool = False
    bucket_bytes: int = 32 << 20

    @property
    def signature(self) -> list[str]:
        """The columns that stored buckets must have been written with to match this clustering."""
        return [*self.columns, BUCKET] if self.for_lookups else [*self.columns]

    @property
    def file_options(self) -> dict[str, str]:
        """The Parquet writer options."""
        return _SMALL_PAGE_OPTIONS if self.for_lookups else SORTED_FILE_OPTIONS

    def buckets_for(self, partition_bytes: float, cores: int) -> int:
        """Return a power-of-two count that caps bucket size and uses the cores without tiny files."""
        target_bytes = min(
            self.bucket_bytes, max(partition_bytes / cores, _MIN_BUCKET_BYTES)
        )
        return 1 << math.ceil(math.log2(max(partition_bytes / target_bytes, 1)))

    def gather(
        self, placed: DataFrame, partition_col: str, n_buckets: int
    ) -> DataFrame:
        """Shuffle to co-locate the rows of each bucket."""
        return rebalance_by(
            self._numbered(placed, partition_col, n_buckets), BUCKET
        ).drop(BUCKET)

    def gather_stored(
        self,
        placed: DataFrame,
        partition_col: str,
        row_counts: Mapping[int, int],
        n_buckets: int,
    ) -> DataFrame | None:
        """Like :meth:`gather`, but without a shuffle, for files sorted by ``partition_col``.

        Each task reads one partition and keeps a subset of its buckets. ``partition_col`` is
        dropped. Returns None if a shuffle is preferable. ``row_counts`` must map every partition
        to its approximate row count.
        """
        task_rows = choose_rows_per_task(
            placed, sum(row_counts.values()), fewest_tasks=len(row_counts)
        )
        if not task_rows or max(row_counts.values()) > _MAX_READERS * task_rows:
            return None
        bucket = F.pmod(F.hash(*self.columns), F.lit(n_buckets))
        dfs = []
        for partition_id, n_rows in row_counts.items():
            df = placed.where(F.col(partition_col) == partition_id)
            n_readers = min(math.ceil(n_rows / task_rows), n_buckets)
            dfs += [
                df.where(bucket % n_readers == i).coalesce(1) for i in range(n_readers)
            ]
        return concat_partitions(dfs).drop(partition_col)

    def write(
        self, placed: DataFrame, folder: str, partition_col: str, n_buckets: int
    ) -> None:
        """Overwrite ``folder``. Each task writes one file per bucket for which it has rows."""
        df = (
            self._numbered(placed, partition_col, n_buckets)
            if self.for_lookups
            else placed
        )
        writer = df.write.partitionBy(partition_col).bucketBy(n_buckets, *self.columns)
        # The catalog would resolve a relative path against the database location.
        path = files.qualify_path(placed.sparkSession, folder)
        options = {
            "path": path,
            "partitionOverwriteMode": "static",
            **self.file_options,
        }
        with _temp_table_name(placed.sparkSession) as name:
            writer.sortBy(*self.columns).saveAsTable(
                name, "parquet", "overwrite", **options
            )

    @contextmanager
    def read(
        self,
        spark: SparkSession,
        schema: str,
        partition_col: str,
        folders: Mapping[int, str],
        n_buckets: int,
    ) -> Iterator[DataFrame]:
        """Yield the given partitions as a bucketed table, valid only inside the ``with`` block."""
        keys = ", ".join(self.columns)
        locations = {
            f"at{i}": files.qualify_path(spark, path)
            for i, path in enumerate(folders.values())
        }
        partition_specs = " ".join(
            f"partition ({partition_col} = {partition_id}) location {{{placeholder}}}"
            for partition_id, placeholder in zip(folders, locations, strict=True)
        )
        with _temp_table_name(spark) as name:
            spark.sql(
                f"""create table {name} ({schema}) using parquet partitioned by ({partition_col} int)
                clustered by ({keys}) sorted by ({keys}) into {n_buckets} buckets
                location {{home}}""",
                home=locations["at0"].rpartition("/")[0],
            )
            spark.sql(f"alter table {name} add {partition_specs}", **locations)
            yield spark.table(name).drop(partition_col)

    def _numbered(self, df: DataFrame, partition_col: str, n_buckets: int) -> DataFrame:
        local_bucket = F.pmod(F.hash(*self.columns), F.lit(n_buckets))
        return df.withColumn(
            BUCKET, F.col(partition_col).cast("bigint") * n_buckets + local_bucket
        )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"tillstock_buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"drop table if exists {name}")
