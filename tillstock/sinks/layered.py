"""Merge-on-read tables for frequent streaming upserts, whose cost scales with the changed data."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstock.operators.joins import null_safe_join, union_by_name
from tillstock.operators.merge import anti_join
from tillstock.runtime import files
from tillstock.runtime.literals import create_empty_df
from tillstock.sinks.buckets import Clustering
from tillstock.sinks.commits import Output, list_output_names
from tillstock.sinks.partitioned import PartitionedTable, Partitioning
from tillstock.sinks.skipping import Search
from tillstock.sinks.tables import replacing

COMPACT_EVERY = 16

# Limit write amplification: only rewrite partitions up to this many times the size of the changes.
_REWRITE_FACTOR = 16


@dataclass(frozen=True)
class LayeredTable:
    """A partitioned base table plus change layers, with the latest batch taking precedence.

    Every ``compact_every`` batches, including the first, changes are compacted into the affected
    partitions. While those partitions are much larger than the changes, the layers are only merged
    with each other, so batch cost never scales with table size. With ``compact_every=1``, changes
    always go to the base table, which is then complete on its own. Applying a batch is idempotent.
    """

    base: PartitionedTable
    keys: Sequence[str]
    compact_every: int = COMPACT_EVERY

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "LayeredTable":
        """Open the table a stream maintains at ``path``, to read it from another application."""
        metadata = files.read_metadata(spark, f"{path}.json")
        if metadata is None:
            raise FileNotFoundError(f"no stream has stored a table at {path}")
        partitioning = Partitioning(**metadata["partitioning"])
        clustering = metadata.get("clustering") and Clustering(**metadata["clustering"])
        base = PartitionedTable(
            spark, path, partitioning, metadata["schema"], clustering
        )
        return cls(base, metadata["keys"])

    def exists(self) -> bool:
        """Return whether any batch, even an empty one, has been merged into the table."""
        return files.exists(self.base.spark, f"{self.base.path}.json")

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given partitions."""
        base_df = self.base.read(partitions)
        changes = self._changes()
        if partitions is not None:
            changes = changes.where(
                F.expr(self.base.partitioning.sql).isin(*partitions)
            )
        return self._current(base_df, changes)

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys_df`` on the table's clustering columns.

        Looking up a few keys reads only a few pages, regardless of table size. ``keys_df`` is read
        more than once, so it should be materialised. Versions are resolved only for matched rows.
        """
        columns = self.base.clustering.columns
        changes = self._changes()
        search = Search.of(keys_df, columns, self.base.partitioning.sql)
        base_df = self.base.read_around(search).selectExpr(
            "*", "true as _is_row", "-1L as _batch"
        )
        candidates = base_df.unionByName(changes.where(search.condition))
        matches = null_safe_join(
            candidates, keys_df.select(*columns).distinct(), columns, "left_semi"
        )
        return (
            self._newest(matches)
            if changes.inputFiles()
            else matches.drop("_is_row", "_batch")
        )

    def apply(
        self, batch_id: int, df: DataFrame, cleared: DataFrame | None = None
    ) -> None:
        """Replace all rows for the keys in ``df``, and delete keys found only in ``cleared``."""
        spark = self.base.spark
        clustering = self.base.clustering
        layer = df.withColumn("_is_row", F.lit(True))
        if cleared is not None:
            layer = union_by_name(layer, cleared.select(*self.keys))
        layer = layer.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        if batch_id % self.compact_every:
            self._store_layer(layer, f"{self._recent}/{batch_id}")
            return

        prior_changes = self._changes(batch_id)
        with self.base.staged(layer.unionByName(prior_changes)) as staged:
            # A single batch is already the latest for all its keys, so skip the shuffle.
            latest = (
                self._latest(staged.rows) if prior_changes.inputFiles() else staged.rows
            )
            is_small_change = (
                self.base.size(staged.partitions) > _REWRITE_FACTOR * staged.n_bytes
            )
            if is_small_change and self.compact_every > 1 and self.exists():
                self._store_layer(latest, self._recent)
                return
            self.base.replace_keys(staged, self.keys, _get_upserted_rows(latest))
        with replacing(spark, self._recent) as folder:
            # An empty partitioned write leaves no data files for later batches to open.
            writer = create_empty_df(spark, self._layer_schema).write.partitionBy(
                "_batch"
            )
            writer.option("partitionOverwriteMode", "static").parquet(
                folder, "overwrite"
            )
        metadata = {
            "schema": self.base.schema,
            "partitioning": vars(self.base.partitioning),
            "clustering": clustering and vars(clustering),
            "keys": self.keys,
        }
        if files.read_metadata(spark, f"{self.base.path}.json") is None:
            files.write_note(spark, f"{self.base.path}.json", metadata)

    def _store_layer(self, layer: DataFrame, path: str) -> None:
        writer = layer.write
        clustering = self.base.clustering
        if clustering and clustering.for_lookups:
            sorted_df = layer.sortWithinPartitions(*clustering.columns)
            writer = sorted_df.write.options(**clustering.file_options)
        with replacing(self.base.spark, path) as folder:
            writer.parquet(folder, "overwrite")

    def _current(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        return anti_join(base_df, changes, self.keys).unionByName(self._newest(changes))

    @property
    def _recent(self) -> str:
        return f"{self.base.path}_recent"

    @property
    def _layer_schema(self) -> str:
        return f"{self.base.schema}, _is_row boolean, _batch bigint"

    def _changes(self, before_batch_id: int | None = None) -> DataFrame:
        """Read the compacted change files and the subfolder of each later batch."""
        spark = self.base.spark
        folder = Output(spark, self._recent).current()
        paths = [
            Output(spark, f"{folder}/{name}").current()
            for name in list_output_names(spark, folder)
        ]
        if not paths:
            return create_empty_df(spark, self._layer_schema)
        changes = spark.read.schema(self._layer_schema).parquet(*paths)
        return (
            changes
            if before_batch_id is None
            else changes.where(F.col("_batch") < before_batch_id)
        )

    def _latest(self, changes: DataFrame) -> DataFrame:
        """Keep the changes from each key's latest batch. Each window has only a few rows per batch."""
        max_batch = F.max("_batch").over(Window.partitionBy(*self.keys))
        return (
            changes.withColumn("_latest", max_batch)
            .where("_batch = _latest")
            .drop("_latest")
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        return _get_upserted_rows(self._latest(changes))


def _get_upserted_rows(changes: DataFrame) -> DataFrame:
    return changes.where("_is_row").drop("_is_row", "_batch")
