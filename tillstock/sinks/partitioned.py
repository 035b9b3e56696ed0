"""Partitioned Parquet tables, where an update rewrites only the affected partitions."""

import time
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillstock.operators.joins import null_safe_join, union_by_name
from tillstock.operators.merge import anti_join
from tillstock.runtime import files
from tillstock.runtime.literals import create_empty_df, get_schema_ddl
from tillstock.runtime.scratch import (
    materialise,
    materialise_with_metrics,
    passing_folder,
)
from tillstock.runtime.slices import (
    BOUNDED_FILE_OPTIONS,
    SORTED_FILE_OPTIONS,
    read_partition_per_file,
    choose_rows_per_task,
)
from tillstock.sinks.buckets import BUCKET, Clustering, rebalance_by
from tillstock.sinks.commits import Output
from tillstock.sinks.skipping import Search

# SQL templates that map a date to its integer partition value, such as 2025, 202503 or 20250314.
GRAINS = {
    "year": "year({day})",
    "month": "year({day}) * 100 + month({day})",
    "day": "year({day}) * 10000 + month({day}) * 100 + day({day})",
}

# Cached partition metadata. Only an optimisation; an entry is valid until its partition changes.
_MANIFEST_FILE = "_partitions.json"

# An upsert reuses existing buckets while each task gets at most this multiple of the target size.
_BUCKET_SLACK = 8

# Maximum partitions with tracked row counts per change. The counts only size buckets and tasks.
_MAX_COUNTED_PARTITIONS = 100_000


@dataclass(frozen=True)
class Partitioning:
    """A partition column's ``name`` and the SQL that derives its integer value from ``column``."""

    name: str
    column: str
    sql: str

    def place(self, df: DataFrame) -> DataFrame:
        """Add the partition column."""
        return df.withColumn(self.name, F.expr(self.sql))


def by_period(grain: str = "month", column: str = "day") -> Partitioning:
    """Partition by year, month or day. Null dates go to partition 0."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {', '.join(GRAINS)}")
    return Partitioning(
        f"in_{grain}", column, f"zeroifnull({GRAINS[grain].format(day=column)})"
    )


def by_bucket(column: str, n_buckets: int) -> Partitioning:
    """Hash-partition by ``column`` into a fixed number of partitions."""
    return Partitioning(
        f"bucket_of_{n_buckets}", column, f"int(pmod(xxhash64({column}), {n_buckets}))"
    )


@dataclass(frozen=True)
class StagedChange:
    """Materialised rows pending a commit, with the metrics collected while staging them.

    ``partitions`` maps each target partition to its approximate row count. If the staged files
    are sorted by partition and key, ``placed`` holds the same rows with the partition column.
    """

    rows: DataFrame
    n_bytes: int
    row_count: int
    partitions: Mapping[int, int]
    has_null_keys: bool
    figures: Mapping[str, object]
    placed: DataFrame | None = None


@dataclass
class _Partition:
    folder: str
    modified: int
    n_bytes: int | None = None
    rows: int | None = None
    columns: list | None = None
    clustered_by: list = field(default_factory=list)
    n_buckets: int | None = None


@dataclass(frozen=True)
class PartitionedTable:
    """A partitioned Parquet table that supports one writer at a time.

    An update commits all its partitions together; see :mod:`tillstock.sinks.commits`. Without a
    ``schema``, the schemas of all files are merged. With ``clustering``, partitions are bucketed
    and sorted: an upsert on those columns shuffles only the new rows, and :meth:`read_around`
    skips most of the data. The bucket count scales with partition size.
    """

    spark: SparkSession
    path: str
    partitioning: Partitioning
    schema: str | None = None
    clustering: Clustering | None = None

    def exists(self) -> bool:
        """Return whether any data exists at the path, even if it is unreadable."""
        return bool(self._output.current_parts())

    def versions(self) -> dict[int, int]:
        """Return each partition's version, which changes on every write to that partition."""
        return {pid: partition.modified for pid, partition in self._listing().items()}

    def size(self, partition_ids: Collection[int]) -> int:
        """Return the total size of the given partitions in bytes."""
        listing = self._listing()
        selected = [listing[pid] for pid in listing.keys() & set(partition_ids)]
        return sum(
            p.n_bytes or files.get_total_bytes(self.spark, p.folder) for p in selected
        )

    def read(self, partition_ids: Collection[int] | None = None) -> DataFrame:
        """Read all or the given partitions. A missing table reads as empty if it has a schema."""
        listing = self._listing()
        return self._scan(
            listing, listing.keys() if partition_ids is None else partition_ids
        )

    def read_around(self, search: Search) -> DataFrame:
        """Read the rows matching ``search`` using data skipping. May also return nearby rows."""
        listing = self._listing()
        ids_by_bucket_count = defaultdict(list)
        can_prune = search.named and self.clustering and self.clustering.for_lookups
        for pid in listing.keys() & search.partitions:
            ids_by_bucket_count[
                self._buckets_in(listing[pid]) if can_prune else None
            ].append(pid)
        scans = [
            self._scan(listing, ids_by_bucket_count.pop(None, ())).where(
                search.condition
            )
        ]
        for n_buckets, partition_ids in ids_by_bucket_count.items():
            pattern, condition = search.in_buckets(partition_ids, n_buckets)
            reader = self.spark.read.schema(f"{self._schema(listing)}, {BUCKET} bigint")
            df = reader.parquet(
                *[listing[pid].folder for pid in partition_ids], pathGlobFilter=pattern
            )
            scans.append(df.where(condition).drop(BUCKET))
        return union_by_name(*scans)

    def verify(self) -> None:
        """Raise if a partition is corrupt. Skips partitions whose size matches the manifest."""
        listing = self._listing(weighed=True)
        self._count_rows(
            listing, [pid for pid, p in listing.items() if p.n_bytes is None]
        )

    def count(self) -> int:
        """Return the row count. Opens only changed partitions, and raises if one is corrupt."""
        listing = self._listing(weighed=True)
        self._count_rows(listing, [pid for pid, p in listing.items() if p.rows is None])
        return sum(partition.rows for partition in listing.values())

    def append(self, df: DataFrame) -> int:
        """Append ``df`` as new files and return its row count."""
        self._output.recover()
        self._listing()
        observation = Observation()
        observed_df = self._gathered(df).observe(
            observation, F.expr("count(*) as row_count")
        )
        observed_df.write.parquet(self.path, "append", self.partitioning.name)
        if not (row_count := observation.get["row_count"]):
            self._add_columns(like=df)
        return row_count

    def replace_unless_empty(self, df: DataFrame) -> int:
        """Overwrite the table unless ``df`` is empty, and return the number of rows written."""
        with self.staged(df) as change:
            self.replace_all(change)
        return change.row_count

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> int:
        """Upsert ``updates_df``, replacing all rows with matching keys; return its row count."""
        with self.staged(updates_df) as change:
            self.replace_keys(change, keys, change.rows)
        return change.row_count

    @contextmanager
    def staged(
        self, df: DataFrame, *extra_metrics: Column, is_bounded: bool = False
    ) -> Iterator[StagedChange]:
        """Materialise ``df`` once as a :class:`StagedChange`, valid within the ``with`` block.

        Large inputs to a clustered table are also sorted, so bucketing them needs no shuffle.
        This takes a second copy, unless ``is_bounded`` says each task is small enough to sort.
        """
        partition_sql = self.partitioning.sql
        stats_sql = {
            "row_count": "count(*)",
            "partitions": f"collect_set({partition_sql})",
            "sizes": f"approx_top_k({partition_sql}, {_MAX_COUNTED_PARTITIONS}, {_MAX_COUNTED_PARTITIONS})",
            "has_null_keys": f"bool_or({self._has_null_key}) is true",
        }
        stats_exprs = [F.expr(sql).alias(name) for name, sql in stats_sql.items()]
        should_sort = self.clustering and not self.clustering.for_lookups
        options = BOUNDED_FILE_OPTIONS if should_sort else None
        if should_sort and is_bounded:
            df = self._sorted(df)
            options = SORTED_FILE_OPTIONS
        with passing_folder(self.spark, "change") as folder:
            staged_df, metrics = materialise_with_metrics(
                df, *stats_exprs, *extra_metrics, folder=folder, options=options
            )
            stats = {name: metrics.pop(name) for name in stats_sql}
            row_counts = dict(stats.pop("sizes"))
            stats["partitions"] = {
                pid: row_counts.get(pid, 1) for pid in stats["partitions"]
            }
            n_bytes, sorted_df = files.get_total_bytes(self.spark, folder), None
            if should_sort and is_bounded:
                sorted_df = staged_df
            elif should_sort and choose_rows_per_task(staged_df, stats["row_count"]):
                per_file_df = self._sorted(read_partition_per_file(staged_df))
                sorted_df = materialise(
                    per_file_df, f"{folder}/sorted", SORTED_FILE_OPTIONS
                )
            if sorted_df is not None:
                staged_df = sorted_df.drop(self.partitioning.name)
            yield StagedChange(
                staged_df, n_bytes, **stats, figures=metrics, placed=sorted_df
            )

    def replace_all(self, change: StagedChange) -> None:
        """Overwrite the table with ``change``. An empty change is a no-op."""
        if change.row_count:
            self._commit_change(self._listing(), change)

    def replace_keys(
        self, change: StagedChange, keys: Sequence[str], df: DataFrame
    ) -> None:
        """Delete the rows whose keys appear in ``change`` and insert ``df`` in their place."""
        if self.partitioning.column not in keys:
            raise ValueError(
                f"the key must include {self.partitioning.column}, which places a row"
            )
        self._output.recover()
        listing = self._listing()
        affected = {
            pid: listing[pid] for pid in listing.keys() & set(change.partitions)
        }
        if n_buckets := self._usable_buckets(change, affected, keys):
            with self._read_buckets(listing, affected, n_buckets) as existing_df:
                retained_df = self._join_in_buckets(
                    existing_df, change, n_buckets, "left_anti"
                )
                updates_df = (
                    self._in_buckets(change, n_buckets) if df is change.rows else None
                )
                if updates_df is None:
                    updates_df = df.repartition(n_buckets, *self.clustering.columns)
                self._commit(
                    affected,
                    union_by_name(retained_df, updates_df),
                    n_buckets,
                    in_buckets=True,
                )
        elif change.partitions and not affected and df is change.rows:
            self._commit_change((), change)
        elif change.partitions:
            if affected:
                df = union_by_name(
                    anti_join(self._scan(listing, affected), change.rows, keys), df
                )
            self._commit(affected, df, self._fitting_buckets(change, affected))
        if not (change.partitions and self.exists()):
            self._add_columns(like=df)

    def count_stored_keys(self, change: StagedChange, keys: Sequence[str]) -> int:
        """Count the distinct keys in ``change`` that already exist in the table."""
        listing = self._listing()
        affected = {
            pid: listing[pid] for pid in listing.keys() & set(change.partitions)
        }
        if not affected:
            return 0
        if n_buckets := self._usable_buckets(change, affected, keys):
            with self._read_buckets(listing, affected, n_buckets) as existing_df:
                existing_keys_df = existing_df.select(*keys).distinct()
                return self._join_in_buckets(
                    existing_keys_df, change, n_buckets, "left_semi"
                ).count()
        existing_keys_df = self._scan(listing, affected).select(*keys)
        return existing_keys_df.intersect(change.rows.select(*keys)).count()

    @property
    def _output(self) -> Output:
        return Output(self.spark, self.path)

    @property
    def _prefix(self) -> str:
        return f"{self.partitioning.name}="

    @property
    def _has_null_key(self) -> str:
        columns = self.clustering.columns if self.clustering else ()
        return " or ".join(["false", *[f"{column} is null" for column in columns]])

    def _listing(self, weighed: bool = False) -> dict[int, _Partition]:
        """List the existing partitions. Raises on any other content, to avoid overwriting it.

        Takes one directory listing. ``weighed`` also checks partition sizes against the manifest.
        """
        parts = self._output.current_parts()
        if not all(name.startswith(self._prefix) for name in parts):
            raise ValueError(
                f"{self.path} is not a table partitioned as {self._prefix}..."
            )
        manifest = (
            files.read_metadata(self.spark, f"{self.path}/{_MANIFEST_FILE}") or {}
        )
        listing = {}
        for name, (folder, modified) in parts.items():
            entry = manifest.get(name, {})
            is_current = entry.get("modified") == modified
            if is_current and weighed:
                is_current = entry["n_bytes"] == files.get_total_bytes(
                    self.spark, folder
                )
            # Without directory modification times, partitions are always treated as changed.
            metadata = entry if is_current else {"modified": modified or time.time_ns()}
            listing[int(name.removeprefix(self._prefix))] = _Partition(
                **metadata | {"folder": folder}
            )
        return listing

    def _note(self, listing: Mapping[int, _Partition]) -> None:
        manifest = {
            f"{self._prefix}{pid}": asdict(partition)
            for pid, partition in listing.items()
        }
        files.write_note(self.spark, f"{self.path}/{_MANIFEST_FILE}", manifest)

    def _schema(self, listing: Mapping[int, _Partition]) -> str:
        """Return the declared or merged schema. Opens only partitions with no cached schema."""
        if self.schema:
            return self.schema
        columns = dict(
            column for _, p in sorted(listing.items()) for column in p.columns or ()
        )
        uncached_folders = [p.folder for p in listing.values() if p.columns is None]
        if uncached_folders or not listing:
            reader = self.spark.read.option("mergeSchema", True)
            columns.update(reader.parquet(*uncached_folders or [self.path]).dtypes)
        return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())

    def _scan(
        self, listing: Mapping[int, _Partition], partition_ids: Collection[int]
    ) -> DataFrame:
        folders = [
            listing[pid].folder for pid in sorted(listing.keys() & set(partition_ids))
        ]
        if not folders:
            return create_empty_df(self.spark, self._schema(listing))
        return self.spark.read.schema(self._schema(listing)).parquet(*folders)

    def _count_rows(
        self, listing: Mapping[int, _Partition], partition_ids: Collection[int]
    ) -> None:
        if partition_ids:
            footers_df = self.spark.read.schema("_nothing int").parquet(
                *[listing[pid].folder for pid in partition_ids]
            )
            partition_col = F.regexp_extract(
                "_metadata.file_path", "=(-?[0-9]+)/[^/]*$", 1
            ).cast("int")
            row_counts = dict(footers_df.groupBy(partition_col).count().collect())
            for pid in partition_ids:
                listing[pid].rows = row_counts.get(pid, 0)
                listing[pid].n_bytes = files.get_total_bytes(
                    self.spark, listing[pid].folder
                )
            self._note(listing)

    def _buckets_in(self, partition: _Partition) -> int | None:
        clustering_matches = (
            self.clustering and partition.clustered_by == self.clustering.signature
        )
        return partition.n_buckets if clustering_matches else None

    def _usable_buckets(
        self,
        change: StagedChange,
        affected: Mapping[int, _Partition],
        keys: Sequence[str],
    ) -> int | None:
        """Return the partitions' shared bucket count, if bucketed by ``keys`` and not oversized."""
        bucket_counts = {self._buckets_in(partition) for partition in affected.values()}
        if (
            len(bucket_counts) != 1
            or None in bucket_counts
            or set(keys) != set(self.clustering.columns)
        ):
            return None
        (n_buckets,) = bucket_counts
        n_bytes = change.n_bytes + sum(
            partition.n_bytes for partition in affected.values()
        )
        within_limit = (
            n_bytes <= _BUCKET_SLACK * n_buckets * self.clustering.bucket_bytes
        )
        return n_buckets if within_limit else None

    def _fitting_buckets(
        self, change: StagedChange, affected: Mapping[int, _Partition]
    ) -> int | None:
        """Choose a bucket count for the largest partition that ``change`` will produce."""
        if not self.clustering:
            return None
        cores = self.spark.sparkContext.defaultParallelism
        sizes = Counter(
            {
                pid: files.get_total_bytes(self.spark, p.folder)
                for pid, p in affected.items()
            }
        )
        if self.clustering.buckets_for(sizes.total() + change.n_bytes, cores) == 1:
            return 1
        for pid, row_count in change.partitions.items():
            sizes[pid] += change.n_bytes * row_count / change.row_count
        return self.clustering.buckets_for(max(sizes.values()), cores)

    def _read_buckets(
        self,
        listing: Mapping[int, _Partition],
        affected: Mapping[int, _Partition],
        n_buckets: int,
    ) -> AbstractContextManager[DataFrame]:
        folders = {pid: partition.folder for pid, partition in affected.items()}
        schema = self._schema(listing)
        partition_col = self.partitioning.name
        return self.clustering.read(
            self.spark, schema, partition_col, folders, n_buckets
        )

    def _join_in_buckets(
        self, existing_df: DataFrame, change: StagedChange, n_buckets: int, how: str
    ) -> DataFrame:
        """Semi- or anti-join the existing buckets to ``change``, shuffling only the change's keys.

        Bucketed joins need plain equality, so the few keys containing nulls are joined separately.
        """
        keys = list(self.clustering.columns)
        has_null = F.expr(self._has_null_key)
        change_keys_df = change.rows.select(keys)
        bucketed_keys_df = (
            change_keys_df.where(~has_null).repartition(n_buckets, *keys).hint("merge")
        )
        if not change.has_null_keys:
            return existing_df.join(bucketed_keys_df, keys, how).select(
                existing_df.columns
            )
        null_key_df = null_safe_join(
            existing_df.where(has_null),
            change_keys_df.where(has_null).distinct(),
            keys,
            how,
        )
        return null_key_df.unionByName(
            existing_df.where(~has_null).join(bucketed_keys_df, keys, how)
        )

    def _sorted(self, df: DataFrame) -> DataFrame:
        sort_cols = [self.partitioning.name, *self.clustering.columns]
        return self.partitioning.place(df).sortWithinPartitions(*sort_cols)

    def _gathered(self, df: DataFrame) -> DataFrame:
        return rebalance_by(self.partitioning.place(df), self.partitioning.name)

    def _commit_change(
        self, replaced_ids: Collection[int], change: StagedChange
    ) -> None:
        """Call :meth:`_commit` for partitions that will contain only the rows of ``change``."""
        n_buckets = self._fitting_buckets(change, {})
        if (bucketed_df := self._in_buckets(change, n_buckets)) is None:
            self._commit(replaced_ids, change.rows, n_buckets)
        else:
            self._commit(replaced_ids, bucketed_df, n_buckets, in_buckets=True)

    def _in_buckets(
        self, change: StagedChange, n_buckets: int | None
    ) -> DataFrame | None:
        """Return the staged rows with each bucket in one task, or None if that needs a shuffle."""
        if change.placed is None:
            return None
        partition_col = self.partitioning.name
        return self.clustering.gather_stored(
            change.placed, partition_col, change.partitions, n_buckets
        )

    def _commit(
        self,
        replaced_ids: Collection[int],
        df: DataFrame,
        n_buckets: int | None,
        in_buckets: bool = False,
    ) -> None:
        """Commit the partitions of ``df``, dropping any in ``replaced_ids`` that get no rows."""
        partition_col = self.partitioning.name
        staging_folder = self._output.prepare(self._prefix)
        if n_buckets is None:
            writer = self._gathered(df).write.option("partitionOverwriteMode", "static")
            writer.parquet(staging_folder, "overwrite", partition_col)
        else:
            output_df = self.partitioning.place(df)
            output_df = (
                output_df
                if in_buckets
                else self.clustering.gather(output_df, partition_col, n_buckets)
            )
            self.clustering.write(output_df, staging_folder, partition_col, n_buckets)
        written = files.names(self.spark, staging_folder)
        self._output.commit_parts(
            written, {f"{self._prefix}{pid}" for pid in replaced_ids} - set(written)
        )

        listing = self._listing()
        for name in written:
            partition = listing[int(name.removeprefix(self._prefix))]
            partition.n_bytes = files.get_total_bytes(self.spark, partition.folder)
            partition.columns, partition.n_buckets = df.dtypes, n_buckets
            partition.clustered_by = self.clustering.signature if n_buckets else []
        self._note(listing)

    def _add_columns(self, like: DataFrame) -> None:
        """Add new columns from ``like`` by appending an empty file, if no schema is declared."""
        if self.schema is None:
            existing_cols = self.read().columns if self.exists() else []
            if not set(like.columns).issubset(existing_cols):
                folder = f"{self.path}/{self._prefix}0"
                create_empty_df(self.spark, get_schema_ddl(like)).write.parquet(
                    folder, "append"
                )
