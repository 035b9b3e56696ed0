"""Helpers for reading file streams and starting streaming queries."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstock.runtime.literals import get_schema_ddl
from tillstock.sinks.partitioned import PartitionedTable, Partitioning
from tillstock.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class LiveTable:
    """A started streaming query and a ``read`` function for its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def drained(self) -> DataFrame:
        """Wait for the query to terminate, then return its output table."""
        self.query.awaitTermination()
        return self.read()


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an ERP table's Parquet files from ``folder`` and its subfolders."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark ignores files modified more than a week before the newest one seen.
    return reader.option("maxFileAge", "36500d").parquet(folder)


@contextmanager
def state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Use ``count`` state store partitions for streams started in this context.

    A stream's partition count is fixed on first start from the session's shuffle partitions.
    Every micro-batch commits every partition, so a value tuned for batch jobs is too high.
    """
    conf_key = "spark.sql.shuffle.partitions"
    previous_value = spark.conf.get(conf_key, None)
    spark.conf.set(conf_key, count)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(conf_key)
        else:
            spark.conf.set(conf_key, previous_value)


def start(writer: DataStreamWriter, folder: str, every: str | None) -> StreamingQuery:
    """Start a query with trigger interval ``every``, or an available-now trigger if it is unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_upsert_stream(
    aggregated_df: DataFrame,
    folder: str,
    keys: Sequence[str],
    partitioning: Partitioning,
    every: str | None,
) -> LiveTable:
    """Upsert the changed rows of a streaming aggregation into ``folder/table``.

    The state store holds the totals and each batch emits their new values rather than deltas, so
    replaying a batch is idempotent.
    """
    spark = aggregated_df.sparkSession
    schema = get_schema_ddl(aggregated_df)
    table = PartitionedTable(spark, f"{folder}/table", partitioning, schema)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(batch_df, keys)

    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return LiveTable(start(writer, folder, every), table.read)
