"""A full ledger archive, partitioned by month and deduplicated across overlapping input files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstock.functions.aggregates import total
from tillstock.functions.dates import month_start
from tillstock.functions.numbers import QUANTITY
from tillstock.runtime import files
from tillstock.sinks.partitioned import PartitionedTable, by_period
from tillstock.sources.schemas import DAY_COLUMNS, LEDGER, SCHEMAS
from tillstock.streaming.feeds import LiveTable, start


def stream_ledger_archive(
    ledger: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Append each ledger row to ``folder/table`` unless its ``seq`` is already archived.

    Rows are deduplicated against the archive itself, so replaying a batch is idempotent
    and there is no streaming state that grows with the ledger.
    """
    by_month = by_period("month", DAY_COLUMNS[LEDGER])
    archive = PartitionedTable(
        ledger.sparkSession, f"{folder}/table", by_month, SCHEMAS[LEDGER]
    )

    def archive_batch(batch_df: DataFrame, _batch_id: int) -> None:
        archive.append(
            _deduplicate(
                _filter_unarchived(batch_df, archive, f"{folder}/seq_ranges.json")
            )
        )

    writer = ledger.writeStream.foreachBatch(archive_batch)
    return LiveTable(start(writer, folder, every), archive.read)


def _get_seq_ranges(df: DataFrame, archive: PartitionedTable) -> dict[int, list[int]]:
    ranges_df = df.groupBy(F.expr(archive.partitioning.sql)).agg(
        F.min("seq"), F.max("seq")
    )
    return {month: bounds for month, *bounds in ranges_df.collect()}


def _filter_unarchived(
    batch_df: DataFrame, archive: PartitionedTable, metadata_path: str
) -> DataFrame:
    """Return unarchived rows, scanning only months whose ``seq`` range overlaps the batch's.

    The range metadata is widened before the rows are written, so it always covers the stored data.
    """
    batch_ranges = _get_seq_ranges(batch_df, archive)
    if not batch_ranges:
        return batch_df
    raw_ranges = files.read_metadata(archive.spark, metadata_path) or _get_seq_ranges(
        archive.read(), archive
    )
    stored_ranges = {int(month): bounds for month, bounds in raw_ranges.items()}
    min_seq = min(map(min, batch_ranges.values()))
    max_seq = max(map(max, batch_ranges.values()))
    months = [
        month
        for month, (low, high) in stored_ranges.items()
        if low <= max_seq and min_seq <= high
    ]

    for month, bounds in batch_ranges.items():
        combined_bounds = [*bounds, *stored_ranges.get(month, ())]
        stored_ranges[month] = [min(combined_bounds), max(combined_bounds)]
    files.write_note(archive.spark, metadata_path, stored_ranges)
    archived_df = archive.read(months).where(F.col("seq").between(min_seq, max_seq))
    return batch_df.join(archived_df, "seq", "left_anti")


def _deduplicate(df: DataFrame) -> DataFrame:
    # A window group limit of one lets Spark drop duplicates both before and after the shuffle.
    row_number = F.row_number().over(Window.partitionBy("seq").orderBy("gravado_em"))
    return df.withColumn("copy", row_number).where("copy = 1").drop("copy")


def summarise_archive(archive_df: DataFrame) -> DataFrame:
    """Return monthly row counts, ``seq`` ranges and unit totals for reconciliation with the ERP."""
    return archive_df.groupBy(month_start(DAY_COLUMNS[LEDGER])).agg(
        F.expr("count(*) as row_count"),
        F.expr("min(seq) as first_seq"),
        F.expr("max(seq) as last_seq"),
        total("qtde_entrada", QUANTITY, "units_in"),
        total("qtde_saida", QUANTITY, "units_out"),
    )
