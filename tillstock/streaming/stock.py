"""Maintain the stock table incrementally from incoming ledger files.

Movements are summed in Spark's state store into the same partial aggregates as in the batch report.
A variant is recomputed when one of its partials changes or is superseded. Each batch looks up only
those variants' partials. A product index tracks opening entries and which of them are superseded.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillstock.operators.joins import union_by_name
from tillstock.reports import stock
from tillstock.reports.stock import PART_KEY, get_superseded_keys
from tillstock.runtime.literals import get_schema_ddl
from tillstock.runtime.scratch import materialise, released_scratch
from tillstock.runtime.threads import run_concurrently
from tillstock.sinks.buckets import Clustering
from tillstock.sinks.layered import COMPACT_EVERY, LayeredTable
from tillstock.sinks.partitioned import PartitionedTable, by_bucket
from tillstock.streaming.feeds import LiveTable, start

# An index row maps a product to a variant that has one of its opening entries. A null variant
# marks the product's opening entries as superseded.
_INDEX_KEY = ("posted_under", "variant")


def stream_stock_by_variant(
    ledger: DataFrame,
    dimension: DataFrame | None,
    folder: str,
    buckets: int = 8,
    compact_every: int = COMPACT_EVERY,
    every: str | None = None,
) -> LiveTable:
    """Incrementally maintain the stock report in a :class:`LayeredTable` at ``folder/table``.

    Each batch reads and writes only the affected variants. The number of ``buckets`` cannot be
    changed for an existing folder.
    """

    def build_table(
        name: str, template_df: DataFrame, keys: tuple[str, ...]
    ) -> LayeredTable:
        base = PartitionedTable(
            ledger.sparkSession,
            f"{folder}/{name}",
            by_bucket(keys[0], buckets),
            get_schema_ddl(template_df),
            Clustering(keys[:1], for_lookups=name != "table"),
        )
        return LayeredTable(base, keys, compact_every)

    partials = stock.compute_stock_partials(ledger).where("variant is not null")
    partials_table = build_table("parts", partials, PART_KEY)
    empty_df = partials_table.read(())
    openings_index = build_table("openings", _build_index_entries(empty_df), _INDEX_KEY)
    table = build_table(
        "table",
        _build_stock_report(empty_df, get_superseded_keys(empty_df), dimension),
        ("variant",),
    )
    if partials_table.exists() and not openings_index.exists():
        openings_index.apply(0, _build_index_entries(partials_table.read()))
    updater = _StockUpdater(partials_table, openings_index, table, dimension)
    writer = partials.writeStream.outputMode("update").foreachBatch(updater.apply)
    return LiveTable(start(writer, folder, every), table.read)


@dataclass(frozen=True)
class _StockUpdater:
    parts: LayeredTable
    openings: LayeredTable
    table: LayeredTable
    dimension: DataFrame | None

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert changed partials and recompute the affected variants. Replays are idempotent."""
        with released_scratch(batch_df.sparkSession):
            changed_partials = materialise(batch_df)
            run_concurrently(
                batch_df.sparkSession,
                [
                    lambda: self.parts.apply(batch_id, changed_partials),
                    lambda: self.openings.apply(
                        batch_id, _build_index_entries(changed_partials)
                    ),
                ],
            )
            superseded_openings = self.openings.look_up(
                get_superseded_keys(changed_partials)
            ).where("variant is not null")
            affected_variants = materialise(
                union_by_name(changed_partials, superseded_openings)
                .select("variant")
                .distinct()
            )
            affected_partials = materialise(self.parts.look_up(affected_variants))
            index_entries = self.openings.look_up(
                affected_partials.where("can_be_superseded")
            )
            superseded_markers = index_entries.where("variant is null")
            superseded_keys = superseded_markers.selectExpr(
                "posted_under", "true as can_be_superseded"
            )
            self.table.apply(
                batch_id,
                _build_stock_report(affected_partials, superseded_keys, self.dimension),
                affected_variants,
            )


def _build_index_entries(partials: DataFrame) -> DataFrame:
    return union_by_name(
        partials.where("can_be_superseded"), get_superseded_keys(partials)
    ).select(*_INDEX_KEY)


def _build_stock_report(
    partials: DataFrame, superseded_keys: DataFrame, dimension: DataFrame | None
) -> DataFrame:
    """Build the stock report for the variants in ``partials``."""
    balances = stock.compute_stock_balance(partials, superseded_keys)
    return stock.value_stock(stock.drop_empty_placeholders(balances), dimension)
