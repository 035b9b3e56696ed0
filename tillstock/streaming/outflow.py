"""Maintain the outflow table incrementally from incoming ledger files.

A cancellation can void a movement of any age and change its group's first values, so running totals
are not sufficient state. Movements are stored partitioned by period, and an index on order number
tracks which orders are cancelled and which groups contain their movements. Each batch recomputes
only the groups with added or voided movements, and looks up only their movements and orders.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillstock.operators.joins import null_safe_join, union_by_name
from tillstock.reports import outflow
from tillstock.reports.ledger import normalise_ledger
from tillstock.reports.outflow import OUTFLOW_KEY
from tillstock.runtime.literals import get_schema_ddl
from tillstock.runtime.scratch import materialise, released_scratch
from tillstock.runtime.threads import run_concurrently
from tillstock.sinks.buckets import Clustering
from tillstock.sinks.layered import COMPACT_EVERY, LayeredTable
from tillstock.sinks.partitioned import PartitionedTable, Partitioning, by_period
from tillstock.streaming.feeds import LiveTable, start

# Co-locate nearby order numbers. The ranges wrap around to bound the partition count.
_BY_ORDER = Partitioning(
    "order_range", "order_number", "nvl(int(pmod(order_number div 1048576, 1024)), -1)"
)
# An index row maps an order to a group with a voidable movement, or to the batch that cancelled it.
_INDEX_KEY = ("order_number", *OUTFLOW_KEY)
_INDEX_SCHEMA = (
    "order_number bigint, variant string, day date, user_name string, kind string, "
    "cancelled_in bigint"
)
# Most rows in a batch share a day, so clustering by day first co-locates the batch's groups.
_GROUP = ("day", "variant", "user_name", "kind")
# Flag columns that distinguish till sales, voidable movements and cancellations.
_REASONS = ("is_till_sale", "is_return", "is_cancellation")


def stream_outflow(
    ledger: DataFrame,
    dimension: DataFrame | None,
    folder: str,
    grain: str = "month",
    compact_every: int = COMPACT_EVERY,
    every: str | None = None,
) -> LiveTable:
    """Incrementally maintain the outflow report in a :class:`LayeredTable` at ``folder/table``."""

    def build_table(
        name: str,
        partitioning: Partitioning,
        schema: str,
        keys: tuple,
        cluster_by: tuple,
    ) -> LayeredTable:
        clustering = Clustering(cluster_by, for_lookups=name != "table")
        base = PartitionedTable(
            ledger.sparkSession, f"{folder}/{name}", partitioning, schema, clustering
        )
        return LayeredTable(base, keys, compact_every)

    columns = [*outflow.MOVEMENT_COLUMNS, *outflow.FIRST_VALUES, *outflow.RULE_COLUMNS]
    postings = normalise_ledger(ledger).select(*dict.fromkeys(columns))
    postings = postings.where(f"is_till_sale or {outflow.IS_CANCELLATION_RELATED}")
    movements = _get_outflow_movements(postings)
    report = outflow.price_outflow(movements, dimension)
    updater = _OutflowUpdater(
        build_table(
            "movements",
            by_period(grain),
            get_schema_ddl(movements),
            ("day", "seq"),
            _GROUP,
        ),
        build_table("orders", _BY_ORDER, _INDEX_SCHEMA, _INDEX_KEY, ("order_number",)),
        build_table(
            "table", by_period(grain), get_schema_ddl(report), OUTFLOW_KEY, OUTFLOW_KEY
        ),
        dimension,
    )
    query = start(postings.writeStream.foreachBatch(updater.apply), folder, every)
    return LiveTable(query, updater.table.read)


def _get_outflow_movements(postings: DataFrame) -> DataFrame:
    """Select the sales and returns eligible for the report, including cancelled ones."""
    return union_by_name(
        outflow.till_sales(postings).selectExpr("*", "false as is_voidable"),
        outflow.voidable_movements(postings).selectExpr("*", "true as is_voidable"),
    ).dropna(subset=OUTFLOW_KEY)


def _materialise_by_reason(batch_df: DataFrame) -> DataFrame:
    """Materialise a batch partitioned by reason, so each rule scans only the relevant postings."""
    # One open writer per flag combination avoids a sort. This only affects the stream's session.
    batch_df.sparkSession.conf.set(
        "spark.sql.maxConcurrentOutputFileWriters", 2 ** len(_REASONS) + 1
    )
    return materialise(batch_df, partition_by=_REASONS)


@dataclass(frozen=True)
class _OutflowUpdater:
    movements: LayeredTable
    orders: LayeredTable
    table: LayeredTable
    dimension: DataFrame | None

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the outflow table. Replays are idempotent."""
        with released_scratch(batch_df.sparkSession):
            postings = _materialise_by_reason(batch_df)
            new_movements = _get_outflow_movements(postings)
            new_cancellations = self._newly_cancelled(postings, batch_id)
            affected_keys, affected_movements, cancellations = (
                None,
                new_movements,
                new_cancellations,
            )
            # Run lookups before writing the batch, or they would read all of its rows back.
            if self.movements.exists():
                affected_keys = self._touched_groups(new_movements, new_cancellations)
                affected_movements = union_by_name(
                    self._earlier_movements(affected_keys, new_movements), new_movements
                )
                cancellations = self._voiding_orders(
                    affected_movements.where("is_voidable"), new_cancellations
                )
            self._record(new_movements, new_cancellations, batch_id)
            active_movements = union_by_name(
                affected_movements.where("not is_voidable"),
                outflow.exclude_cancelled(
                    affected_movements.where("is_voidable"), cancellations
                ),
            )
            self.table.apply(
                batch_id,
                outflow.price_outflow(active_movements, self.dimension),
                affected_keys,
            )

    def _newly_cancelled(self, postings: DataFrame, batch_id: int) -> DataFrame:
        """Return the order numbers first cancelled in this batch."""
        cancellations = outflow.cancelled_order_numbers(postings)
        prior_cancellations = self._cancellations_of(cancellations).where(
            f"cancelled_in < {batch_id}"
        )
        return materialise(
            outflow.exclude_cancelled(
                cancellations, prior_cancellations.select("order_number")
            )
        )

    def _touched_groups(
        self, new_movements: DataFrame, new_cancellations: DataFrame
    ) -> DataFrame:
        """Return the keys of groups with movements added or voided by the batch."""
        voided_groups = self.orders.look_up(new_cancellations).where(
            "cancelled_in is null"
        )
        return materialise(
            union_by_name(new_movements, voided_groups).select(*OUTFLOW_KEY).distinct()
        )

    def _earlier_movements(
        self, affected_keys: DataFrame, new_movements: DataFrame
    ) -> DataFrame:
        """Return the affected groups' stored movements, excluding any also in ``new_movements``."""
        stored_df = self.movements.look_up(affected_keys)
        keys = self.movements.keys
        # Force a sort-merge join: the planner underestimates a two-column projection of a large
        # batch and would broadcast it.
        return materialise(
            null_safe_join(
                stored_df, new_movements.select(*keys).hint("merge"), keys, "left_anti"
            )
        )

    def _voiding_orders(
        self, voidable_movements: DataFrame, new_cancellations: DataFrame
    ) -> DataFrame:
        """Return newly cancelled order numbers plus the movements' previously cancelled ones."""
        cancellations = union_by_name(
            self._cancellations_of(voidable_movements), new_cancellations
        )
        return materialise(cancellations.select("order_number"))

    def _cancellations_of(self, orders: DataFrame) -> DataFrame:
        # Only cancellations have a null kind. It is an index key column, so the filter is pushed
        # down to the scan.
        return self.orders.look_up(orders).where("kind is null")

    def _record(
        self, movements: DataFrame, cancellations: DataFrame, batch_id: int
    ) -> None:
        """Store a batch's movements and cancellations."""
        index_entries = union_by_name(
            movements.where("is_voidable").select(*_INDEX_KEY).distinct(),
            cancellations.selectExpr(
                "order_number", f"bigint({batch_id}) as cancelled_in"
            ),
        )
        run_concurrently(
            movements.sparkSession,
            [
                lambda: self.movements.apply(batch_id, movements),
                lambda: self.orders.apply(batch_id, index_entries),
            ],
        )
