"""Tests that streams match their batch SQL regardless of batching, restarts and replays."""

import shutil
from functools import partial
from pathlib import Path

import pytest
from pyarrow import parquet

from tests import samples
from tests.support import (
    assert_matches_sql,
    assert_rows,
    assert_frames_equal,
    data_files,
    erp_table,
    collect_rows,
    unreadable,
)
from tillstock.plans.sql import build_statement
from tillstock.reports.catalogue import read_dimension
from tillstock.sinks.layered import LayeredTable
from tillstock.sources import ParquetSource
from tillstock.streaming.archive import summarise_archive, stream_ledger_archive
from tillstock.streaming.cancellations import stream_cancelled_withdrawals
from tillstock.streaming.feeds import read_table_stream, state_partitions
from tillstock.streaming.outflow import stream_outflow
from tillstock.streaming.sales import (
    stream_daily_detail,
    stream_sales_pace,
    stream_seller_daily,
)
from tillstock.streaming.stock import stream_stock_by_variant


class StreamHarness:
    """Writes rows to a stream's input directories and restarts the stream for each delivery."""

    def __init__(self, spark, folder, start, *tables):
        self.spark = spark
        self.folder = folder
        self.start = start
        self.tables = tables

    def deliver(self, *dfs):
        for table, df in zip(self.tables, dfs, strict=True):
            df.coalesce(1).write.mode("append").parquet(f"{self.folder}/{table}")
        return self.run()

    def run(self):
        input_streams = [
            read_table_stream(
                self.spark, f"{self.folder}/{table}", table, files_per_batch=1
            )
            for table in self.tables
        ]
        return self.start(*input_streams, folder=f"{self.folder}/kept").drained()

    def replay_last_batch(self):
        """Restart as if the stream had crashed between a batch write and its checkpoint commit."""
        commits_dir = Path(self.folder, "kept/checkpoint/commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in commits_dir.glob(f"*{last_batch_id}*"):
            path.unlink()
        return self.run()


def test_archive_deduplicates_overlapping_batches(spark, messy_dir, dest):
    ledger = ParquetSource(spark, messy_dir).read("kardex")
    harness = StreamHarness(spark, dest, stream_ledger_archive, "kardex")
    harness.deliver(ledger.where("seq >= 300").union(ledger.where("seq > 800")))
    harness.deliver(ledger.limit(0))
    harness.deliver(ledger.where("seq < 500"))
    archived = harness.replay_last_batch()
    assert_frames_equal(archived, ledger)
    assert_matches_sql(
        summarise_archive(archived), messy_dir, build_statement("ledger_by_month")
    )


def make_postings(spark, *rows):
    columns = (
        "seq historico cod_grade qtde_entrada qtde_saida data_movimento numero_pedido"
    )
    full_rows = [(*row, "P", "u1") for row in rows]
    return erp_table(
        spark, "kardex", f"{columns} codigo_produto nome_usuario", *full_rows
    )


def test_late_cancellation_reduces_one_group_and_empties_a_month(spark, dest):
    harness = StreamHarness(
        spark, dest, partial(stream_outflow, dimension=None), "kardex"
    )
    sales = make_postings(
        spark,
        (1, "RETIRADA", "V", 0, 2, "2025-01-05", 7),
        (2, "RETIRADA", "V", 0, 4, "2025-02-05", 7),
        (3, "VENDA PDV", "V", 0, 1, "2025-02-05", 7),
    )
    assert_rows(
        harness.deliver(sales), "day quantity", [("2025-01-05", 2), ("2025-02-05", 5)]
    )
    cancellation = make_postings(
        spark, (4, "CANC. RETIRADA", "V", 6, 0, "2025-09-05", 7)
    )
    assert collect_rows(harness.deliver(cancellation), "day quantity") == [
        ("2025-02-05", 1)
    ]


def test_stock_carries_negative_balance_and_retracts_superseded_opening(spark, dest):
    harness = StreamHarness(
        spark, dest, partial(stream_stock_by_variant, dimension=None), "kardex"
    )

    def apply_posting(*row):
        return collect_rows(
            harness.deliver(make_postings(spark, (*row, None, None))), "variant balance"
        )

    assert apply_posting(2, "VENDA PDV", None, 0, 3) == []
    assert apply_posting(1, "INCLUSÃO DE PRODUTO", None, 10, 0) == [("P_UNICO", 7)]
    assert apply_posting(3, "INCLUSÃO DE GRADE", "P-M", 10, 0) == [("P-M", 10)]


@pytest.mark.parametrize("start", [stream_stock_by_variant, stream_outflow])
def test_incremental_batch_writes_only_changed_rows(spark, small_dir, dest, start):
    harness = StreamHarness(spark, dest, partial(start, dimension=None), "kardex")
    initial_count = harness.deliver(
        ParquetSource(spark, small_dir).read("kardex")
    ).count()
    initial_files = data_files(f"{dest}/kept")
    assert len({path.parent for path in initial_files}) == len(initial_files)
    # Neither stream should read the stored report or the outflow movements of other months.
    blocked_files = {
        path
        for path in initial_files
        if "/table/" in str(path) or "in_month=2024" in str(path)
    }
    with unreadable(blocked_files):
        harness.deliver(
            make_postings(spark, (10**9, "VENDA PDV", "V", 0, 1, "2025-12-05", 7))
        )

    assert initial_files < data_files(f"{dest}/kept")
    new_files = data_files(f"{dest}/kept") - initial_files
    assert sum(parquet.read_metadata(path).num_rows for path in new_files) == 3
    assert (
        LayeredTable.open(spark, f"{dest}/kept/table").read().count()
        == initial_count + 1
    )


def test_stock_stream_rebuilds_missing_openings_index(spark, dest):
    harness = StreamHarness(
        spark, dest, partial(stream_stock_by_variant, dimension=None), "kardex"
    )
    harness.deliver(
        make_postings(spark, (1, "INCLUSÃO DE PRODUTO", None, 10, 0, None, None))
    )
    shutil.rmtree(f"{dest}/kept/openings")
    Path(dest, "kept/openings.json").unlink()
    superseding = make_postings(
        spark, (2, "INCLUSÃO DE GRADE", "P-M", 10, 0, None, None)
    )
    assert collect_rows(harness.deliver(superseding), "variant balance") == [
        ("P-M", 10)
    ]


def test_archive_appends_new_rows_without_reading_existing_files(
    spark, small_dir, dest
):
    harness = StreamHarness(spark, dest, stream_ledger_archive, "kardex")
    initial_count = harness.deliver(
        ParquetSource(spark, small_dir).read("kardex")
    ).count()
    with unreadable(data_files(f"{dest}/kept")):
        archived = harness.deliver(
            make_postings(spark, (10**9, "VENDA PDV", "V", 0, 1, "2025-12-05", 7))
        )
    assert archived.count() == initial_count + 1


def test_cancelled_withdrawal_is_emitted_once_both_sides_arrive(spark, dest):
    ledger = samples.ledger(spark)
    harness = StreamHarness(spark, dest, stream_cancelled_withdrawals, "kardex")
    assert collect_rows(harness.deliver(ledger.where("seq in (6, 15)")), "seq") == []
    assert collect_rows(harness.deliver(ledger.where("seq = 14")), "seq") == [(14,)]
    assert_rows(
        harness.deliver(ledger.where("seq not in (6, 14, 15)")), "seq", [(6,), (14,)]
    )


def test_stream_supports_trigger_interval_and_custom_state_partitions(spark, dest):
    samples.orders(spark).coalesce(1).write.parquet(f"{dest}/inbox")
    orders = read_table_stream(spark, f"{dest}/inbox", "pedidos")
    with state_partitions(spark, 3):
        stream = stream_seller_daily(orders, dest, every="1 second")
    try:
        stream.query.processAllAvailable()
        assert stream.query.isActive
        assert stream.read().count() == 3
        assert (
            stream.query.recentProgress[0].stateOperators[0].numShufflePartitions == 3
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    finally:
        stream.query.stop()
