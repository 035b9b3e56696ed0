"""Tests for full, last-N-days and incremental outflow loads."""

from datetime import datetime
from pathlib import Path

import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tests import samples
from tests.support import (
    SPARK_FAILURE,
    assert_rows,
    assert_frames_equal,
    data_files,
    read_export_rows,
    collect_rows,
    unreadable,
)
from tillstock.jobs.history_migration import migrate_csv_history
from tillstock.jobs.outflow_refresh import OutflowStore, load_outflow, refresh_outflow
from tillstock.jobs.period_report import run_period_report
from tillstock.jobs.sales_facts import daily_sales_table
from tillstock.reports.outflow import outflow_by_variant
from tillstock.reports.reconciliation import incremental_drift
from tillstock.runtime import files

FIRST = datetime(2025, 1, 8, 1)
SECOND = datetime(2025, 1, 10, 8)
THIRD = datetime(2025, 1, 11, 8)
RUN_LOG_COLUMNS = "started_at mode records_processed total_records"


@pytest.fixture
def shop(spark):
    return samples.sample_source(spark)


@pytest.fixture
def store(spark, dest):
    """Return an OutflowStore after an initial load of the ledger up to 7 January."""
    outflow_store = OutflowStore(spark, dest, grain="day")
    initial_ledger = samples.ledger(spark).where("data_movimento <= '2025-01-07'")
    refresh_outflow(
        samples.sample_source(spark, kardex=initial_ledger), outflow_store, FIRST
    )
    return outflow_store


def test_lookback_window_crosses_midnight_but_misses_late_cancellation(shop, store):
    jan_6_files = data_files(f"{store.table.path}/in_day=20250106")
    refresh_outflow(shop, store, SECOND)
    expected_runs = [(str(FIRST), "full", 4, 4), (str(SECOND), "incremental", 3, 5)]
    assert_rows(store.runs.read(), RUN_LOG_COLUMNS, expected_runs)
    assert jan_6_files < data_files(store.table.path)

    drift = incremental_drift(store.read(), outflow_by_variant(shop.read("kardex")))
    assert collect_rows(drift) == [
        ("A-P", "2025-01-06", "u2", "VENDA", 3, None, "stale")
    ]
    assert (
        refresh_outflow(shop, store, THIRD, full=True).total_records
        == store.read().count()
        == 4
    )


def test_incremental_runs_keep_saved_prices_until_full_load(spark, store):
    repriced_df = samples.sample_products(spark).withColumn(
        "preco_vend", F.lit(50).cast("decimal(18,4)")
    )
    repriced_source = samples.sample_source(spark, produtos=repriced_df)
    refresh_outflow(repriced_source, store, SECOND)
    assert set(collect_rows(store.read(), "unit_price")) == {(17,), (None,)}
    refresh_outflow(repriced_source, store, THIRD, full=True)
    assert set(collect_rows(store.read(), "unit_price")) == {(50,), (None,)}


def test_last_n_days_load_overwrites_entire_table(shop, store):
    assert refresh_outflow(shop, store, SECOND, days=1).mode == "days"
    assert collect_rows(store.read(), "variant") == [("C_UNICO",)]
    assert refresh_outflow(shop, store, THIRD, days=0).mode == "incremental"
    with pytest.raises(ValueError, match="not both"):
        refresh_outflow(shop, store, THIRD, full=True, days=1)


def test_empty_run_writes_no_data_and_is_logged_only_if_incremental(spark, store):
    files_before = data_files(store.table.path)
    empty_source = samples.sample_source(spark, kardex=samples.ledger(spark).limit(0))
    refresh_outflow(empty_source, store, SECOND, full=True)
    refresh_outflow(empty_source, store, THIRD)
    assert data_files(store.table.path) == files_before
    expected_runs = [(str(FIRST), "full", 4, 4), (str(THIRD), "incremental", 0, None)]
    assert_rows(store.runs.read(), RUN_LOG_COLUMNS, expected_runs)


def test_run_interrupted_before_logging_is_reprocessed_by_next_run(shop, store):
    load_outflow(shop, store, SECOND)
    assert store.runs.last_start() == FIRST
    recovery_run = refresh_outflow(shop, store, THIRD)
    assert (recovery_run.records_processed, recovery_run.total_records) == (3, 5)


@pytest.mark.parametrize(("full", "n_rows"), [(False, 5), (True, 4)])
def test_partition_is_restored_after_interrupted_swap(
    shop, store, monkeypatch, full, n_rows
):
    jan_7_partition = f"{store.table.path}/in_day=20250107"
    original_rename = files.rename

    def rename_and_crash(spark, path, new_path):
        original_rename(spark, path, new_path)
        if path == jan_7_partition:
            raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(files, "rename", rename_and_crash)
        refresh_outflow(shop, store, SECOND, full)
    assert not Path(jan_7_partition).exists()
    assert store.read().count() == n_rows

    recovery_run = refresh_outflow(shop, store, SECOND)
    assert (recovery_run.mode, recovery_run.total_records) == ("incremental", n_rows)
    assert Path(jan_7_partition).exists()


def test_missing_run_log_triggers_full_load(spark, shop, dest):
    store = OutflowStore(spark, dest)
    assert store.read().isEmpty()
    load_outflow(shop, store, FIRST)
    assert refresh_outflow(shop, store, SECOND).mode == "full"


def test_corrupt_table_is_not_overwritten(shop, store):
    # Simulate corruption in a partition that the run would not modify.
    min(data_files(store.table.path)).write_bytes(b"damaged")
    files_before = data_files(store.table.path)
    with pytest.raises(Py4JJavaError):
        refresh_outflow(shop, store, SECOND)
    assert data_files(store.table.path) == files_before
    assert store.runs.last_start() == FIRST


def test_export_matches_table_and_is_sorted(shop, store):
    refresh_outflow(shop, store, SECOND)
    assert read_export_rows(store.export_folder)[0][:3] == [
        "LOJA",
        "DATA_MOVIMENTO",
        "HORA_MOVIMENTO",
    ]
    assert_frames_equal(store.read_export(), store.read())
    keys = [
        (row[5], row[1], row[3], row[-1])
        for row in read_export_rows(store.export_folder)[1:]
    ]
    assert keys == sorted(keys)


def test_run_log_records_key_counts_run_totals_and_table_counts(shop, store):
    refresh_outflow(shop, store, SECOND)
    runs = store.runs.read().orderBy("started_at")
    run_columns = "updated_keys inserted_keys revenue cost profit"
    assert collect_rows(runs, run_columns) == [(0, 4, 119, 56, 63), (2, 1, 17, 8, 9)]
    assert collect_rows(runs, "variants days users units sale_rows return_rows")[1] == (
        2,
        3,
        2,
        11,
        4,
        1,
    )


def test_only_export_reads_unchanged_partitions(shop, store, monkeypatch):
    monkeypatch.setattr(OutflowStore, "export", lambda store: None)
    with unreadable(data_files(f"{store.table.path}/in_day=20250106")):
        run = refresh_outflow(shop, store, SECOND)
    assert (run.total_records, run.figures["users"], run.figures["days"]) == (5, 2, 3)


def test_loads_resume_from_migrated_pandas_history(spark, shop, tmp_path, dest):
    # Synthetic history. A null store ID makes pandas write the other IDs as floats.
    outflow_pdf = pd.DataFrame(
        {
            "LOJA": [1, None, 2],
            "DATA_MOVIMENTO": "2024-05-01",
            "NOME_USUARIO": ["NA", None, "u1"],
            "COD_GRADE": ["007", ' a,"b"\n\\', "007"],
            "TAMANHO": [f"'{size}" for size in (None, float("nan"), "'02")],
            "QTD_SAIDA": [1e-05, 0.1 + 0.2, 3],
            "TIPO_MOV": "VENDA",
        }
    )
    sellers_pdf = pd.DataFrame(
        [("2024-05-01", "Ana", 1), (None, None, "junk"), ("2024-05-01", "Ana", 2.005)]
        + [("2025-01-14", "Bia", 3), ("2025-01-14", "bia", 4)],
        columns=["Data", "Vendedor", "Venda Líquida"],
    )
    sales_pdf = pd.DataFrame(
        {"Data": ["2024-05-01"] * 2, "Qtde. Pedidos (C)": [1.0, 2.0]}
    )
    paths = {
        name: str(tmp_path / name)
        for name in ("daily_sales_csv", "outflow_csv", "seller_csv")
    }
    sales_pdf.to_csv(
        paths["daily_sales_csv"], index=False, encoding="utf-8-sig", float_format="%.2f"
    )
    store = OutflowStore(spark, dest)

    def write_and_migrate(outflow_pdf, sellers_pdf):
        outflow_pdf.to_csv(paths["outflow_csv"], index=False)
        sellers_pdf.to_csv(paths["seller_csv"], index=False, encoding="utf-8-sig")
        return migrate_csv_history(store, last_start=datetime(2025, 1, 9, 12), **paths)

    with pytest.raises(SPARK_FAILURE, match="store that is no bigint"):
        write_and_migrate(outflow_pdf.assign(LOJA=1.5), sellers_pdf)
    with pytest.raises(ValueError, match="lacks Vendedor"):
        write_and_migrate(outflow_pdf, sellers_pdf.drop(columns="Vendedor"))
    assert not Path(dest).exists()

    assert write_and_migrate(outflow_pdf, sellers_pdf) == {
        "daily_sales": 1,
        "seller_daily": 4,
        "outflow": 3,
    }
    assert refresh_outflow(shop, store, SECOND).total_records == 4
    assert collect_rows(
        store.read().orderBy("quantity"), "store user_name variant size quantity"
    ) == [
        (1, "NA", "007", None, 0),
        (None, None, ' a,"b"\n\\', None, 0.3),
        (2, "u1", "007", "02", 3),
        (1, "u1", "C_UNICO", None, 4),
    ]
    run_period_report(shop, dest, start="2025-01-14")
    assert_rows(daily_sales_table(spark, dest).read(), "orders", [(2,), (1,)])
    assert read_export_rows(f"{dest}/exports/seller_daily_fact")[1:] == [
        ["2024-05-01", "Ana", "2.00"],
        ["2025-01-14", "Bia", "500.00"],
        ["2025-01-14", "bia", "4.00"],
        ["", "", "0.00"],
    ]


def test_migrated_history_is_extended_without_recomputation(
    spark, shop, tmp_path, dest
):
    # Synthetic CSV files that mimic the output of an external program.
    sales_csv = tmp_path / "sales.csv"
    outflow_csv = tmp_path / "outflow.csv"
    sales_csv.write_text(
        "Data,Total Líquido (A)\r\n2024-03-01,9.50\r\n2025-01-14,1.00\r\n", "utf-8-sig"
    )
    header = "DATA_MOVIMENTO,NOME_USUARIO,COD_GRADE,TAMANHO,QTD_SAIDA,TIPO_MOV\n"
    outflow_csv.write_text(f"{header}2025-01-06,u1,A-P,'02,many,VENDA\n")
    store = OutflowStore(spark, dest)
    with pytest.raises(
        SPARK_FAILURE, match="outflow.csv:2 has a quantity that is no decimal"
    ):
        migrate_csv_history(
            store, str(sales_csv), str(outflow_csv), datetime(2025, 1, 9, 12)
        )
    assert not Path(dest).exists()

    outflow_csv.write_text(
        f"{header}2025-01-06,u1,A-P,'02,77.0,VENDA\n2025-01-09,u1,C_UNICO,,1,VENDA\n"
    )
    migrate_csv_history(
        store, str(sales_csv), str(outflow_csv), datetime(2025, 1, 9, 12)
    )
    assert refresh_outflow(shop, store, SECOND).mode == "incremental"
    run_period_report(shop, dest, start="2025-01-14")
    assert_rows(
        store.read(), "variant size quantity", [("A-P", "02", 77), ("C_UNICO", None, 4)]
    )
    history = daily_sales_table(spark, dest).read()
    assert_rows(history, "day net", [("2024-03-01", 9.5), ("2025-01-14", 500)])
    with pytest.raises(FileExistsError):
        migrate_csv_history(store, str(sales_csv), str(outflow_csv), FIRST)


def test_first_run_is_full_load_when_history_files_are_missing(spark, shop, dest):
    store = OutflowStore(spark, dest)
    assert migrate_csv_history(store, f"{dest}-a", f"{dest}-b", FIRST) == {
        "daily_sales": 0
    }
    assert refresh_outflow(shop, store, SECOND).mode == "full"
