"""End-to-end tests for the batch jobs, from source tables to stored and exported results."""

import codecs
import logging
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import samples
from tests.support import (
    assert_rows,
    assert_frames_equal,
    data_files,
    erp_table,
    read_export_bytes,
    read_export_rows,
    collect_rows,
)
from tillstock.jobs import sales_facts
from tillstock.jobs.ledger_validation import run_ledger_validation
from tillstock.jobs.period_report import run_period_report
from tillstock.jobs.scheduled_refresh import run_scheduled_refresh
from tillstock.jobs.valuation_report import run_valuation_report
from tillstock.plans.catalogue import kit_explosion
from tillstock.reports.sales import sales_measures
from tillstock.reports.sellers import seller_daily
from tillstock.sources import DecodedSource, ParquetSource, SourceError


@pytest.fixture
def shop(spark):
    return samples.sample_source(spark)


@pytest.mark.parametrize(
    "period", [("2025-02-30", None), (None, "soon"), ("2025-02-01", "2025-01-01")]
)
def test_invalid_period_writes_nothing(shop, dest, period):
    with pytest.raises(ValueError):
        run_period_report(shop, dest, *period)
    assert not Path(dest).exists()


def test_report_overwrites_sections_and_upserts_history(spark, shop, dest):
    run_period_report(shop, dest, end="2025-01-13", export=False)
    tables = run_period_report(shop, dest, "2025-01-13", "2025-01-14")

    statuses = "VENDA SEPD, PEDIDO DE VENDA, VDA HOMOLOG"
    assert collect_rows(tables["parameters"]) == [
        ("2025-01-13", "2025-01-14", statuses)
    ]
    assert_rows(tables["daily_detail"], "net", [(55,), (500,)])
    history_df = sales_facts.daily_sales_table(spark, dest).read()
    assert_rows(history_df, "net", [(305,), (0,), (55,), (500,)])

    assert read_export_rows(f"{dest}/exports/period_report/seller_ranking") == [
        ["Vendedor", "Venda Líquida"],
        ["Bia", "490.00"],
        ["Sem Vendedor", "55.00"],
    ]
    assert read_export_rows(f"{dest}/exports/seller_daily_fact")[:2] == [
        ["Data", "Vendedor", "Venda Líquida"],
        ["2025-01-06", "Ana", "277.00"],
    ]
    daily_csv = read_export_bytes(f"{dest}/exports/daily_sales_fact")
    assert daily_csv.startswith(
        codecs.BOM_UTF8 + "Data,Dia da Semana,Total Líquido (A),".encode()
    )
    assert (
        b"\n2025-01-06,Segunda-feira,305.00,5.00,2,13.00,6.00,312.00,28.00,40.00\n"
        in daily_csv
    )


def test_corrupt_history_fails_the_run(shop, dest):
    run_period_report(shop, dest, export=False)
    # Simulate a corrupt data file.
    min(data_files(f"{dest}/daily_sales_fact")).write_bytes(b"damaged")
    with pytest.raises(Py4JJavaError):
        run_period_report(shop, dest, export=False)


def test_spreadsheet_backfills_only_missing_rows(spark, dest):
    sheet_df = erp_table(
        spark,
        "planilha_vendedor",
        "linha data_texto vendedor valor_texto",
        (1, "2025-01-06", "Ana", "1"),
        (3, "2024-12-31", "Ana", "2.005"),
        (2, "2024-12-31 10:00:00", "Ana", "9"),
    )
    daily_df = seller_daily(sales_measures(samples.orders(spark), end="2025-01-06"))
    expected = [("2025-01-06", "Ana", 277), ("2024-12-31", "Ana", 2)]
    for updates_df in (daily_df, daily_df, daily_df.limit(0)):
        fact_df = sales_facts.update_seller_daily_fact(
            updates_df, dest, sheet_df, export=False
        )
        assert_rows(fact_df, None, expected)


def test_valuation_export_is_sorted_by_code(shop, dest):
    run_valuation_report(shop, dest)
    export_dir = f"{dest}/exports/product_valuation"
    assert read_export_bytes(export_dir).startswith(codecs.BOM_UTF8)
    assert [row[0] for row in read_export_rows(export_dir)] == [
        "CODIGO",
        "1",
        "2",
        "3",
        "4",
    ]


def test_refresh_validates_sources_before_writing(spark, dest):
    with pytest.raises(SourceError, match="movcaixa"):
        run_scheduled_refresh(
            samples.sample_source(spark, movcaixa=None), dest, "monday"
        )
    assert not Path(dest).exists()


def test_failed_refresh_resumes_with_missing_outputs(spark, shop, dest):
    failing_df = samples.ledger(spark).withColumn(
        "historico", F.raise_error("lost").cast("string")
    )
    with pytest.raises((Py4JJavaError, PySparkException), match="lost"):
        run_scheduled_refresh(
            samples.sample_source(spark, kardex=failing_df), dest, "monday"
        )
    completed_files = data_files(dest)

    assert collect_rows(run_scheduled_refresh(shop, dest, "monday")) == [
        ("daily_detail", 4, 860),
        ("seller_ranking", 3, 802),
        ("stock_by_variant", 3, 56),
        ("outflow_by_variant", 4, 68),
        ("product_valuation", 4, 140),
    ]
    assert completed_files and completed_files < data_files(dest)
    run_scheduled_refresh(shop, dest, "tuesday")
    assert completed_files.isdisjoint(data_files(dest))


@pytest.mark.parametrize(
    ("stored_as", "preferred", "chosen"),
    [
        ("UTF-8", None, "UTF8"),
        ("ISO-8859-1", None, "WIN1252"),
        ("ISO-8859-1", "ISO8859_1", "ISO8859_1"),
    ],
)
def test_accented_reasons_are_recognised_in_any_charset(
    spark, dest, stored_as, preferred, chosen
):
    encoded_df = samples.ledger(spark).withColumn(
        "historico", F.encode("historico", stored_as)
    )
    source = DecodedSource(samples.sample_source(spark, kardex=encoded_df), preferred)
    totals = collect_rows(run_scheduled_refresh(source, dest, "monday"))
    assert totals[2:4] == [("stock_by_variant", 3, 56), ("outflow_by_variant", 4, 68)]
    assert source.charsets == {"kardex": chosen}


def test_every_ledger_row_is_either_accepted_or_quarantined(spark, messy_dir, dest):
    source = ParquetSource(spark, messy_dir)
    quarantined_df = run_ledger_validation(source, dest)
    accepted_df = spark.read.parquet(f"{dest}/ledger_accepted")
    assert not accepted_df.isEmpty()
    assert_frames_equal(
        accepted_df.union(quarantined_df.drop("problems")), source.read("kardex")
    )


def test_validation_rejects_ledger_with_wrong_column_type(spark, dest):
    ledger_df = samples.ledger(spark).withColumn("qtde_saida", F.lit(1.0))
    with pytest.raises(SourceError, match="qtde_saida is double"):
        run_ledger_validation(samples.sample_source(spark, kardex=ledger_df), dest)


def test_circular_kits_are_listed(spark, messy_dir, dest):
    exploded_kits = {row.kit for row in kit_explosion(spark, messy_dir, dest).collect()}
    circular_kits = {
        row.kit for row in spark.read.parquet(f"{dest}/circular_kits").collect()
    }
    assert circular_kits and circular_kits.isdisjoint(exploded_kits)
