"""Tests for reading, validating and searching source tables."""

from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from tests import samples
from tests.support import collect_rows
from tillstock.plans.index import all_plans
from tillstock.sources import ParquetSource, SourceError
from tillstock.sources.inventory import (
    match_tables,
    build_table_inventory,
    find_unmatched_terms,
)


def make_parquet_source(spark, folder, **tables) -> ParquetSource:
    source = ParquetSource(spark, folder)
    for name, df in tables.items():
        df.write.parquet(source.path_of(name))
    return source


def test_check_reports_all_missing_columns_and_type_mismatches(spark, dest):
    ledger = (
        samples.ledger(spark).drop("historico", "loja").selectExpr("*", "'one' as loja")
    )
    expected_error = "kardex: loja is string, not bigint; historico is missing"
    with pytest.raises(SourceError, match=expected_error):
        make_parquet_source(spark, dest, kardex=ledger).check("kardex")


@pytest.mark.parametrize(
    "name", ["scan_table", "outflow_movements", "stock_cover", "ledger_audit"]
)
def test_queries_fail_when_ledger_reason_column_is_missing(spark, dest, name):
    make_parquet_source(spark, dest, kardex=samples.ledger(spark).drop("historico"))
    with pytest.raises(SourceError, match="historico is missing"):
        all_plans()[name](spark, dest)


def test_narrower_stored_types_are_widened(spark, dest):
    components = spark.sql(
        "select 1 CODIGO_KIT, 2 codigo_componente, 1.5 quantidade, 'x' extra"
    )
    source = make_parquet_source(spark, dest, produtos_composicao=components)
    source.check("produtos_composicao", optional=["grupos"])
    assert collect_rows(source.read("produtos_composicao")) == [(1, 2, 1.5)]


def test_read_if_present_skips_missing_table_but_raises_on_corrupt_table(
    spark, tmp_path
):
    # Simulate a corrupt table with a file that is not Parquet.
    (tmp_path / "grupos.parquet").write_text("not a table")
    source = ParquetSource(spark, tmp_path)
    assert source.read_if_present("marcas") is None
    with pytest.raises(Py4JJavaError, match="grupos"):
        source.read_if_present("grupos").collect()


def test_search_matches_literally_and_reports_unmatched_terms(spark, messy_dir):
    tables = build_table_inventory(
        ParquetSource(spark, messy_dir).read("schema_columns")
    )
    matched = match_tables(tables, " _log ,,_LOG")
    assert collect_rows(matched, "term table_name") == [("_LOG", "KARDEX_LOG")]
    assert find_unmatched_terms(tables, "kardex, nowhere, %") == ["NOWHERE", "%"]
    assert match_tables(tables, "").isEmpty()


def corrupt_file(path: Path):
    content = path.read_bytes()
    path.write_bytes(content[:20] + bytes(40) + content[60:])
