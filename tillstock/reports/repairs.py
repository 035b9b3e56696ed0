"""Automatic ledger repairs that need no manual review, and their audit log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstock.operators.joins import null_safe_join, union_by_name
from tillstock.reports.quality import unknown_products

DOUBLE_POSTING = "double_posting"
PRODUCT_CODE = "product_code"
MISSING_DAY = "missing_day"

_POSTING_DAY = "date(gravado_em)"


def normalise_product_code(column: str) -> Column:
    """Uppercase a product code and strip surrounding spaces and leading zeros."""
    return F.expr(f"nullif(trim(leading '0' from trim(upper({column}))), '') as plain")


def code_corrections(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Map each unknown ``codigo_produto`` to a ``reference`` if its normalised match is unique."""
    references = (
        products.select(normalise_product_code("referencia"), "referencia")
        .dropna()
        .groupBy("plain")
        .agg(F.min("referencia").alias("reference"), F.max("referencia").alias("last"))
        .where("reference = last")
    )
    unknown_codes = unknown_products(ledger, products).select(
        "*", normalise_product_code("codigo_produto")
    )
    return unknown_codes.join(references, "plain").select("codigo_produto", "reference")


def repair_ledger(
    ledger: DataFrame, duplicates: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Drop ``duplicates`` by ``seq``, correct codes and fill null dates with the posting date."""
    repaired = _deduplicate_with_corrections(
        ledger, duplicates, corrections
    ).withColumns(
        {
            "codigo_produto": F.coalesce("reference", "codigo_produto"),
            "data_movimento": F.expr(f"nvl(data_movimento, {_POSTING_DAY})"),
        }
    )
    return repaired.select(ledger.columns)


def repair_log(
    ledger: DataFrame, duplicates: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return ``seq, repair, old_value, new_value`` for each change :func:`repair_ledger` makes."""
    changes_sql = f"""stack(2,
        '{PRODUCT_CODE}', codigo_produto, reference,
        '{MISSING_DAY}', null, nvl2(data_movimento, null, string({_POSTING_DAY}))
    ) as (repair, old_value, new_value)"""
    needs_repair = "reference is not null or data_movimento is null"
    updates = (
        _deduplicate_with_corrections(ledger, duplicates, corrections)
        .where(needs_repair)
        .selectExpr("seq", changes_sql)
    )
    deletes = duplicates.selectExpr("seq", f"'{DOUBLE_POSTING}' as repair")
    return union_by_name(updates.where("new_value is not null"), deletes)


def _deduplicate_with_corrections(
    ledger: DataFrame, duplicates: DataFrame, corrections: DataFrame
) -> DataFrame:
    with_corrections = null_safe_join(ledger, corrections, ["codigo_produto"], "left")
    return with_corrections.join(duplicates, "seq", "left_anti")
