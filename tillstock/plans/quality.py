"""Plans that run data quality checks on the ERP tables."""

from pyspark.sql import DataFrame, SparkSession

from tillstock.jobs.ledger_repair import run_ledger_repair
from tillstock.jobs.ledger_validation import run_ledger_validation
from tillstock.plans.erp import ErpSource, resolve_output_dir
from tillstock.reports import audit, quality
from tillstock.sources.schemas import CATALOGUE, LEDGER


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows affected by each rule in the stock and outflow reports."""
    return audit.ledger_audit(ErpSource(spark, data_dir).read(LEDGER))


def ledger_validation(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Split the ledger into accepted and quarantined rows, and list each validation failure."""
    quarantine = run_ledger_validation(
        ErpSource(spark, data_dir), resolve_output_dir(spark, dest)
    )
    return quarantine.selectExpr("seq", "explode(problems) as problem")


def ledger_repair(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Write a deduplicated ledger with mistyped codes and missing dates fixed; list each change."""
    return run_ledger_repair(
        ErpSource(spark, data_dir), resolve_output_dir(spark, dest)
    )


def late_posting_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving ledger rows per store to size the incremental load lookback window."""
    return quality.late_posting_profile(ErpSource(spark, data_dir).read(LEDGER))


def misread_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales, returns and cancellations misclassified in the outflow due to their spelling."""
    return quality.misread_reasons(ErpSource(spark, data_dir).read(LEDGER))


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected duplicate postings in the ledger."""
    return quality.duplicate_postings(ErpSource(spark, data_dir).read(LEDGER))


def catalogue_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalogue keys that cause join fan-out or missing names in reports."""
    return quality.catalogue_key_check(*map(ErpSource(spark, data_dir).read, CATALOGUE))


def product_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product codes linked by shared variants, directly or transitively."""
    return quality.product_code_families(ErpSource(spark, data_dir).read(LEDGER))
