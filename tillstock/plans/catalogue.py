"""Plans for product and kit reports."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstock.jobs.valuation_report import run_valuation_report
from tillstock.plans.erp import ErpSource, resolve_output_dir
from tillstock.reports import catalogue, kits
from tillstock.sinks.tables import write_table
from tillstock.sources.schemas import CATALOGUE, KIT_LINES, PRODUCTS

log = logging.getLogger(__name__)


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product catalogue enriched with group, subgroup and brand names."""
    return catalogue.product_dimension(*map(ErpSource(spark, data_dir).read, CATALOGUE))


def product_valuation(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Write and export every product's implied quantity, retail value and status."""
    return run_valuation_report(
        ErpSource(spark, data_dir), resolve_output_dir(spark, dest)
    )


def kit_explosion(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Explode kits into leaf components. Kits with cycles are written to ``circular_kits``."""
    explosion = kits.kit_explosion(ErpSource(spark, data_dir).read(KIT_LINES))
    path = f"{resolve_output_dir(spark, dest)}/circular_kits"
    excluded_count = write_table(
        explosion.circular_kits, path, F.expr("count(*) as kits")
    )["kits"]
    if excluded_count:
        log.warning(
            "%d kits are left out because of a cycle; see %s", excluded_count, path
        )
    return explosion.parts


def kit_cost_and_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each kit's total component cost and the quantity that can be built from stock."""
    erp = ErpSource(spark, data_dir)
    parts = kits.kit_explosion(erp.read(KIT_LINES)).parts
    return kits.kit_cost_and_availability(
        parts, erp.read(PRODUCTS), erp.stock_movements()
    )


def kit_where_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kits that contain each component, at any depth."""
    return kits.kit_where_used(ErpSource(spark, data_dir).read(KIT_LINES))
