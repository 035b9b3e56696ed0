"""Sales fact tables updated by report runs: one by day, and one by day and seller."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillstock.functions.numbers import MONEY, to_cents
from tillstock.operators.merge import append_keep_last, anti_join
from tillstock.reports.sellers import clean_seller_sheet
from tillstock.sinks import layouts
from tillstock.sinks.csv import export_report
from tillstock.sinks.partitioned import PartitionedTable, by_period

log = logging.getLogger(__name__)

SELLER_KEY = ("day", "seller")

DAILY_SCHEMA = (
    f"day date, weekday string, net {MONEY}, items {MONEY}, orders bigint, discount {MONEY}, "
    f"surcharge {MONEY}, gross {MONEY}, returns {MONEY}, credit {MONEY}"
)
_SELLER_SCHEMA = f"day date, seller string, net_sales {MONEY}"


def daily_sales_table(spark: SparkSession, dest: str) -> PartitionedTable:
    """Return the sales fact table with one row per day."""
    return PartitionedTable(
        spark, f"{dest}/daily_sales_fact", by_period("year"), DAILY_SCHEMA
    )


def seller_daily_table(spark: SparkSession, dest: str) -> PartitionedTable:
    """Return the sales fact table with one row per day and seller."""
    return PartitionedTable(
        spark, f"{dest}/seller_daily_fact", by_period("month"), _SELLER_SCHEMA
    )


def update_daily_sales_fact(
    detail: DataFrame, dest: str, export: bool = True
) -> DataFrame:
    """Upsert a run's daily detail by day and return the full fact table."""
    table = daily_sales_table(detail.sparkSession, dest)
    log.info("the daily sales history holds %d rows", table.count())
    daily_df = detail.drop("avg_item", "avg_order").withColumn(
        "items", to_cents("items")
    )
    table.upsert(daily_df, ["day"])
    if export:
        export_report(
            table.read(), f"{dest}/exports/daily_sales_fact", layouts.DAILY_SALES
        )
    return table.read()


def update_seller_daily_fact(
    seller_days: DataFrame,
    dest: str,
    sheet: DataFrame | None = None,
    export: bool = True,
) -> DataFrame:
    """Upsert a run's sales by day and seller and return the full fact table.

    A manually maintained ``sheet`` backfills keys missing from both the table and the run. If it
    has duplicate keys, the last row is kept.
    """
    table = seller_daily_table(seller_days.sparkSession, dest)
    log.info("the seller history holds %d rows", table.count())
    if sheet is not None:
        backfill_df = anti_join(clean_seller_sheet(sheet), table.read(), SELLER_KEY)
        seller_days = append_keep_last(
            [backfill_df, seller_days], SELLER_KEY, ["line_number"]
        )
    table.upsert(seller_days, SELLER_KEY)
    if export:
        export_report(
            table.read(), f"{dest}/exports/seller_daily_fact", layouts.SELLER_DAILY
        )
    return table.read()
