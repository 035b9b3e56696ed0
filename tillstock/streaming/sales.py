"""Maintain sales tables from order and cash entry streams, reusing the batch report logic."""

from pyspark.sql import DataFrame

from tillstock.reports.sales import daily_detail, sales_measures
from tillstock.reports.sales_trends import compute_sliding_window_sales
from tillstock.reports.sellers import seller_daily
from tillstock.sinks.partitioned import by_period
from tillstock.streaming.feeds import LiveTable, start_upsert_stream


def stream_daily_detail(
    orders: DataFrame, cash: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain the daily detail table. Credit is held in state until its day has an order."""
    detail = daily_detail(sales_measures(orders, cash))
    return start_upsert_stream(detail, folder, ["day"], by_period("year"), every)


def stream_seller_daily(
    orders: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain net sales per day and seller. Returns are held in state until a sale arrives."""
    seller_daily_sales = seller_daily(sales_measures(orders))
    return start_upsert_stream(
        seller_daily_sales, folder, ["day", "seller"], by_period("month"), every
    )


def stream_sales_pace(
    orders: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain sales totals over three-hour windows that slide every hour."""
    partitioning = by_period("year", "window_start")
    return start_upsert_stream(
        compute_sliding_window_sales(orders),
        folder,
        ["window_start"],
        partitioning,
        every,
    )
