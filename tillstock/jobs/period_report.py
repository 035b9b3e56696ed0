"""Job that writes the sales report for a date range, with one table per section."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tillstock.functions.dates import as_date
from tillstock.jobs.sales_facts import update_daily_sales_fact, update_seller_daily_fact
from tillstock.operators.joins import union_by_name
from tillstock.reports import sales, sellers
from tillstock.runtime.literals import create_literal_df
from tillstock.runtime.scratch import materialise, passing_folder
from tillstock.runtime.threads import run_concurrently
from tillstock.sinks import layouts
from tillstock.sinks.csv import export_report
from tillstock.sinks.tables import overwrite_table
from tillstock.sources import DecodedSource, Source
from tillstock.sources.schemas import CASH, ORDERS
from tillstock.vocabulary import SALE_STATUSES

# Section name -> (function that computes it from the measures, row key column).
SECTIONS = {
    "daily_detail": (sales.daily_detail, "day"),
    "weekday_summary": (sales.weekday_summary, "weekday"),
    "period_totals": (sales.period_totals, "line"),
    "payment_split": (sales.payment_split, "line"),
    "order_counters": (sales.order_counters, "metric"),
    "seller_ranking": (sellers.seller_ranking, "seller"),
}


def run_period_report(
    source: Source,
    dest: str,
    start: date | str | None = None,
    end: date | str | None = None,
    export: bool = True,
) -> dict[str, DataFrame]:
    """Overwrite and return the report tables, and update both sales fact tables.

    Both dates are optional and inclusive. Orders and cash entries are read once and aggregated by
    day and seller, and the outputs are derived from that summary. For database sources, the
    grouping is pushed down.
    """
    start, end = (None if day is None else as_date(day) for day in (start, end))
    if start and end and start > end:
        raise ValueError(f"the period starts on {start}, after its end on {end}")
    source = DecodedSource.of(source)
    source.check(ORDERS, CASH)
    spark = source.spark

    with passing_folder(spark, "measures") as temp_dir:
        orders_df = source.read_by_day(ORDERS, *sales.ORDER_INPUTS, start, end)
        cash_df = source.read_by_day(CASH, *sales.CASH_INPUTS, start, end)
        measures_df = sales.sales_measures(orders_df, cash_df)
        summary_df = materialise(
            sales.sum_measures(measures_df, "day", "seller"), temp_dir
        )
        tables = {name: compute(summary_df) for name, (compute, _) in SECTIONS.items()}
        tables["parameters"] = create_literal_df(
            spark,
            [(start, end, ", ".join(SALE_STATUSES))],
            "start_day date, end_day date, sale_statuses string",
        )
        fact_tasks = [
            partial(
                update_daily_sales_fact, tables["daily_detail"], dest, export=export
            ),
            partial(
                update_seller_daily_fact,
                sellers.seller_daily(summary_df),
                dest,
                export=export,
            ),
        ]
        section_tasks = [
            partial(_write_section, df, name, dest, export)
            for name, df in tables.items()
        ]
        results = run_concurrently(spark, fact_tasks + section_tasks)
    return dict(zip(tables, results[len(fact_tasks) :]))


def _write_section(rows: DataFrame, name: str, dest: str, export: bool) -> DataFrame:
    section_df = overwrite_table(rows, f"{dest}/period_report/{name}")
    if export:
        export_report(
            section_df,
            f"{dest}/exports/period_report/{name}",
            layouts.PERIOD_SECTIONS[name],
        )
    return section_df


def unpivot_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the report into long format, with one row per section, row key and measure."""
    unpivoted_dfs = []
    for name, (_, key_column) in SECTIONS.items():
        measure_columns = [
            c
            for c in tables[name].columns
            if c not in (key_column, "position", "weekday")
        ]
        stack_args = ", ".join(
            f"'{column}', double({column})" for column in measure_columns
        )
        unpivoted_dfs.append(
            tables[name].selectExpr(
                f"'{name}' as section",
                f"string({key_column}) as row_key",
                f"stack({len(measure_columns)}, {stack_args}) as (measure, value)",
            )
        )
    return union_by_name(*unpivoted_dfs)
