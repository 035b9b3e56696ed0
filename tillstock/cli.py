"""The command line: one subcommand per job."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillstock.jobs import dumps
from tillstock.jobs.dashboard import refresh_and_publish
from tillstock.jobs.history_migration import migrate_csv_history
from tillstock.jobs.ledger_repair import run_ledger_repair
from tillstock.jobs.ledger_validation import run_ledger_validation
from tillstock.jobs.outflow_refresh import OutflowStore, refresh_outflow
from tillstock.jobs.period_report import run_period_report
from tillstock.jobs.sales_lines import run_sales_line_fact
from tillstock.jobs.scheduled_refresh import run_scheduled_refresh
from tillstock.jobs.stock_report import run_stock_report
from tillstock.jobs.valuation_report import run_valuation_report
from tillstock.plans.index import all_plans
from tillstock.reports.catalogue import read_dimension
from tillstock.reports.outflow import outflow_by_variant
from tillstock.reports.reconciliation import incremental_drift
from tillstock.runtime.session import get_or_create_session
from tillstock.sinks.partitioned import GRAINS
from tillstock.sinks.serving import publish_export
from tillstock.sources import (
    DecodedSource,
    JdbcSource,
    ParquetSource,
    Source,
    SourceError,
)
from tillstock.sources.inventory import list_columns, build_table_inventory
from tillstock.sources.jdbc import SPLIT_COLUMNS
from tillstock.sources.scans import preview_table, scan_query
from tillstock.sources.schemas import CASH, LEDGER, ORDERS, SCHEMAS
from tillstock.streaming import archive, cancellations, outflow, sales, stock
from tillstock.streaming.feeds import read_table_stream
from tillstock.vocabulary import CHARSETS

# The database password comes from the environment, to keep it out of process listings.
PASSWORD_ENV_VAR = "TILLSTOCK_DB_PASSWORD"

# Each stream, the tables that feed it, and whether it needs the catalogue.
_STREAMS = {
    "daily-detail": (sales.stream_daily_detail, (ORDERS, CASH), False),
    "seller-daily": (sales.stream_seller_daily, (ORDERS,), False),
    "sales-pace": (sales.stream_sales_pace, (ORDERS,), False),
    "outflow": (outflow.stream_outflow, (LEDGER,), True),
    "stock": (stock.stream_stock_by_variant, (LEDGER,), True),
    "ledger-archive": (archive.stream_ledger_archive, (LEDGER,), False),
    "cancelled-withdrawals": (
        cancellations.stream_cancelled_withdrawals,
        (LEDGER,),
        False,
    ),
}

# Manifests, previews and totals are shown whole. Only the answer to a query has to be bounded.
_MAX_SHOW_ROWS = 2**31 - 2

Handler = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand, and show its result or store it."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillstock").setLevel(logging.INFO)
    try:
        result = args.handler(get_or_create_session(f"tillstock {args.command}"), args)
    except (SourceError, FileExistsError, FileNotFoundError) as mistake:
        raise SystemExit(f"tillstock {args.command}: {mistake}") from None
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)


def _source(spark: SparkSession, args: argparse.Namespace) -> DecodedSource:
    return DecodedSource(_open_source(spark, args), args.charset)


def _open_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    if not args.source.startswith("jdbc:"):
        return ParquetSource(spark, args.source)
    options = dict(args.option)
    if PASSWORD_ENV_VAR in os.environ:
        options["password"] = os.environ[PASSWORD_ENV_VAR]
    return JdbcSource(
        spark, args.source, options, args.connections, SPLIT_COLUMNS | dict(args.split)
    )


def _sales(spark, args):
    """Store and export the sales report of a period."""
    tables = run_period_report(_source(spark, args), args.dest, args.start, args.end)
    return tables["period_totals"].orderBy("position")


def _stock(spark, args):
    """Store and export the stock on hand per variant."""
    run_stock_report(_source(spark, args), args.dest)


def _outflow(spark, args):
    """Bring the stored outflow and its export up to date."""
    store = OutflowStore(spark, args.dest, args.grain)
    now = args.now or datetime.now()
    refresh_outflow(_source(spark, args), store, now, args.full, args.days)


def _dashboard(spark, args):
    """Refresh the outflow, rebuild the stock report and publish both."""
    store = OutflowStore(spark, args.dest, args.grain)
    now = args.now or datetime.now()
    for table in refresh_and_publish(_source(spark, args), store, now, args.database):
        print(table)


def _lines(spark, args):
    """Store each sold line with its share of its order's net amount."""
    run_sales_line_fact(_source(spark, args), args.dest)


def _adopt(spark, args):
    """Start the sales, seller and outflow tables from existing CSV histories."""
    if args.outflow and not args.last_start:
        raise SystemExit("tillstock adopt: --outflow needs --last-start")
    store = OutflowStore(spark, args.dest, args.grain)
    adopted = migrate_csv_history(
        store, args.sales, args.outflow, args.last_start, args.sellers
    )
    for name, rows in adopted.items():
        print(f"{name}\t{rows}")


def _drift(spark, args):
    """List the keys at which the stored outflow differs from a full load."""
    full = outflow_by_variant(_source(spark, args).read(LEDGER))
    return incremental_drift(OutflowStore(spark, args.dest, args.grain).read(), full)


def _valuation(spark, args):
    """Store and export the catalogue's valuation of its stock."""
    run_valuation_report(_source(spark, args), args.dest)


def _refresh(spark, args):
    """Store all standing reports; repeat with the same run id to resume."""
    return run_scheduled_refresh(_source(spark, args), args.dest, args.run_id)


def _validate(spark, args):
    """Divide the ledger into accepted and quarantined rows."""
    quarantine = run_ledger_validation(_source(spark, args), args.dest)
    return (
        quarantine.selectExpr("explode(problems) as problem").groupBy("problem").count()
    )


def _repair(spark, args):
    """Write a ledger without double postings, mistyped product codes or missing days."""
    return run_ledger_repair(_source(spark, args), args.dest).groupBy("repair").count()


def _dump(spark, args):
    """Copy the named tables, those that a search matches, or all."""
    source = _open_source(spark, args)
    tables = dumps.matching_tables(source, args.search) if args.search else args.tables
    if isinstance(source, JdbcSource):
        return dumps.extract_database(
            source, args.dest, tables, args.limit, args.charset
        )
    return dumps.export_tables(source, args.dest, tables, args.limit)


def _tables(spark, args):
    """List the source's tables with their numbers of columns."""
    inventory = build_table_inventory(list_columns(_source(spark, args)))
    for name, columns in inventory.orderBy("table_name").collect():
        print(f"{name}\t{columns}")


def _preview(spark, args):
    """Show a few rows of a table."""
    return preview_table(_source(spark, args), args.table, args.rows)


def _sql(spark, args):
    """Run Spark SQL over the source's tables, or have a database run its own SQL."""
    if args.native:
        return _source(spark, args).query(args.text, args.prepare)
    return scan_query(_source(spark, args), args.text)


def _query(spark, args):
    """Run a ready-made query over a Parquet folder."""
    plan = all_plans()[args.name]
    parameters = _build_kwargs(plan, args.set)
    ParquetSource(spark, args.source).check(optional=list(SCHEMAS))
    return plan(spark, args.source, **parameters)


def _publish(spark, args):
    """Make a CSV export the whole content of a serving table."""
    publish_export(spark, args.export, args.table)


def _stream(spark, args):
    """Keep a table current from files arriving in <inbox>/<ERP table>."""
    begin, tables, needs_catalogue = _STREAMS[args.name]
    inputs = [
        read_table_stream(spark, f"{args.inbox}/{t}", t, args.files_per_batch)
        for t in tables
    ]
    if needs_catalogue:
        inputs.append(
            args.catalogue and read_dimension(ParquetSource(spark, args.catalogue))
        )
    options = {"every": args.every, **_build_kwargs(begin, args.set)}
    begin(*inputs, folder=args.dest, **options).query.awaitTermination()


def _build_kwargs(function: Callable, settings: Sequence[tuple[str, str]]) -> dict:
    """Keyword arguments for those parameters of ``function`` that have a default."""
    declared = inspect.signature(function).parameters.values()
    defaults = {
        each.name: each.default for each in declared if each.default is not each.empty
    }
    for key, _ in settings:
        if key not in defaults:
            raise SystemExit(
                f"no parameter {key}; there are: {', '.join(defaults) or 'none'}"
            )
    return {key: _cast_to_default_type(defaults[key], text) for key, text in settings}


def _cast_to_default_type(default: object, text: str) -> object:
    """``text`` as a value of the same type as a parameter's default."""
    if isinstance(default, date):
        return type(default).fromisoformat(text)
    if isinstance(default, tuple):
        return tuple(text.split(","))
    return int(text) if isinstance(default, int) else text


def _setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillstock", description="Retail ERP reports on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    settings = {
        "type": _setting,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }

    reads = argparse.ArgumentParser(add_help=False)
    reads.add_argument("--source", required=True, help="a Parquet folder or a JDBC URL")
    reads.add_argument("--option", help="a JDBC option, such as user=NAME", **settings)
    reads.add_argument(
        "--connections", type=int, default=8, help="JDBC connections per table"
    )
    reads.add_argument(
        "--split", help="TABLE=COLUMN to divide among connections", **settings
    )
    reads.add_argument("--charset", choices=CHARSETS, help="the charset to try first")
    keeps = argparse.ArgumentParser(add_help=False)
    keeps.add_argument(
        "--dest", required=True, help="the folder that holds the job's tables"
    )
    stores = argparse.ArgumentParser(add_help=False)
    stores.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    answers = argparse.ArgumentParser(add_help=False, parents=[stores])
    answers.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )
    grained = argparse.ArgumentParser(add_help=False)
    grained.add_argument(
        "--grain", choices=GRAINS, default="month", help="period per partition"
    )
    timed = argparse.ArgumentParser(add_help=False)
    timed.add_argument(
        "--now", type=datetime.fromisoformat, help="the run's start, in ERP time"
    )

    def command(
        handler: Handler, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = handler.__name__.lstrip("_")
        purpose = handler.__doc__
        added = commands.add_parser(
            name, parents=shared, help=purpose, description=purpose
        )
        added.set_defaults(handler=handler, output=None)
        if answers not in shared:
            added.set_defaults(show=_MAX_SHOW_ROWS)
        return added

    period = command(_sales, reads, keeps)
    period.add_argument(
        "--start", type=date.fromisoformat, help="first day, as yyyy-mm-dd"
    )
    period.add_argument(
        "--end", type=date.fromisoformat, help="last day, as yyyy-mm-dd"
    )

    command(_stock, reads, keeps)

    load = command(_outflow, reads, keeps, grained, timed)
    mode = load.add_mutually_exclusive_group()
    mode.add_argument("--full", action="store_true", help="reload the whole ledger")
    mode.add_argument(
        "--days", type=int, help="replace the table with this many last days"
    )

    dashboard = command(_dashboard, reads, keeps, grained, timed)
    dashboard.add_argument(
        "--database", help="where to publish, if not the current database"
    )

    adopt = command(_adopt, keeps, grained)
    adopt.add_argument("--sales", help="the CSV history of daily sales")
    adopt.add_argument("--sellers", help="the CSV history of sales by day and seller")
    adopt.add_argument("--outflow", help="the CSV history of the outflow")
    adopt.add_argument(
        "--last-start", type=datetime.fromisoformat, help="of its last run"
    )

    command(_lines, reads, keeps)
    command(_drift, reads, keeps, grained, answers)
    command(_valuation, reads, keeps)
    command(_refresh, reads, keeps).add_argument(
        "--run-id", required=True, help="such as a date"
    )
    command(_validate, reads, keeps)
    command(_repair, reads, keeps)

    dump = command(_dump, reads, keeps, stores)
    choice = dump.add_mutually_exclusive_group()
    choice.add_argument("--tables", nargs="+", help="table names")
    choice.add_argument("--search", help="comma-separated fragments of table names")
    dump.add_argument(
        "--limit", type=int, help="copy at most this many rows of each table"
    )

    command(_tables, reads)

    preview = command(_preview, reads, stores)
    preview.add_argument("table")
    preview.add_argument("--rows", type=int)

    sql = command(_sql, reads, answers)
    sql.add_argument("text")
    sql.add_argument(
        "--native", action="store_true", help="the text is in the database's dialect"
    )
    sql.add_argument(
        "--prepare", help="with --native, a WITH clause to put before the statement"
    )

    query = command(_query, answers)
    query.add_argument(
        "name", choices=sorted(all_plans()), metavar="NAME", help="%(choices)s"
    )
    query.add_argument("--source", required=True, help="a Parquet folder")
    query.add_argument(
        "--set", help="a parameter, such as as_of=2026-06-30", **settings
    )

    publish = command(_publish)
    publish.add_argument("export", help="the folder of a CSV export")
    publish.add_argument("table", help="a table name in the session's catalog")

    stream = command(_stream, keeps)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument("--inbox", required=True, help="where files arrive")
    stream.add_argument(
        "--catalogue", help="a Parquet folder with the catalogue tables"
    )
    stream.add_argument(
        "--every", help="such as '5 minutes'; without it, stop once caught up"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--set", help="grain, buckets, salts or compact_every", **settings
    )
    return parser
