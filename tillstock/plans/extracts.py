"""Plans that discover, scan, decode and export source tables."""

import logging
import uuid
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstock.jobs import dumps
from tillstock.jobs.dashboard import OUTFLOW_TABLE, STOCK_TABLE
from tillstock.operators import decoding, filters
from tillstock.operators.joins import union_by_name
from tillstock.operators.profile import profile_columns
from tillstock.plans.erp import YEAR_END, ErpSource, resolve_output_dir
from tillstock.runtime.scratch import released_scratch
from tillstock.runtime.slices import materialise_sorted
from tillstock.runtime.threads import run_concurrently
from tillstock.sinks import layouts
from tillstock.sinks.csv import export_sorted_files
from tillstock.sinks.serving import publish_export
from tillstock.sources import inventory, scans, schemas
from tillstock.vocabulary import RETURN_STATUS, SALE_STATUSES

log = logging.getLogger(__name__)

DUMPED_TABLES = (
    schemas.LEDGER,
    schemas.ORDERS,
    schemas.CASH,
    schemas.KIT_LINES,
    *schemas.CATALOGUE,
)

LOAD_COLUMNS = (
    "seq loja codigo_produto cod_grade historico qtde_entrada qtde_saida nome_usuario "
    "data_movimento numero_pedido"
).split()

# Order counts and amounts by status, showing what the sales report includes and excludes.
ORDER_STATUS_QUERY = f"""
    with statuses as (
        select upper(trim(situacao)) as status, count(*) as orders, sum(valor_final) as amount
        from pedidos
        group by all
    )
    select
        status,
        case when status in {SALE_STATUSES} then 'sale'
             when status = '{RETURN_STATUS}' then 'return'
             else 'other' end as category,
        orders,
        cast(coalesce(amount, 0) as decimal(18, 2)) as amount,
        orders / (select count(*) from pedidos) as order_share
    from statuses
"""


def scan_table(
    spark: SparkSession,
    data_dir: str,
    table: str = schemas.LEDGER,
    columns: Sequence[str] | None = tuple(LOAD_COLUMNS),
    cutoff: date | None = datetime(2025, 3, 10, 23),
    days: int | None = 365,
    today: date = YEAR_END + timedelta(days=1),
) -> DataFrame:
    """Read selected columns of a table from a cutoff date onwards, as incremental loads do."""
    erp = ErpSource(spark, data_dir)
    return scans.scan_table(erp, table, columns, cutoff=cutoff, days=days, today=today)


def scan_query(
    spark: SparkSession, data_dir: str, sql: str = ORDER_STATUS_QUERY
) -> DataFrame:
    """Run a SQL query on the source tables. The default query aggregates orders by status."""
    return scans.scan_query(ErpSource(spark, data_dir), sql)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first few rows of the ledger."""
    return filters.preview_rows(
        ErpSource(spark, data_dir).read(schemas.LEDGER), order_by="seq"
    )


def decode_legacy_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each legacy extract with the first charset that is valid for all of its text."""
    text_columns = ["descricao", "historico", "nome_usuario"]
    decoded = decoding.decode_legacy_text(
        ErpSource(spark, data_dir).read(schemas.LEGACY_LEDGER),
        text_columns,
        extract="extracao",
        preferred="charset_preferido",
        order_by="registro",
    )
    return decoded.select("registro", "extracao", "charset", *text_columns)


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the database's user tables with their column counts."""
    column_listing = ErpSource(spark, data_dir).read(schemas.COLUMN_LISTING)
    return inventory.build_table_inventory(column_listing).orderBy("table_name")


def match_tables(
    spark: SparkSession,
    data_dir: str,
    search: str = " produto , kardex,_log,inexistente",
) -> DataFrame:
    """Find tables whose names contain any comma-separated search term, and log unmatched terms."""
    tables = inventory.build_table_inventory(
        ErpSource(spark, data_dir).read(schemas.COLUMN_LISTING)
    )
    for term in inventory.find_unmatched_terms(tables, search):
        log.warning("no table matches %s", term)
    return inventory.match_tables(tables, search)


def export_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] | None = DUMPED_TABLES,
    dest: str | None = None,
) -> DataFrame:
    """Export tables in full and return a manifest of the exports."""
    return dumps.export_tables(
        ErpSource(spark, data_dir), resolve_output_dir(spark, dest), tables
    )


def export_matched_tables(
    spark: SparkSession,
    data_dir: str,
    search: str = "produtos, KARDEX, sub_grupo, inexistente",
    limit: int | None = 1000,
    dest: str | None = None,
) -> DataFrame:
    """Run a trial export of up to ``limit`` rows from each table matching a search term."""
    erp = ErpSource(spark, data_dir)
    tables = dumps.matching_tables(erp, search)
    return dumps.export_tables(
        erp, resolve_output_dir(spark, dest), tables, limit
    ).drop("size_bytes")


def serving_table_profile(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Export outflow and stock, publish both to a new serving database, and profile each column."""
    erp = ErpSource(spark, data_dir)
    output_dir = resolve_output_dir(spark, dest)
    database = f"serving_{uuid.uuid4().hex}"
    spark.sql(
        f"create database {database} location {{home}}", home=f"{output_dir}/{database}"
    )

    def publish_and_profile(
        table: str, report: DataFrame, layout: layouts.Layout
    ) -> DataFrame:
        with released_scratch(spark):
            sorted_report = materialise_sorted(report, layout.order_by)
            export_sorted_files(sorted_report, f"{output_dir}/exports/{table}", layout)
        published = publish_export(
            spark, f"{output_dir}/exports/{table}", f"{database}.{table}"
        )
        return profile_columns(published).selectExpr(f"'{table}' as table_name", "*")

    publish_tasks = [
        partial(publish_and_profile, OUTFLOW_TABLE, erp.outflow(), layouts.OUTFLOW),
        partial(publish_and_profile, STOCK_TABLE, erp.stock(), layouts.STOCK),
    ]
    return union_by_name(*run_concurrently(spark, publish_tasks))
