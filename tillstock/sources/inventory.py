"""Build and search a table inventory from the database's column metadata."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.runtime.literals import create_literal_df
from tillstock.runtime.threads import run_concurrently
from tillstock.sources.base import Source
from tillstock.sources.schemas import COLUMN_LISTING, SCHEMAS


def list_columns(source: Source) -> DataFrame:
    """Return one row per column for every table in the source."""
    tables = source.table_names()
    schemas = run_concurrently(
        source.spark, [partial(source.stored_schema, name) for name in tables]
    )
    rows = [
        (t, column, False, 0)
        for t, schema in zip(tables, schemas)
        for column in schema.names
    ]
    return create_literal_df(source.spark, rows, SCHEMAS[COLUMN_LISTING])


def build_table_inventory(columns_df: DataFrame) -> DataFrame:
    """Return user tables with their column counts, excluding views and system tables."""
    user_columns_df = columns_df.where(
        "table_name is not null and is_view is not true and zeroifnull(system_flag) = 0"
    )
    return user_columns_df.groupBy(F.expr("trim(table_name) as table_name")).agg(
        F.expr("count(*) as column_count")
    )


def parse_search_terms(search: str | Iterable[str]) -> list[str]:
    """Parse a list or comma-separated string into distinct, trimmed, upper-case terms."""
    raw_terms = search.split(",") if isinstance(search, str) else search
    return list(
        dict.fromkeys(term.strip().upper() for term in raw_terms if term.strip())
    )


def match_tables(inventory_df: DataFrame, search: str | Iterable[str]) -> DataFrame:
    """Return one row per term and table whose name contains that term as a literal substring."""
    terms = F.lit(parse_search_terms(search)).cast("array<string>")
    matched_terms = F.filter(terms, lambda term: F.contains("table_name", term))
    return inventory_df.select(F.explode(matched_terms).alias("term"), "*")


def find_unmatched_terms(
    inventory_df: DataFrame, search: str | Iterable[str]
) -> list[str]:
    """Return the search terms that match no table name."""
    terms = parse_search_terms(search)
    matched_terms = (
        match_tables(inventory_df, terms).agg(F.collect_set("term")).first()[0]
    )
    return [term for term in terms if term not in matched_terms]
