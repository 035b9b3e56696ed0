"""JDBC source that reads ERP tables from the live database over parallel connections."""

import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import cached_property
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NumericType,
    StructType,
    TimestampNTZType,
)

from tillstock.sources.base import Day, Source
from tillstock.sources.key_ranges import build_range_predicates
from tillstock.sources.schemas import (
    CASH,
    DAY_COLUMNS,
    KIT_LINES,
    LEDGER,
    ORDERS,
    PRODUCTS,
    SCHEMAS,
)

# Numeric or date/time column used to range-partition each large table across connections.
# Other tables default to their first column of such a type.
SPLIT_COLUMNS = {
    LEDGER: "seq",
    ORDERS: "numero_pedido",
    CASH: "data_hora",
    PRODUCTS: "codigo",
    KIT_LINES: "codigo_kit",
}

_DEFAULT_OPTIONS = {"fetchsize": "10000", "preferTimestampNTZ": "true"}
_JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"

# Error messages and SQLSTATE codes for text that is invalid in the connection's charset.
_CHARSET_ERROR_PATTERN = re.compile(
    r"transliterat|malformed string|MalformedInput|UnmappableCharacter|SQLState:\s*(22021|2C000)",
    re.IGNORECASE,
)

# Match JDBC scans in a physical plan, and the markers of aggregate or limit pushdown.
_SCAN_PATTERN = re.compile(r"Scan .*JDBC.*")
_PUSHDOWN_PATTERN = re.compile("PushedAggregates|PushedLimit|PushedTopN")

log = logging.getLogger(__name__)


class JdbcSource(Source):
    """A source backed by a JDBC database. ``options`` are passed to Spark's JDBC reader."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        connections: int = 8,
        split_columns: Mapping[str, str] = SPLIT_COLUMNS,
        charset_option: str = "encoding",
    ):
        super().__init__(spark)
        self._options = {**_DEFAULT_OPTIONS, **(options or {}), "url": url}
        self._connections = connections
        self._split_columns = split_columns
        self._charset_option = charset_option

    def with_charset(self, charset: str) -> "JdbcSource":
        """Return a copy of this source whose connections use ``charset``."""
        return JdbcSource(
            self.spark,
            self._options["url"],
            {**self._options, self._charset_option: charset},
            self._connections,
            self._split_columns,
            self._charset_option,
        )

    def in_first_charset(
        self, charsets: Sequence[str], copy_fn: Callable[["JdbcSource"], Any]
    ) -> tuple[Any, str]:
        """Try ``copy_fn`` with each charset; return the first successful result and its charset."""
        for charset in charsets:
            try:
                return copy_fn(self.with_charset(charset)), charset
            except Exception as error:
                if charset == charsets[-1] or not _CHARSET_ERROR_PATTERN.search(
                    str(error)
                ):
                    raise
                log.warning("the text does not fit charset %s", charset)
        raise ValueError("there is no charset to try")

    def table_names(self) -> list[str]:
        return list(self._user_tables)

    def query(self, sql: str, prepare_query: str | None = None) -> DataFrame:
        """Run a query in the database's native SQL dialect over a single connection.

        Spark wraps ``sql`` in a subquery. If the database rejects a ``with`` clause there, pass the
        clause as ``prepare_query``, which is prepended to the whole statement.
        """
        options = {
            **self._options,
            **({"prepareQuery": prepare_query} if prepare_query else {}),
        }
        return _lowercase_columns(
            self.spark.read.format("jdbc").load(query=sql, **options)
        )

    def answer(
        self,
        tables: Sequence[str],
        transform: Callable[[dict[str, DataFrame]], DataFrame],
    ) -> DataFrame:
        """Apply ``transform`` to the given tables, using pushdown where possible.

        If Spark can push an aggregate or limit into every scan, only the reduced results are
        fetched. Otherwise, fall back to reading the rows in parallel over all connections.
        """
        pushdown_df = transform({table: self._catalog_table(table) for table in tables})
        scans = _SCAN_PATTERN.findall(
            pushdown_df._jdf.queryExecution().sparkPlan().toString()
        )
        if all(map(_PUSHDOWN_PATTERN.search, scans)):
            return pushdown_df
        return transform({table: self.read(table) for table in tables})

    def read_by_day(
        self,
        table: str,
        group_keys: Sequence[str],
        sum_columns: Sequence[str],
        start: Day = None,
        end: Day = None,
    ) -> DataFrame:
        """Aggregate by day in raw SQL, as Spark has no aggregate pushdown for unknown dialects."""
        self._check_table(table)
        date_column = DAY_COLUMNS[table]
        day_expr = f"cast({date_column} as date)"
        sum_exprs = [f"sum({name}) {name}" for name in sum_columns]
        try:
            daily_df = self.query(
                f"select {', '.join([f'{day_expr} {date_column}', *group_keys, *sum_exprs])}, count(*) n_rows "
                f"from {table} where {self._within(table, start, end)} "
                f"group by {', '.join([day_expr, *group_keys])}"
            )
        except (Py4JJavaError, PySparkException) as error:
            log.warning(
                "the database cannot group %s, so its rows are read: %s", table, error
            )
            return self.read(table, start, end)
        column_types = {
            field.name: field.dataType
            for field in StructType.fromDDL(SCHEMAS[table])
            if not isinstance(field.dataType, IntegralType)
        }
        return daily_df.select(
            [F.col(c).cast(column_types.get(c, "bigint")) for c in daily_df.columns]
        )

    def read_stored(self, table: str) -> DataFrame:
        return self._open(table, self._ranges(table))

    def _inspect(self, table: str) -> StructType:
        return self._open(table, ranges=None).schema

    def _open(self, table: str, ranges: list[str] | None) -> DataFrame:
        reader = self.spark.read
        url = self._options["url"]
        return _lowercase_columns(
            reader.jdbc(url, table, predicates=ranges, properties=self._options)
        )

    def _split_column(self, table: str) -> str | None:
        if table in self._split_columns:
            return self._split_columns[table]
        splittable_types = (IntegralType, DecimalType, DateType, TimestampNTZType)
        return next(
            (
                f.name
                for f in self.stored_schema(table)
                if isinstance(f.dataType, splittable_types)
            ),
            None,
        )

    def _within(self, table: str, start: Day, end: Day) -> str:
        """Build the SQL predicate for an inclusive date range."""
        conditions = ["1 = 1"]
        for operator, day in ((">=", start), ("<", end and end + timedelta(days=1))):
            if day:
                date_field = self.stored_schema(table)[DAY_COLUMNS[table]]
                time_suffix = (
                    "" if isinstance(date_field.dataType, DateType) else " 00:00:00"
                )
                conditions.append(f"{date_field.name} {operator} '{day}{time_suffix}'")
        return " and ".join(conditions)

    def _ranges(
        self, table: str, start: Day = None, end: Day = None
    ) -> list[str] | None:
        """Build one predicate per connection, balanced by row count within the date range."""
        column = self._split_column(table)
        if column is None or self._connections < 2:
            return None
        date_filter = self._within(table, start, end)
        return build_range_predicates(
            lambda sql: self.query(sql).collect(),
            table,
            column,
            date_filter,
            self._connections,
        )

    @cached_property
    def _catalog(self) -> str:
        """Register the database as a Spark catalog and return the catalog name.

        A loaded catalog retains its settings, so they can then be unset on the session.
        """
        catalog = f"erp_{uuid.uuid4().hex}"
        prefix = f"spark.sql.catalog.{catalog}"
        settings = {f"{prefix}.{key}": value for key, value in self._options.items()}
        settings[prefix] = _JDBC_CATALOG
        try:
            for key, value in settings.items():
                self.spark.conf.set(key, value)
            self.spark.sql(f"show namespaces in {catalog}")
        finally:
            for key in settings:
                self.spark.conf.unset(key)
        return catalog

    @cached_property
    def _user_tables(self) -> dict[str, str]:
        """Map lowercase table names to their original case, excluding views and system tables."""
        table_rows = self.spark.sql(f"show tables in {self._catalog}").collect()
        names = sorted((row.tableName.strip() for row in table_rows), key=str.lower)
        return {name.lower(): name for name in names}

    def _catalog_table(self, table: str) -> DataFrame:
        df = _lowercase_columns(
            self.spark.table(f"{self._catalog}.`{self._user_tables[table]}`")
        )
        if table not in SCHEMAS:
            return df
        self._check_table(table)
        return _cast_to_schema(df, table)

    def _read_declared(self, table: str, start: Day, end: Day) -> DataFrame:
        df = self._open(table, self._ranges(table, start, end))
        return _cast_to_schema(df, table)

    def _can_read_as(self, stored_type: DataType, declared_type: DataType) -> bool:
        """Check type compatibility, allowing casts as numeric and date types vary by database."""
        type_families = [NumericType, (DateType, TimestampNTZType)]
        same_family = any(
            isinstance(stored_type, t) and isinstance(declared_type, t)
            for t in type_families
        )
        return same_family or stored_type == declared_type


def _lowercase_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[column.lower() for column in df.columns])


def _cast_to_schema(df: DataFrame, table: str) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS[table])
    return df.select([F.col(field.name).cast(field.dataType) for field in schema])
