"""Common interface for ERP table sources."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, StructType

from tillstock.operators.filters import filter_period
from tillstock.runtime.threads import run_concurrently
from tillstock.sources.schemas import DAY_COLUMNS, SCHEMAS

Day = date | None

_INTEGERS_BY_WIDTH = ["byte", "short", "integer", "long"]


class SourceError(ValueError):
    """A table or column is missing from the source, or does not match its declared type."""


class Source(ABC):
    """A set of named tables. Table names and declared column names are lower case."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._schemas: dict[str, StructType] = {}
        self._checked: set[str] = set()

    @abstractmethod
    def table_names(self) -> list[str]:
        """Return the sorted names of the available tables."""

    @abstractmethod
    def read_stored(self, table: str) -> DataFrame:
        """Read a table with its raw source schema."""

    def stored_schema(self, table: str) -> StructType:
        """Return the schema of :meth:`read_stored` without reading any rows."""
        if table not in self._schemas:
            self._schemas[table] = self._inspect(table)
        return self._schemas[table]

    def has(self, table: str) -> bool:
        """Return whether the table exists. An unreadable table only raises later, on access."""
        return table in self.table_names()

    def read(self, table: str, start: Day = None, end: Day = None) -> DataFrame:
        """Read an ERP table with its declared schema, or any other table as stored.

        Raises if a declared column is missing or has the wrong type. Fact tables can be filtered
        to the dates from ``start`` to ``end``, inclusive.
        """
        if (start or end) and table not in DAY_COLUMNS:
            raise SourceError(f"table {table} has no day to bound")
        if table not in SCHEMAS:
            self._require(table)
            return self.read_stored(table)
        self._check_table(table)
        df = self._read_declared(table, start, end)
        return filter_period(df, DAY_COLUMNS.get(table), start, end)

    def read_by_day(
        self,
        table: str,
        keys: Sequence[str],
        sum_cols: Sequence[str],
        start: Day = None,
        end: Day = None,
    ) -> DataFrame:
        """Read a fact table for a caller that only sums ``sum_cols`` by day and ``keys``.

        Sources with aggregate pushdown return one row per group, with the row count in ``n_rows``
        and the date in place of the timestamp. Other sources fall back to :meth:`read`.
        """
        return self.read(table, start, end)

    def is_kept_in(self, folder: str) -> bool:
        """Whether tables written to ``folder`` would replace those of this source."""
        return False

    def read_if_present(self, table: str) -> DataFrame | None:
        """Read the table with :meth:`read`, or return None if it does not exist."""
        return self.read(table) if self.has(table) else None

    def check(self, *required: str, optional: Sequence[str] = ()) -> None:
        """Raise unless the tables exist and match their declared schemas. Reads no rows."""
        tables = [*required, *filter(self.has, optional)]
        run_concurrently(
            self.spark, [partial(self._check_table, table) for table in tables]
        )

    def _require(self, table: str) -> None:
        if not self.has(table):
            raise SourceError(f"the source has no table {table}")

    def _inspect(self, table: str) -> StructType:
        return self.read_stored(table).schema

    def _read_declared(self, table: str, start: Day, end: Day) -> DataFrame:
        """Read the declared columns for the date range. May include rows outside the range."""
        return self.read_stored(table).to(StructType.fromDDL(SCHEMAS[table]))

    def _can_read_as(self, stored: DataType, declared: DataType) -> bool:
        """Return whether the stored type can be cast losslessly to the declared type."""
        if isinstance(stored, DecimalType) and isinstance(declared, DecimalType):
            scale_increase = declared.scale - stored.scale
            return 0 <= scale_increase <= declared.precision - stored.precision
        if declared.typeName() in _INTEGERS_BY_WIDTH:
            width = _INTEGERS_BY_WIDTH.index(declared.typeName())
            return stored.typeName() in _INTEGERS_BY_WIDTH[: width + 1]
        return stored == declared

    def _check_table(self, table: str) -> None:
        if table in self._checked:
            return
        self._require(table)
        stored_types = {
            field.name.lower(): field.dataType for field in self.stored_schema(table)
        }
        errors = []
        for field in StructType.fromDDL(SCHEMAS[table]):
            stored_type = stored_types.get(field.name)
            if stored_type is None:
                errors.append(f"{field.name} is missing")
            elif not self._can_read_as(stored_type, field.dataType):
                errors.append(
                    f"{field.name} is {stored_type.simpleString()}, not {field.dataType.simpleString()}"
                )
        if errors:
            raise SourceError(f"table {table}: {'; '.join(errors)}")
        self._checked.add(table)


class FrameSource(Source):
    """A source backed by DataFrames, with an optional fallback source for other tables."""

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        fallback: Source | None = None,
    ):
        super().__init__(spark)
        self._tables = dict(tables)
        self._others = fallback

    def table_names(self) -> list[str]:
        return sorted(
            {*self._tables, *(self._others.table_names() if self._others else ())}
        )

    def has(self, table: str) -> bool:
        return table in self._tables or bool(self._others and self._others.has(table))

    def read_stored(self, table: str) -> DataFrame:
        self._require(table)
        return (
            self._tables[table]
            if table in self._tables
            else self._others.read_stored(table)
        )

    def _inspect(self, table: str) -> StructType:
        is_local = table in self._tables or not self._others
        return (
            super()._inspect(table) if is_local else self._others.stored_schema(table)
        )

    def _read_declared(self, table: str, start: Day, end: Day) -> DataFrame:
        if table in self._tables:
            return super()._read_declared(table, start, end)
        return self._others.read(table, start, end)
