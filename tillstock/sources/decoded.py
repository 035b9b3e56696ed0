"""Charset detection for sources whose text encoding is unknown and may vary by table."""

import logging
import threading
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StringType, StructType

from tillstock.functions.charsets import charsets_to_try, decode_as, is_valid_in
from tillstock.runtime.scratch import materialise, create_scratch_folder
from tillstock.sources.base import Day, FrameSource, Source, SourceError
from tillstock.sources.jdbc import JdbcSource
from tillstock.sources.schemas import SCHEMAS

log = logging.getLogger(__name__)


class DecodedSource(Source):
    """A source wrapper that decodes each ERP table with the first charset valid for all its text.

    Binary text columns are validated in one pass and decoded on read. Database reads try each
    connection charset in turn and are materialised to scratch storage, which also avoids rescans.
    Already decoded text is unchanged. ``charsets`` records the charset chosen for each table.
    """

    def __init__(self, source: Source, preferred: str | None = None):
        super().__init__(source.spark)
        self.charsets: dict[str, str] = {}
        self._source = source
        self._candidates = charsets_to_try(preferred)
        self._tables: dict[tuple, DataFrame] = {}
        self._decoding = defaultdict(threading.Lock)

    @classmethod
    def of(cls, source: Source) -> "DecodedSource":
        """Wrap ``source`` unless it is already wrapped, e.g. to set a preferred charset."""
        return source if isinstance(source, cls) else cls(source)

    def table_names(self) -> list[str]:
        return self._source.table_names()

    def has(self, table: str) -> bool:
        return self._source.has(table)

    def read_stored(self, table: str) -> DataFrame:
        return self._source.read_stored(table)

    def is_kept_in(self, folder: str) -> bool:
        return self._source.is_kept_in(folder)

    def read_by_day(
        self,
        table: str,
        keys: Sequence[str],
        sum_cols: Sequence[str],
        start: Day = None,
        end: Day = None,
    ) -> DataFrame:
        if not self._decodes_on_connection([table]):
            return self.read(table, start, end)
        return self._fetch(
            [table],
            lambda database: database.read_by_day(table, keys, sum_cols, start, end),
        )

    def answer(
        self,
        tables: Sequence[str],
        transform: Callable[[dict[str, DataFrame]], DataFrame],
    ) -> DataFrame:
        """Apply ``transform`` to the decoded tables and return the result.

        Database tables are not copied. The query is pushed down (see :meth:`JdbcSource.answer`)
        using the first connection charset that decodes the entire result.
        """
        if not self._decodes_on_connection(tables):
            return transform({table: self.read(table) for table in tables})
        return self._fetch_in_order(
            tables, lambda database: database.answer(tables, transform)
        )

    def query(self, sql: str, prepare: str | None = None) -> DataFrame:
        """Run :meth:`JdbcSource.query` with the first connection charset that decodes its rows."""
        if not isinstance(self._source, JdbcSource):
            raise SourceError("only a database can run SQL of its own")
        return self._fetch_in_order((), lambda database: database.query(sql, prepare))

    def _decodes_on_connection(self, tables: Sequence[str]) -> bool:
        return isinstance(self._source, JdbcSource) and not any(
            map(self._text_as_bytes, tables)
        )

    def _text_as_bytes(self, table: str) -> set[str]:
        declared = StructType.fromDDL(SCHEMAS[table]) if table in SCHEMAS else ()
        binary_cols = {
            f.name.lower()
            for f in self.stored_schema(table)
            if f.dataType == BinaryType()
        }
        return binary_cols.intersection(
            f.name for f in declared if f.dataType == StringType()
        )

    def _fetch(
        self, tables: Sequence[str], read: Callable[[JdbcSource], DataFrame]
    ) -> DataFrame:
        """Materialise a read for the application's lifetime, since jobs may share a source."""
        df, charset = self._source.in_first_charset(
            self._candidates,
            lambda database: materialise(
                read(database), create_scratch_folder(self.spark, "fetched")
            ),
        )
        for table in tables:
            self._report(table, charset)
        return df

    def _fetch_in_order(
        self, tables: Sequence[str], read: Callable[[JdbcSource], DataFrame]
    ) -> DataFrame:
        """Materialise a query result, preserving row order and arbitrary column names."""
        column_names = []

        def read_with_row_ids(database: JdbcSource) -> DataFrame:
            df = read(database)
            column_names[:] = df.columns
            renamed_df = df.toDF(*[f"c{index}" for index in range(len(column_names))])
            return renamed_df.withColumn("place", F.monotonically_increasing_id())

        return (
            self._fetch(tables, read_with_row_ids)
            .orderBy("place")
            .drop("place")
            .toDF(*column_names)
        )

    def _report(self, table: str, charset: str) -> None:
        log.info("table %s is read as %s", table, charset)
        self.charsets[table] = charset

    def _inspect(self, table: str) -> StructType:
        return self._source.stored_schema(table)

    def _can_read_as(self, stored: DataType, declared: DataType) -> bool:
        is_encoded = (stored, declared) == (BinaryType(), StringType())
        return is_encoded or self._source._can_read_as(stored, declared)

    def _read_declared(self, table: str, start: Day, end: Day) -> DataFrame:
        with self._decoding[table]:
            if (table, start, end) not in self._tables:
                self._tables[table, start, end] = self._decode(table, start, end)
        return self._tables[table, start, end]

    def _decode(self, table: str, start: Day, end: Day) -> DataFrame:
        if encoded_cols := self._text_as_bytes(table):
            raw_df = self.read_stored(table)
            charset_checks = [
                F.bool_and(
                    reduce(
                        and_, [is_valid_in(column, charset) for column in encoded_cols]
                    )
                )
                for charset in self._candidates
            ]
            check_results = zip(
                self._candidates, raw_df.agg(*charset_checks).first(), strict=True
            )
            charset = next(
                charset for charset, is_valid in check_results if is_valid is not False
            )
            decoded_df = raw_df.withColumns(
                {column: decode_as(column, charset) for column in encoded_cols}
            )
            self._report(table, charset)
            return FrameSource(self.spark, {table: decoded_df}).read(table)
        if isinstance(self._source, JdbcSource):
            return self._fetch(
                [table], lambda database: database.read(table, start, end)
            )
        return self._source.read(table, start, end)
