"""Source for ERP tables stored as Parquet."""

from pyspark.sql import DataFrame, SparkSession

from tillstock.runtime import files
from tillstock.sinks.commits import Output, list_output_names
from tillstock.sources.base import Day, Source
from tillstock.sources.schemas import SCHEMAS

_SUFFIX = ".parquet"


class ParquetSource(Source):
    """A source backed by a dump folder, with one ``<table>.parquet`` file or folder per table."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = str(folder)

    def path_of(self, table: str) -> str:
        """Return the table's path, whether or not it exists."""
        return f"{self.folder}/{table}{_SUFFIX}"

    def table_names(self) -> list[str]:
        entries = list_output_names(self.spark, self.folder)
        return sorted(
            name.removesuffix(_SUFFIX) for name in entries if name.endswith(_SUFFIX)
        )

    def has(self, table: str) -> bool:
        return files.exists(self.spark, self._current(table))

    def is_kept_in(self, folder: str) -> bool:
        return files.is_same_path(self.spark, self.folder, folder)

    def read_stored(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self._current(table))

    def _read_declared(self, table: str, start: Day, end: Day) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self._current(table))

    def _current(self, table: str) -> str:
        return Output(self.spark, self.path_of(table)).current()
