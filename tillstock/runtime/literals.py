"""Small DataFrames built from literal rows, such as parameters, manifests and log entries."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from ``rows``, using Arrow so the plan needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimiser prunes from joins and unions."""
    return create_literal_df(spark, [], schema)


def get_schema_ddl(df: DataFrame) -> str:
    """Return the schema as a DDL string. All columns are nullable, as they are once written."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)
