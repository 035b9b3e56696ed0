"""Full-overwrite outputs. A failed or interrupted run leaves one complete version."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillstock.sinks.commits import Output


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging folder to overwrite, and commit it to ``path`` if the block succeeds."""
    output = Output(spark, path)
    yield output.prepare()
    output.commit()


def write_with_metrics(rows: DataFrame, folder: str, *measures: Column) -> dict:
    """Overwrite a folder that has no readers, collecting named metrics in the same pass."""
    observation = Observation()
    observed_df = rows.observe(observation, *measures) if measures else rows
    observed_df.write.parquet(folder, "overwrite")
    return observation.get if measures else {}


def write_table(rows: DataFrame, path: str, *measures: Column) -> dict:
    """Overwrite the table at ``path`` with ``rows``, collecting named metrics in the same pass."""
    with replacing(rows.sparkSession, path) as staging_folder:
        return write_with_metrics(rows, staging_folder, *measures)


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    write_table(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of the table at ``path``, even after an interrupted overwrite."""
    return spark.read.parquet(Output(spark, path).current())
