"""Materialise intermediate tables of corpus jobs in shared scratch storage and clean them up."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tillstock.runtime.scratch import materialise, passing_folder

Store = Callable[[DataFrame], DataFrame]

_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # These tables contain hashes and text, which do not benefit from dictionary encoding.
    "parquet.enable.dictionary": "false",
}


def stored(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialise ``rows`` and release the upstream shuffle files once the write completes."""
    conf = rows.sparkSession.conf
    previous_conf = {key: conf.get(key, None) for key in _WRITE_CONF}
    for key, value in _WRITE_CONF.items():
        conf.set(key, value)
    try:
        return materialise(rows, folder)
    finally:
        for key, value in previous_conf.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a :func:`stored` wrapper whose tables are deleted when the context exits."""
    table_ids = count()
    with passing_folder(spark, purpose) as folder:
        yield lambda rows: stored(rows, f"{folder}/{next(table_ids)}")
