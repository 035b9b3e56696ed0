"""Materialise intermediate results as Parquet in the cluster's shared checkpoint folder.

A materialised table survives executor loss, truncates the lineage of iterative jobs and gives the
planner accurate size statistics. Each table is written to a new folder, which is deleted when its
job finishes or, at the latest, when the application exits.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import count
from pathlib import Path

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillstock.runtime.files import resolve_hadoop_path

# Parquet writer options for large tables of repetitive text.
COMPRESSION_OPTIONS = {"compression": "zstd"}

_job_folder: ContextVar[str | None] = ContextVar("job_folder", default=None)


def scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a one-process session may go without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch folder that is deleted when the application exits."""
    folder = f"{scratch_root(spark)}/tillstock-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def passing_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield an empty temporary folder and delete it when the block exits. Use for repeated work."""
    temp_folder = create_scratch_folder(spark, purpose)
    try:
        yield temp_folder
    finally:
        _remove(spark, temp_folder)


@contextmanager
def released_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that :func:`materialise` created inside the block.

    Use around work that persists its own output. Also covers actions the job runs concurrently.
    """
    with passing_folder(spark, "job") as job_folder:
        token = _job_folder.set(job_folder)
        try:
            yield
        finally:
            _job_folder.reset(token)


def materialise(
    rows: DataFrame,
    folder: str | None = None,
    options: Mapping[str, str] | None = None,
    partition_by: str | Sequence[str] | None = None,
) -> DataFrame:
    """Write ``rows`` to a scratch folder and return a DataFrame backed by the written files."""
    spark = rows.sparkSession
    if folder is None and (job_folder := _job_folder.get()):
        folder = f"{job_folder}/{uuid.uuid4().hex}"
    path = f"{folder or create_scratch_folder(spark, 'table')}/rows"
    rows.write.options(**options or {}).parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def materialise_with_metrics(
    rows: DataFrame,
    *metrics: Column,
    folder: str | None = None,
    options: Mapping[str, str] | None = None,
) -> tuple[DataFrame, dict]:
    """Run :func:`materialise` and collect named aggregate metrics in the same pass."""
    observation = Observation()
    return (
        materialise(rows.observe(observation, *metrics), folder, options),
        observation.get,
    )


def iterate(
    rows: DataFrame, step_fn: Callable[[DataFrame, int], DataFrame | None], purpose: str
) -> DataFrame:
    """Materialise ``rows``, then repeatedly apply ``step_fn`` until it returns None.

    ``step_fn`` receives the current DataFrame and the zero-based iteration number. Each result is
    materialised before the previous one is deleted.
    """
    spark = rows.sparkSession
    current_folder = create_scratch_folder(spark, purpose)
    current_df = materialise(rows, current_folder)
    for iteration in count():
        next_df = step_fn(current_df, iteration)
        if next_df is None:
            return current_df
        previous_folder = current_folder
        current_folder = create_scratch_folder(spark, purpose)
        current_df = materialise(next_df, current_folder)
        _remove(spark, previous_folder)


def _remove(spark: SparkSession, own_folder: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, own_folder)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)
