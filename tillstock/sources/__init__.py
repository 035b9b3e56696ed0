"""ERP table sources: a Parquet folder, the live database or caller-supplied DataFrames."""

from tillstock.sources.base import FrameSource, Source, SourceError
from tillstock.sources.decoded import DecodedSource
from tillstock.sources.jdbc import JdbcSource
from tillstock.sources.parquet import ParquetSource

__all__ = [
    "DecodedSource",
    "FrameSource",
    "JdbcSource",
    "ParquetSource",
    "Source",
    "SourceError",
]
