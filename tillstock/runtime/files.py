"""Directory listings and JSON metadata files on any Hadoop-compatible file system."""

import json

from pyspark.sql import SparkSession

_HADOOP_PATH = "org.apache.hadoop.fs.Path"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, _HADOOP_PATH)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names visible to Spark, or an empty list if the folder is missing."""
    return sorted(_list_visible_entries(spark, folder))


def sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each visible entry in a folder."""
    return {
        name: status.getLen()
        for name, status in _list_visible_entries(spark, folder).items()
    }


def get_modification_times(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the modification time of each visible entry in a folder, in epoch milliseconds."""
    return {
        name: status.getModificationTime()
        for name, status in _list_visible_entries(spark, folder).items()
    }


def list_all_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of all entries in a folder, including hidden ones."""
    return sorted(_list_entries(spark, folder))


def is_visible(name: str) -> bool:
    """Return whether Spark would read a file or folder with this name."""
    return not name.startswith(("_", "."))


def _list_visible_entries(spark: SparkSession, folder: str) -> dict:
    return {
        name: status
        for name, status in _list_entries(spark, folder).items()
        if is_visible(name)
    }


def _list_entries(spark: SparkSession, folder: str) -> dict:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return {}
    return {status.getPath().getName(): status for status in fs.listStatus(hadoop_path)}


def get_total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder, recursively."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, creating missing parents. The destination must not exist."""
    (fs, src_path), (_, dst_path) = resolve_hadoop_path(
        spark, path
    ), resolve_hadoop_path(spark, new_path)
    if not fs.exists(parent := fs.makeQualified(dst_path).getParent()):
        fs.mkdirs(parent)
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"{path} could not be renamed to {new_path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_same_path(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths resolve to the same fully qualified path."""
    return qualify_path(spark, first) == qualify_path(spark, second)


def write_note(spark: SparkSession, path: str, note: dict) -> None:
    """Write a small metadata dictionary as JSON, overwriting any existing file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(note).encode())
    finally:
        stream.close()


def read_metadata(spark: SparkSession, path: str) -> dict | None:
    """Read metadata written by :func:`write_note`. Return None if it is missing or truncated."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except ValueError:
        return None
    finally:
        stream.close()
