"""Crash-safe commit protocol: an interruption at any step never loses data or mixes versions.

New data is staged in a hidden standby folder next to the target. Once it is complete, a small
commit record lists the folders to swap, and only then are they renamed. The old version is current
until the record is written, and the new version after that. The next writer finishes the renames
of an interrupted run. Until then, readers follow the record, which requires no write access.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillstock.runtime import files

_STANDBY = "standby"
_RECORD = "commit"
_REPLACED = "replaced"
_ROOT_FOLDER = ""


def validate_output_path(spark: SparkSession, path: str, prefix: str = "part-") -> None:
    """Raise if ``path`` contains anything other than a complete or partial Spark output."""
    if not files.exists(spark, f"{path}/_SUCCESS"):
        unexpected = [
            name for name in files.names(spark, path) if not name.startswith(prefix)
        ]
        if unexpected:
            raise FileExistsError(
                f"{path} holds {unexpected[0]}, which is not part of an output"
            )


def list_output_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entries, including any moved to backup by an interrupted commit."""
    entries = files.list_all_names(spark, folder)
    backed_up = {
        name[1:].rpartition(".")[0]
        for name in entries
        if name.endswith(f".{_REPLACED}")
    }
    return sorted(backed_up.union(filter(files.is_visible, entries)))


@dataclass(frozen=True)
class Output:
    """An output path replaced in full or by subfolder, by one writer at a time.

    Replaced data is retained in the standby folder until the next run writes there.
    """

    spark: SparkSession
    path: str

    def current(self) -> str:
        """Return the read path of an output replaced in full, or ``path`` if there is no output."""
        is_mid_commit = not files.exists(self.spark, self.path) and self._record()
        return self._beside(_STANDBY) if is_mid_commit else self.path

    def current_parts(self) -> dict[str, tuple[str, int]]:
        """Return the read path and last modification time of each subfolder."""

        def list_parts(folder: str) -> dict[str, tuple[str, int]]:
            mtimes = files.get_modification_times(self.spark, folder)
            return {name: (f"{folder}/{name}", mtime) for name, mtime in mtimes.items()}

        parts = list_parts(self.path)
        if record := self._record():
            parts = {name: parts[name] for name in parts.keys() - record["leaving"]}
            parts.update(list_parts(self._beside(_STANDBY)))
        return parts

    def prepare(self, prefix: str = "part-") -> str:
        """Recover any interrupted commit and return the standby folder for new data to overwrite."""
        self.recover()
        for folder in (self.path, self._beside(_STANDBY)):
            validate_output_path(self.spark, folder, prefix)
        return self._beside(_STANDBY)

    def commit(self) -> None:
        """Replace the entire output with the staged data."""
        self.commit_parts([_ROOT_FOLDER])

    def commit_parts(
        self, to_publish: Collection[str], to_remove: Collection[str] = ()
    ) -> None:
        """Publish the staged subfolders in ``to_publish`` and remove those in ``to_remove``."""
        if files.exists(self.spark, self.path):
            record = {"arriving": sorted(to_publish), "leaving": sorted(to_remove)}
            files.write_note(self.spark, self._beside(_RECORD), record)
            self.recover()
        else:
            files.rename(self.spark, self._beside(_STANDBY), self.path)
        self.spark.catalog.refreshByPath(self.path)

    def recover(self) -> None:
        """Roll a recorded commit forward. Every step is safe to interrupt and retry."""
        spark = self.spark
        standby = self._beside(_STANDBY)
        backup = self._beside(_REPLACED)
        if record := self._record():
            pending = [
                part
                for part in record["arriving"]
                if files.exists(spark, f"{standby}/{part}")
            ]
            for name in (*pending, *record["leaving"]):
                if files.exists(spark, f"{self.path}/{name}"):
                    files.rename(spark, f"{self.path}/{name}", f"{backup}/{name}")
                if name in pending:
                    files.rename(spark, f"{standby}/{name}", f"{self.path}/{name}")
            # The commit record must be cleared before the old data moves into the standby folder.
            files.write_note(spark, self._beside(_RECORD), {})
        if files.exists(spark, backup):
            standby_exists = files.exists(spark, standby)
            files.rename(
                spark, backup, f"{standby}/_{_REPLACED}" if standby_exists else standby
            )

    def _record(self) -> dict | None:
        return files.read_metadata(self.spark, self._beside(_RECORD))

    def _beside(self, suffix: str) -> str:
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        return f"{parent}{slash}.{name}.{suffix}"
