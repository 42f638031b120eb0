"""A commit log of numbered entries that list the directories in each table version."""

import json
import uuid
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from ticklake import folders

# Versions between pointer file updates. The pointer lets readers find the latest version without a directory listing.
POINTER_UPDATE_INTERVAL = 16


class ConcurrentWriteError(RuntimeError):
    """Raised when another job modifies a table during a write. The failed write has no effect."""


class Version(NamedTuple):
    """A table version: its parts, each mapped to the version that added it, and each writer's latest tag."""

    number: int
    parts: dict[str, int]
    tags: dict[str, str]

    def has(self, tag: str) -> bool:
        """Return whether `tag` ('writer:step' or just 'step') matches its writer's last write."""
        writer_id, _, step = tag.rpartition(":")
        return self.tags.get(writer_id) == step

    def since(self, version_number: int) -> "Version":
        """Return a copy containing only the parts added after the given version."""
        return self._replace(
            parts={
                part: added_in
                for part, added_in in self.parts.items()
                if added_in > version_number
            }
        )


class CommitLog:
    """A directory with one log entry per table version. A write is committed by creating the next entry."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def latest(self) -> Version:
        """Return the latest version, or version 0 if nothing has been committed."""
        version_number = self._pointer()
        while folders.exists(self._spark, self._record(version_number + 1)):
            version_number += 1
        if not version_number:
            return Version(0, {}, {})
        return Version(
            **json.loads(folders.read_text(self._spark, self._record(version_number)))
        )

    def add(self, version: Version) -> bool:
        """Commit a version atomically. Return False if another writer has already committed that version number."""
        temp_path = f"{self._path}/draft-{version.number}-{uuid.uuid4().hex}"
        entry_path = self._record(version.number)
        folders.write_text(self._spark, temp_path, json.dumps(version._asdict()))
        if not folders.rename_if_absent(self._spark, temp_path, entry_path):
            return False
        if version.number % POINTER_UPDATE_INTERVAL == 0:
            folders.write_text(
                self._spark, f"{self._path}/pointer", str(version.number)
            )
        return True

    def superseded(self) -> list[str]:
        """Return the paths of log entries that readers no longer need."""
        min_retained_version = self._pointer() - POINTER_UPDATE_INTERVAL
        return [
            self._record(number)
            for number in self._listed()
            if number < min_retained_version
        ]

    def _pointer(self) -> int:
        if not folders.exists(self._spark, f"{self._path}/pointer"):
            return max(self._listed(), default=0)
        try:
            return int(folders.read_text(self._spark, f"{self._path}/pointer"))
        except (ValueError, Py4JJavaError):
            # The pointer is being rewritten or was only partially written, so fall back to a directory listing.
            return max(self._listed())

    def _listed(self) -> list[int]:
        return [
            int(name)
            for name in folders.list_child_names(self._spark, self._path)
            if name.isdigit()
        ]

    def _record(self, version_number: int) -> str:
        return f"{self._path}/{version_number:010d}"
