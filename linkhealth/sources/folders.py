"""Folder operations on any file system that Spark can write to."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_COMMIT_MARKER = "_COMMITTED"
_VERSION_NAME = re.compile(r"v(\d+)(\.\w+)*")


@dataclass(frozen=True)
class Folder:
    """A path or URI, accessed using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The last segment of the path."""
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether the path exists."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def depth(self) -> int:
        """Return the number of segments in the absolute path."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).depth()

    def commit(self) -> None:
        """Mark the contents as complete. Creating an empty marker file is atomic on every store."""
        file_system, marker = (self / _COMMIT_MARKER)._resolve()
        file_system.create(marker).close()

    def is_committed(self) -> bool:
        """Return whether the folder has a commit marker."""
        return (self / _COMMIT_MARKER).exists()

    def write_note(self, name: str, value: Any) -> None:
        """Write a small value to a new JSON metadata file in the folder."""
        file_system, path = (self / name)._resolve()
        with closing(file_system.create(path, False)) as file:
            file.write(json.dumps(value).encode())

    def read_note(self, name: str) -> Any:
        """Read a metadata file written by `write_note`, or return None if it does not exist."""
        file_system, path = (self / name)._resolve()
        if not file_system.exists(path):
            return None
        with closing(file_system.open(path)) as file:
            return json.loads(file.readAllBytes())

    def move_to(self, target: Folder) -> None:
        """Rename the folder to a path that does not exist yet."""
        file_system, source = self._resolve()
        _, destination = target._resolve()
        file_system.mkdirs(destination.getParent())
        if target.exists() or not file_system.rename(source, destination):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def make(self) -> None:
        """Create the folder and its parents if they do not exist."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def claim(self) -> Callable[[], None]:
        """Check that the path is unused and return a callback that deletes it recursively.

        This is the only way to delete files, so a job cannot delete data that it did not create.
        """
        file_system, path = self._resolve()
        if file_system.exists(path):
            raise FileExistsError(self.path)

        def cleanup() -> None:
            file_system.cancelDeleteOnExit(path)
            file_system.delete(path, True)

        return cleanup

    def make_temporary(self) -> Callable[[], None]:
        """Create a temporary folder that is deleted when the Spark application exits.

        The path must not already exist. Returns a callback that deletes the folder earlier.
        """
        cleanup = self.claim()
        file_system, path = self._resolve()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        return cleanup

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


@dataclass(frozen=True)
class VersionStore:
    """Numbered version folders under `root`. Concurrent writers are not supported.

    Versions are never overwritten. Each write goes to a new subfolder and is then committed, so a
    failed attempt only consumes a version number.
    """

    root: Folder

    def current(self) -> Folder | None:
        """Return the latest committed version, or None if there is none."""
        return next(
            (folder for _, folder in self._newest_first() if folder.is_committed()),
            None,
        )

    def unfinished(self) -> Folder | None:
        """Return the latest version if it is uncommitted, otherwise None."""
        versions = self._newest_first()
        return (
            versions[0][1] if versions and not versions[0][1].is_committed() else None
        )

    def before(self, version: Folder) -> list[Folder]:
        """Return all versions older than `version`, committed or not, newest first."""
        folders = [folder for _, folder in self._newest_first()]
        return folders[folders.index(version) + 1 :]

    def following(self, suffix: str = "") -> Folder:
        """Return the folder for the next version without creating it."""
        versions = self._newest_first()
        next_number = versions[0][0] + 1 if versions else 1
        return self.root / f"v{next_number:06d}{suffix}"

    def _newest_first(self) -> list[tuple[int, Folder]]:
        versions = []
        for name in self.root.names():
            match = _VERSION_NAME.fullmatch(name)
            if match is None:
                raise OSError(
                    f"{self.root.path} holds {name}, which is not a version folder"
                )
            versions.append((int(match[1]), self.root / name))
        return sorted(versions, key=lambda version: version[0], reverse=True)
