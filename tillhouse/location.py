"""Paths on any file system accessible to the Spark session: local, HDFS or an object store."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

# Characters that Spark's CSV reader trims when checking whether a line is blank.
_CONTROL_AND_SPACE_CHARS = "".join(map(chr, range(ord(" ") + 1)))
# Paths generated by `Location.claim_name` in this process.
_claimed_paths: set[str] = set()


def normalize_path(uri: str) -> str:
    """Return the canonical form of a URI, since Spark reports the same file with inconsistent escaping."""
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}"


def escape_glob(path: str) -> str:
    """Escape a path for Spark's readers, which treat every path as a glob."""
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", path)


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip files with this name."""
    return name.startswith(("_", "."))


class FileFingerprint(NamedTuple):
    """Metadata used to detect changes to a file without reading it."""

    size: int
    modified_ms: int


class DirectoryEntry(NamedTuple):
    """An entry in a directory listing."""

    name: str
    is_folder: bool
    footprint: FileFingerprint


@dataclass(frozen=True)
class Location:
    """A file or directory. Handles only listings, headers and small control files, never data rows."""

    spark: SparkSession = field(repr=False)
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @cached_property
    def absolute(self) -> str:
        """The fully qualified URI, normalized with `normalize_path`."""
        return normalize_path(
            self._file_system.makeQualified(self._hadoop_path).toUri().toString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._file_system.isDirectory(self._hadoop_path)

    def entries(self) -> list[DirectoryEntry]:
        """Return this directory's direct children sorted by name, or an empty list if it does not exist."""
        statuses = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else []
        )
        return sorted(
            DirectoryEntry(
                status.getPath().getName(),
                status.isDirectory(),
                _get_fingerprint(status),
            )
            for status in statuses
        )

    def names(self) -> list[str]:
        """Return the sorted names of this directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )

    def data_names(self) -> list[str]:
        """Return `names`, excluding the hidden entries that Spark's readers skip."""
        return [name for name in self.names() if not is_hidden(name)]

    def is_partitioned(self) -> bool:
        """Return whether this directory uses Hive-style `column=value` partitioning."""
        return any("=" in name for name in self.names() if name != self.name)

    def footprint(self) -> FileFingerprint:
        return _get_fingerprint(self._file_system.getFileStatus(self._hadoop_path))

    def total_size(self) -> tuple[int, int]:
        """Return the number of files at or under this path and their total size in bytes."""
        summary = self._file_system.getContentSummary(self._hadoop_path)
        return summary.getFileCount(), summary.getLength()

    def first_data_file(self) -> Location | None:
        """Return the first non-empty, non-hidden file at or directly under this path, if any."""
        for status in self._file_system.listStatus(self._hadoop_path):
            path = status.getPath()
            if status.isFile() and status.getLen() and not is_hidden(path.getName()):
                return Location(self.spark, path.toString())
        return None

    def first_line(self) -> str:
        """Return the first non-blank line as UTF-8 text without a byte-order mark. The rest is not read."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            reader = self._java("java.io.BufferedReader")(
                self._java("java.io.InputStreamReader")(stream, "UTF-8")
            )
            lines = chain(
                [(reader.readLine() or "").removeprefix("\N{BYTE ORDER MARK}")],
                iter(reader.readLine, None),
            )
            return next(
                (line for line in lines if line.strip(_CONTROL_AND_SPACE_CHARS)), ""
            )
        finally:
            stream.close()

    def publish(self, name: str, line: str) -> None:
        """Atomically create a one-line file in this directory, so readers never see a partial write."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        temp_file.create(line.encode())
        temp_file.move_to(self / name)

    def create(self, content: bytes) -> None:
        """Write a small new file. Fails if the file already exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename this file or directory. Fails if the target already exists."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self} to {target}")

    def claim_name(self, prefix: str) -> Location:
        """Generate a unique output path in this directory and register it as owned by this application."""
        location = self / f"{prefix}-{uuid.uuid4().hex}"
        _claimed_paths.add(location.path)
        return location

    def remove_if_claimed(self) -> bool:
        """Delete this directory if this application registered it via `claim_name`. Return whether it was deleted."""
        return self.path in _claimed_paths and self._file_system.delete(
            self._hadoop_path, True
        )

    def temporary_folder(self, prefix: str) -> Location:
        """Create a temporary subdirectory that is deleted when the Spark application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        self._file_system.mkdirs(temp_dir._hadoop_path)
        self._file_system.deleteOnExit(temp_dir._hadoop_path)
        return temp_dir

    @contextmanager
    def folder_for_block(self, prefix: str) -> Iterator[Location]:
        """Yield a temporary subdirectory that is deleted when the `with` block exits."""
        temp_dir = self.temporary_folder(prefix)
        try:
            yield temp_dir
        finally:
            self._file_system.delete(temp_dir._hadoop_path, True)

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)


def _get_fingerprint(status) -> FileFingerprint:
    return FileFingerprint(status.getLen(), status.getModificationTime())
