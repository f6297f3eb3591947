"""File listing and small control file I/O on any Hadoop-compatible file system.

Table data goes through Spark's readers and writers, never through this module.
"""

import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

# Folders this application created via ``new_path``, tracked across renames.
_CREATED_FOLDERS: set[str] = set()


@dataclass(frozen=True)
class FileInfo:
    name: str
    path: str
    size: int
    is_folder: bool

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers skip this entry, e.g. ``_SUCCESS`` and checksum files."""
        return self.name.startswith(("_", "."))


class FileSystem:
    """Minimal wrapper around the Hadoop FileSystem API. Never overwrites an existing file."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def _absolute(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).isDirectory()

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def _entries(self, folder: str) -> Iterator[FileInfo]:
        fs, hadoop_path = self._locate(folder)
        if fs.exists(hadoop_path):
            for status in fs.listStatus(hadoop_path):
                path = status.getPath().toString()
                name = path.rpartition("/")[2]
                yield FileInfo(name, path, status.getLen(), status.isDirectory())

    def children(self, folder: str) -> list[FileInfo]:
        """Return a folder's entries sorted by name, or an empty list if it does not exist."""
        return sorted(self._entries(folder), key=lambda entry: entry.name)

    def any_data_file(self, folder: str) -> str | None:
        """Return the path of the first non-empty data file found in a folder, or ``None``."""
        files = (
            f
            for f in self._entries(folder)
            if f.size and not (f.is_hidden or f.is_folder)
        )
        return next((file.path for file in files), None)

    def last_match(self, folder: str, pattern: str) -> str | None:
        """Return the last glob match in sort order, without fetching the others from the JVM."""
        fs, hadoop_path = self._locate(f"{escape_glob_path(folder)}/{pattern}")
        matches = fs.globStatus(hadoop_path)
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a subfolder that is deleted on application exit. ``parent`` is left in place."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return path

    def release_temporary_folder(self, path: str) -> None:
        """Delete a folder from ``make_temporary_folder`` immediately. Rejects any other path."""
        fs, hadoop_path = self._locate(path)
        if not fs.cancelDeleteOnExit(hadoop_path):
            raise ValueError(f"not a temporary folder of this application: {path}")
        fs.delete(hadoop_path, True)

    def new_path(self, parent: str, prefix: str) -> str:
        """Generate a unique folder path and register it as owned by this application."""
        path = f"{parent}/{prefix}-{unique_name()}"
        _CREATED_FOLDERS.add(self._absolute(path))
        return path

    def own_folders(self, root: str) -> list[str]:
        """List the folders under ``root`` that this application created via ``new_path``."""
        prefix = f"{self._absolute(root)}/"
        return sorted(
            path for path in _CREATED_FOLDERS.copy() if path.startswith(prefix)
        )

    def remove_own_folder(self, path: str) -> int:
        """Delete one of ``own_folders`` and return its size in bytes. Rejects any other path."""
        if path not in _CREATED_FOLDERS:
            raise ValueError(f"not a folder that this application has made: {path}")
        fs, hadoop_path = self._locate(path)
        size = fs.getContentSummary(hadoop_path).getLength()
        fs.delete(hadoop_path, True)
        _CREATED_FOLDERS.difference_update([path, *self.own_folders(path)])
        return size

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, creating the target's parent folders if needed."""
        fs, hadoop_path = self._locate(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path_class(source), hadoop_path):
            raise OSError(f"could not rename {source} to {target}")
        absolute_source = self._absolute(source)
        if _CREATED_FOLDERS & {absolute_source, absolute_source.rpartition("/")[0]}:
            _CREATED_FOLDERS.discard(absolute_source)
            _CREATED_FOLDERS.add(self._absolute(target))

    def first_line(self, path: str) -> str:
        """Read only the first line of a UTF-8 file, stripping the BOM and line terminator."""
        fs, hadoop_path = self._locate(path)
        reader = getattr(self._jvm, "org.apache.hadoop.util.LineReader")(
            fs.open(hadoop_path)
        )
        try:
            line = getattr(self._jvm, "org.apache.hadoop.io.Text")()
            reader.readLine(line)
            return line.copyBytes().decode("utf-8-sig")
        finally:
            reader.close()

    def count_filled_lines(self, path: str) -> int:
        """Count lines that contain a non-space character, reading the file in 1 MiB chunks."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        count = 0
        last_byte = b"\n"
        try:
            while chunk := stream.readNBytes(1 << 20):
                text = last_byte + bytes(chunk).replace(b" ", b"")
                count, last_byte = (
                    count + len(re.findall(rb"[\r\n][^\r\n]", text)),
                    text[-1:],
                )
            return count
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return stream.readAllBytes().decode("utf-8-sig")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a new UTF-8 file, creating parent folders if needed."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def read_json(self, path: str) -> Any:
        return json.loads(self.read_text(path))

    def write_json(self, path: str, content: Any) -> None:
        self.write_text(
            path, json.dumps(content, indent=2, ensure_ascii=False, default=str)
        )


def unique_name() -> str:
    """Generate a unique file or folder name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def safe_join_path(root: str, relative_path: str) -> str:
    """Join an untrusted relative path to ``root``, rejecting path traversal."""
    if any(segment in ("", ".", "..") for segment in relative_path.split("/")):
        raise ValueError(f"not a relative file path: {relative_path!r}")
    return f"{root}/{relative_path}"
