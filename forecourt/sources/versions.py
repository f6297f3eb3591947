"""Atomic replacement of a set of tables.

Overwriting a directory in place destroys the old table before the new one is complete, and cannot
swap several tables at once. Instead, every write goes to a new directory, and a numbered JSON
commit file, written last, lists the current ones. A job that fails before committing has no effect.
"""

import re
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import SparkSession

from forecourt.errors import ConcurrentWriteError
from forecourt.sources.files import FileSystem, unique_name

# Metadata by table name. A non-empty table stores its data directory under ``path``.
Entries = dict[str, dict[str, Any]]

_DATA_FOLDER = re.compile(r"(?P<label>.+)-(?P<stamp>\d{8}T\d{12}-[0-9a-f]{8})")


@dataclass(frozen=True)
class Version:
    """The snapshot recorded by one commit. Version 0 means nothing has been committed yet."""

    number: int = 0
    entries: Entries = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    stamp: str = field(default="", compare=False)


def parse_table_label(path: str) -> str | None:
    """Return the table label from a data directory's name, or None if the name does not match."""
    match = _DATA_FOLDER.fullmatch(PurePosixPath(path).name)
    return match and match["label"]


def _map_entry_paths(entries: Entries, convert: Callable[[str], str]) -> Entries:
    return {
        name: entry | {"path": convert(entry["path"])} if "path" in entry else entry
        for name, entry in entries.items()
    }


class VersionedFolder:
    """Manages data directories under ``<root>/data`` and a commit log under ``<root>/commits``.

    Commits store paths relative to the root, so the whole directory can be copied or moved.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.files = FileSystem(spark)

    def new_path(self, label: str) -> str:
        """Return a new output path, which readers do not see until a commit references it."""
        return self.files.new_path(f"{self.root}/data", label)

    def fixed_path(self, name: str) -> str:
        return f"{self.root}/current/{name}"

    def install(self, staged_path: str, name: str) -> str:
        """Move a fully written directory to ``fixed_path``, for readers that need a stable path.

        The previous contents are kept as a superseded directory. The path is briefly missing
        between the two renames, but it never holds a partial table or a mix of two versions.
        """
        path = self.fixed_path(name)
        if self.files.exists(path):
            self.files.rename(
                path, f"{self.root}/data/{PurePosixPath(name).stem}-{unique_name()}"
            )
        self.files.rename(staged_path, path)
        return path

    def current(self) -> Version:
        latest_commit = self.files.last_match(f"{self.root}/commits", "*.json")
        return self._load(latest_commit) if latest_commit else Version()

    def previous(self) -> Version:
        """Return the version that the latest commit replaced."""
        number = self.current().number - 1
        return self._load(self._commit_path(number)) if number > 0 else Version()

    def commit(self, base_version: Version, entries: Entries, **notes: Any) -> None:
        """Commit ``entries``, failing if another writer has committed since ``base_version``."""
        rel_entries = _map_entry_paths(
            entries, lambda path: path.removeprefix(f"{self.root}/")
        )
        version = Version(base_version.number + 1, rel_entries, notes, unique_name())
        temp_path = f"{self.root}/commits/_{version.stamp}"
        self.files.write_json(temp_path, asdict(version))
        try:
            self.files.rename(temp_path, self._commit_path(version.number))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} changed during this run"
            ) from error

    def copies(self, label: str) -> list[str]:
        """List all data directories of a table, whether or not they are in use."""
        folders = self.files.children(f"{self.root}/data")
        return [
            folder.path for folder in folders if parse_table_label(folder.path) == label
        ]

    def superseded(self) -> list[str]:
        """List unreferenced data directories that predate the latest commit.

        Newer directories are excluded because they may belong to a job that is still running.
        """
        current = self.current()
        versions = (
            [current, self.previous()]
            if current.notes.get("keep_previous")
            else [current]
        )
        entries = [entry for version in versions for entry in version.entries.values()]
        in_use = {
            segment for entry in entries for segment in entry.get("path", "").split("/")
        }
        return [
            folder.path
            for folder in self.files.children(f"{self.root}/data")
            if (match := _DATA_FOLDER.fullmatch(folder.name))
            and match["stamp"] < current.stamp
            and folder.name not in in_use
        ]

    def _commit_path(self, number: int) -> str:
        return f"{self.root}/commits/{number:010d}.json"

    def _load(self, commit_path: str) -> Version:
        version = Version(**self.files.read_json(commit_path))
        entries = _map_entry_paths(version.entries, lambda path: f"{self.root}/{path}")
        return replace(version, entries=entries)
