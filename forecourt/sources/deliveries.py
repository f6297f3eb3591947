"""Readers for CSV deliveries at ``<root>/<YYYY_MM>/<entity>.csv``.

A delivered file is either a single file or a folder of part files that share a header. Entity data
is read on the executors. The driver only reads listings, headers and unexpected files that Spark
would misread.
"""

import csv
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    lit,
    regexp_replace,
    size,
    substring_index,
    trim,
)

from forecourt.entities import ENTITIES, PERIOD, Entity
from forecourt.errors import MissingDeliveryError, is_read_failure
from forecourt.operators.joins import union_all
from forecourt.periods import is_period
from forecourt.sources.csv_format import QUOTING
from forecourt.sources.files import FileInfo, FileSystem, escape_glob_path
from forecourt.sources.tables import UNLIMITED_FILE_AGE_OPTIONS, create_local_df

FILE_CHECK_SCHEMA = (
    "period string, file_name string, status string, data_lines bigint,"
    " missing_columns string, extra_columns string"
)

_VISIBLE_CHAR_PATTERN = r"[^\x00-\x20]"

# File names that Spark's readers skip or treat as compressed. No entity file name matches.
_SPECIAL_FILE_NAME_PATTERN = re.compile(
    r"^[_.]|\.(_COPYING_|bz2|deflate|gz|gzip|lz4|snappy|zstd?)$", re.I
)


@dataclass(frozen=True)
class DeliveredFile:
    """Delivered file metadata. If set, ``problem`` is ``missing``, ``empty`` or ``unreadable``."""

    period: str
    name: str
    problem: str | None = None
    path: str | None = None
    header: tuple[str, ...] = ()


def _part_file_path() -> Column:
    return col("_metadata.file_path").alias("part")


def _folder_name(path_column: str, entity: Entity) -> Column:
    """Extract the entity file's parent folder name from its path or a part file's path."""
    path_suffix = concat(substring_index(path_column, "/", -3), lit("/"))
    parent_path = substring_index(path_suffix, f"/{entity.file_name}/", 1)
    return substring_index(parent_path, "/", -1)


class Deliveries:
    """Landing zone for the monthly deliveries."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._files = FileSystem(spark)

    def periods(self) -> list[str]:
        """List the periods that have at least one file, oldest first."""
        if not self._files.exists(self.root):
            raise MissingDeliveryError(f"no deliveries: {self.root} does not exist")
        return [
            folder.name
            for folder in self._files.children(self.root)
            if folder.is_folder
            and is_period(folder.name)
            and self._files.children(folder.path)
        ]

    def files(self, period: str) -> dict[str, DeliveredFile]:
        """Return a period's files keyed by exact name, always including the five entity files."""
        folder = f"{self.root}/{period}"
        if not self._files.exists(folder):
            raise MissingDeliveryError(
                f"no delivery for {period}: {folder} does not exist"
            )
        expected = {
            e.file_name: DeliveredFile(period, e.file_name, "missing") for e in ENTITIES
        }
        return expected | {
            f.name: self._inspect(period, f) for f in self._files.children(folder)
        }

    def read(
        self, entity: Entity, files: Iterable[DeliveredFile], multiline: bool = False
    ) -> DataFrame:
        """Read an entity's records as strings, mapping columns by each file's header.

        Returns ``period``, the business columns, ``source_file`` and ``fields`` (the raw record in
        source column order, for quarantine). Files with a ``problem`` are skipped. Files with the
        same header share a scan, so the query plan does not grow with the number of periods.
        """
        by_header = defaultdict(list)
        for file in files:
            if not file.problem:
                by_header[file.header].append(file)
        if by_header:
            return union_all(
                self._bind(entity, group, multiline) for group in by_header.values()
            )
        ddl = ", ".join(
            f"{name} string" for name in (PERIOD, *entity.columns, "source_file")
        )
        return create_local_df(self.spark, [], f"{ddl}, fields array<string>")

    def arrivals(self, entity: Entity) -> DataFrame:
        """Stream the folder names of the entity's incoming files without opening the files."""
        return (
            self.spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .options(**UNLIMITED_FILE_AGE_OPTIONS)
            .load(f"{escape_glob_path(self.root)}/*/{entity.file_name}")
            .select(_folder_name("path", entity).alias("folder"))
        )

    def read_through(self, file: DeliveredFile) -> DeliveredFile:
        """Scan the whole file and return it unchanged, or marked ``unreadable`` on read failure."""
        try:
            self._count_lines([file])
        except Exception as error:
            if not is_read_failure(error):
                raise
            return DeliveredFile(file.period, file.name, "unreadable")
        return file

    def check(self) -> DataFrame:
        """Report status and schema drift for each expected or unexpected file in every period."""
        files = [
            file for period in self.periods() for file in self.files(period).values()
        ]
        try:
            line_counts = self._count_lines(files)
        except Exception as error:
            if not is_read_failure(error):
                raise
            files = [self.read_through(file) for file in files]
            line_counts = self._count_lines(files)
        return create_local_df(
            self.spark,
            [_build_file_check_row(f, line_counts[f]) for f in files],
            FILE_CHECK_SCHEMA,
        )

    def _inspect(self, period: str, file: FileInfo) -> DeliveredFile:
        part_path = (
            self._files.any_data_file(file.path) if file.is_folder else file.path
        )
        if part_path is None or not (file.is_folder or file.size):
            return DeliveredFile(period, file.name, "empty")
        try:
            line = self._files.first_line(part_path)
            header = next(csv.reader([line])) if line.strip(" ") else []
        except (Py4JJavaError, UnicodeDecodeError, csv.Error):
            return DeliveredFile(period, file.name, "unreadable")
        if header and not re.search(_VISIBLE_CHAR_PATTERN, line):
            return DeliveredFile(period, file.name, "unreadable")
        return DeliveredFile(period, file.name, None, file.path, tuple(header))

    def _lines(self, files: Iterable[DeliveredFile]) -> DataFrame:
        """Read lines as ``value`` with their ``part`` path, skipping empty and space-only lines."""
        paths = [escape_glob_path(file.path) for file in files]
        lines_df = self.spark.read.text(paths, recursiveFileLookup=True)
        return lines_df.select("value", _part_file_path()).filter(trim("value") != "")

    def _records(
        self, files: Sequence[DeliveredFile], fields: list, multiline: bool
    ) -> DataFrame:
        """Parse files that share a header into the string columns ``fields`` and a ``part`` path.

        Spark drops blank lines itself, so the header option must be off if the first line is blank.
        """
        records_df = self.spark.read.csv(
            [escape_glob_path(file.path) for file in files],
            schema=", ".join(f"{field} string" for field in fields),
            header=bool(files[0].header),
            multiLine=multiline,
            recursiveFileLookup=True,
            **QUOTING,
        ).select("*", _part_file_path())
        if multiline:
            # In multiline mode, Spark parses a space-only line as a single-field record.
            has_single_field = size(array_compact(array(fields))) == 1
            return records_df.filter(
                ~(trim(fields[0]).eqNullSafe("") & has_single_field)
            )
        # Single-line mode drops non-blank lines of only tabs or control characters; restore them.
        control_lines_df = self._lines(files).filter(
            ~col("value").rlike(_VISIBLE_CHAR_PATTERN)
        )
        return union_all(
            [records_df, control_lines_df.withColumnRenamed("value", fields[0])]
        )

    def _bind(
        self, entity: Entity, files: Sequence[DeliveredFile], multiline: bool
    ) -> DataFrame:
        """Map positional fields to entity columns for files that share a header."""
        header = files[0].header
        fields = [f"field_{index}" for index in range(len(header) or 1)]
        columns_by_name = {name: col(field) for name, field in zip(header, fields)}
        null_string = lit(None).cast("string")
        return self._records(files, fields, multiline).select(
            _folder_name("part", entity).alias(PERIOD),
            *[
                columns_by_name.get(name, null_string).alias(name)
                for name in entity.columns
            ],
            lit(entity.file_name).alias("source_file"),
            array(fields).alias("fields"),
        )

    def _count_lines(self, files: Sequence[DeliveredFile]) -> Counter[DeliveredFile]:
        """Count non-blank lines, excluding headers. Only one row per file is collected."""
        counts: Counter[DeliveredFile] = Counter()
        files_to_scan = {}
        for file in (file for file in files if not file.problem):
            if _SPECIAL_FILE_NAME_PATTERN.search(
                file.name
            ) and not self._files.is_folder(file.path):
                counts[file] = self._files.count_filled_lines(file.path) - bool(
                    file.header
                )
            else:
                files_to_scan[f"{file.period}/{file.name}"] = file
        if files_to_scan:
            depth = urlsplit(self._files.uri(f"{self.root}/period/file")).path.count(
                "/"
            )
            path = regexp_replace("part", "^[^:/]+:(//[^/]*)?", "")
            relative_path = substring_index(
                substring_index(path, "/", depth + 1), "/", -2
            )
            part_counts_df = self._lines(files_to_scan.values()).groupBy("part").count()
            file_counts_df = part_counts_df.groupBy(relative_path).agg(
                F.sum("count"), count("*")
            )
            for encoded_path, line_count, part_count in file_counts_df.collect():
                file = files_to_scan[unquote(encoded_path)]
                counts[file] = line_count - part_count * bool(file.header)
        return counts


def _build_file_check_row(file: DeliveredFile, line_count: int) -> tuple:
    """Build the ``FILE_CHECK_SCHEMA`` row for a file."""
    entity = next(
        (entity for entity in ENTITIES if entity.file_name == file.name), None
    )
    if entity is None:
        return file.period, file.name, "unknown", line_count, None, None
    if file.problem:
        return file.period, file.name, file.problem, line_count, None, None
    missing = ",".join(name for name in entity.columns if name not in file.header)
    extra = ",".join(name for name in file.header if name not in entity.columns)
    return (
        file.period,
        file.name,
        "ready" if line_count else "no_rows",
        line_count,
        missing,
        extra,
    )
