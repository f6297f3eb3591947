"""Warehouse layer: a set of Parquet tables that are replaced in a single commit."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, isnotnull
from pyspark.sql.types import StructType

from forecourt.entities import ENTITIES, Entity, Tables
from forecourt.errors import NotBuiltError
from forecourt.functions.rules import REASON
from forecourt.sources.files import escape_glob_path
from forecourt.sources.versions import VersionedFolder

RowCounts = dict[str, int]


@dataclass(frozen=True)
class StoredTable:
    path: str
    schema: str
    rows: int

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(escape_glob_path(self.path))


class Split(NamedTuple):
    """A step's output tables: valid rows, and rejected rows with their ``reason``."""

    kept: StoredTable
    rejected: StoredTable


def schema_to_ddl(schema: StructType, columns: Iterable[str] | None = None) -> str:
    """Return the DDL for ``columns`` (all by default), so reads can skip schema inference."""
    return (
        StructType([schema[name] for name in columns or schema.names])
        .toNullable()
        .toDDL()
    )


def quarantine_name(entity: Entity) -> str:
    return f"{entity.name}_quarantine"


class Layer:
    """Stage tables with ``write`` or ``write_split``, then commit them with ``publish``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = VersionedFolder(spark, root)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> StoredTable:
        """Write a table and count its rows in the same pass.

        There is no shuffle, so each task writes a file to every partition it has rows for.
        ``partition_by`` should therefore use low-cardinality columns, such as calendar month.
        """
        path = self.folder.new_path(name)
        observation = Observation()
        df.observe(observation, count("*").alias("rows")).write.parquet(
            path, partitionBy=list(partition_by), compression="zstd"
        )
        return StoredTable(path, schema_to_ddl(df.schema), observation.get["rows"])

    def write_split(
        self, name: str, df: DataFrame, audit_columns: Sequence[str] = ()
    ) -> Split:
        """Write valid and rejected rows to separate tables in one pass.

        A row is rejected if its ``reason`` is not null. That column and ``audit_columns``
        appear only in the rejected table's schema.
        """
        path = self.folder.new_path(name)
        observation = Observation()
        (
            df.withColumn("rejected", isnotnull(REASON))
            .observe(
                observation, count("*").alias("rows"), count(REASON).alias("rejected")
            )
            .write.parquet(path, partitionBy="rejected")
        )
        counts = observation.get
        data_columns = [
            column for column in df.columns if column not in (REASON, *audit_columns)
        ]
        split = Split(
            StoredTable(
                f"{path}/rejected=false",
                schema_to_ddl(df.schema, data_columns),
                counts["rows"] - counts["rejected"],
            ),
            StoredTable(
                f"{path}/rejected=true", schema_to_ddl(df.schema), counts["rejected"]
            ),
        )
        for table in split:
            if not table.rows:
                self.folder.files.make_folder(table.path)
        return split

    def publish(self, tables: Mapping[str, StoredTable], **metadata: Any) -> RowCounts:
        """Replace the whole layer with ``tables``."""
        entries = {name: asdict(table) for name, table in tables.items()}
        self.folder.commit(self.folder.current(), entries, **metadata)
        return {name: table.rows for name, table in tables.items()}

    def publish_splits(
        self, splits: Mapping[Entity, Split], **metadata: Any
    ) -> RowCounts:
        """Replace the whole layer with each entity's valid and quarantine tables."""
        tables = {}
        for entity, split in splits.items():
            tables |= {entity.name: split.kept, quarantine_name(entity): split.rejected}
        return self.publish(tables, **metadata)

    def notes(self) -> dict[str, Any]:
        return self.folder.current().notes

    def stored(self) -> dict[str, StoredTable]:
        """Return the published tables keyed by name. They all come from the same run."""
        version = self.folder.current()
        if not version.number:
            raise NotBuiltError(f"nothing has been published in {self.folder.root}")
        return {name: StoredTable(**entry) for name, entry in version.entries.items()}

    def tables(self) -> Tables:
        """Read the published entity tables."""
        stored = self.stored()
        return {
            e: stored[e.name].read(self.spark) for e in ENTITIES if e.name in stored
        }

    def quarantine(self, entity: Entity) -> DataFrame:
        """Read the entity's rejected rows from the published run, with their ``reason``."""
        return self.stored()[quarantine_name(entity)].read(self.spark)
