"""Parquet table with one row per key and exactly-once batch upserts."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, when
from pyspark.sql.types import StructType

from forecourt.sources.files import escape_glob_path
from forecourt.sources.scratch import temporary_copy
from forecourt.sources.tables import create_local_df
from forecourt.sources.versions import Entries, VersionedFolder


def id_range_partition(
    id_column: str, ids_per_range: int = 1 << 20, num_partitions: int = 4096
) -> Column:
    """Assign a partition by ID range, so a batch of recent IDs affects few partitions."""
    return pmod(expr(f"{id_column} div {ids_per_range}"), lit(num_partitions))


class MergedTable:
    """Copy-on-write table where a merge rewrites only the partitions of the incoming keys.

    Batch IDs must increase. The ID is committed together with the new partitions, so replaying
    a batch is a no-op.

    Args:
        schema: The DDL schema of the rows.
        keys: The primary key columns.
        combine: Aggregates that reduce a key's existing and incoming rows to one. Partial
            aggregation runs before the shuffle, so a batch may repeat a key any number of times.
        partition: An integer expression of the keys only, with at most a few thousand values.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        combine: Sequence[Column],
        partition: Column,
    ):
        self.folder = VersionedFolder(spark, root)
        self._spark = spark
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._keys = keys
        self._combine = combine
        self._partition = partition

    def merge(self, changes_df: DataFrame, batch: int) -> None:
        """Upsert a batch, unless it or a later one has already been merged."""
        version = self.folder.current()
        if batch <= version.notes.get("batch", -1):
            return
        batch_col = lit(batch).cast("bigint")
        changes_df = changes_df.select(
            *self._columns,
            batch_col.alias("first_batch"),
            batch_col.alias("last_batch"),
        )
        if version.entries:
            new_entries = self._rewrite_touched(version.entries, changes_df)
        else:
            new_entries = self._write(changes_df)
        self.folder.commit(
            version, version.entries | new_entries, batch=batch, keep_previous=True
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later merges do not change the result."""
        return self._scan(self.folder.current().entries.values()).select(self._columns)

    def read_previous(self) -> DataFrame:
        """Read the snapshot from before the latest merge."""
        return self._scan(self.folder.previous().entries.values()).select(self._columns)

    def read_with_actions(self, since_batch: int) -> DataFrame:
        """Read the table with each row's ``merge_action`` since ``since_batch`` (inclusive)."""
        action = (
            when(col("first_batch") >= since_batch, "inserted")
            .when(col("last_batch") >= since_batch, "updated")
            .otherwise("untouched")
        )
        df = self._scan(self.folder.current().entries.values())
        return df.select(*self._columns, action.alias("merge_action"))

    def _rewrite_touched(self, entries: Entries, changes_df: DataFrame) -> Entries:
        with temporary_copy(changes_df, "changes") as incoming_df:
            partitions = incoming_df.select(self._partition).distinct().collect()
            affected = {f"partition={partition_id}" for (partition_id,) in partitions}
            existing_df = self._scan(
                entries[name] for name in affected & entries.keys()
            )
            return self._write(existing_df.unionByName(incoming_df))

    def _write(self, df: DataFrame) -> Entries:
        """Write one row per key to a new folder and return its partitions keyed by name."""
        path = self.folder.new_path("merge")
        (
            df.groupBy(*self._keys)
            .agg(
                *self._combine,
                F.min("first_batch").alias("first_batch"),
                F.max("last_batch").alias("last_batch"),
            )
            .withColumn("partition", self._partition)
            .hint("rebalance", "partition")
            .write.parquet(path, partitionBy="partition")
        )
        names = [
            folder.name
            for folder in self.folder.files.children(path)
            if not folder.is_hidden
        ]
        return {name: {"path": f"{path}/{name}"} for name in names}

    def _scan(self, partitions: Iterable[dict]) -> DataFrame:
        schema = f"{self._schema}, first_batch bigint, last_batch bigint"
        paths = [escape_glob_path(partition["path"]) for partition in partitions]
        if not paths:
            return create_local_df(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(*paths)
