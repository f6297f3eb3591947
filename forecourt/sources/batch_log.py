"""Append-only Parquet table with exactly-once batch writes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from forecourt.sources.files import FileSystem, escape_glob_path
from forecourt.sources.tables import create_local_df


class BatchLog:
    """Stores batches as plain Parquet under ``<root>/rows/batch=<number>``.

    Each batch is written to a temporary folder and then renamed, so appends are atomic and replays
    are idempotent. Like a streaming checkpoint, this requires a file system with atomic renames.

    Args:
        schema: The DDL schema of the rows.
        partition_by: Low-cardinality columns to partition each batch by.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._root = root
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._partition_by = list(partition_by)
        self._files = FileSystem(spark)

    def holds(self, batch_id: int) -> bool:
        return self._files.exists(self._folder_of(batch_id))

    def next_batch(self) -> int:
        folders = [
            f.name
            for f in self._files.children(f"{self._root}/rows")
            if not f.is_hidden
        ]
        return 1 + max(
            (int(name.removeprefix("batch=")) for name in folders), default=-1
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, skipping it if the batch ID has already been written."""
        if self.holds(batch_id):
            return
        temp_dir = self._files.make_temporary_folder(
            f"{self._root}/drafts", f"batch-{batch_id}"
        )
        try:
            writer = df.select(self._columns).write.partitionBy(self._partition_by)
            writer.parquet(f"{temp_dir}/rows")
            self._files.rename(f"{temp_dir}/rows", self._folder_of(batch_id))
        finally:
            self._files.release_temporary_folder(temp_dir)

    def read(self) -> DataFrame:
        """Read a snapshot of all batches. Later appends do not change the result."""
        return self._scan(f"{self._root}/rows").select(self._columns)

    def read_partitions(self, values: Sequence[int], before: int) -> DataFrame:
        """Read the given partitions from batches with an ID less than ``before``.

        ``values`` applies to the first partition column. Other partition folders are not listed.
        """
        root = f"{self._root}/rows"
        value_list = ",".join(map(str, values))
        pattern = f"batch=*/{self._partition_by[0]}={{{value_list}}}"
        if not values or not self._files.last_match(root, pattern):
            return create_local_df(self._spark, [], self._schema)
        reader = self._spark.read.schema(f"{self._schema}, batch bigint").option(
            "basePath", root
        )
        df = reader.parquet(f"{escape_glob_path(root)}/{pattern}")
        return df.filter(col("batch") < before).select(self._columns)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch directly from its folder, so join planning uses only that batch's size."""
        return self._scan(self._folder_of(batch_id)).select(self._columns)

    def _folder_of(self, batch_id: int) -> str:
        return f"{self._root}/rows/batch={batch_id}"

    def _scan(self, folder: str) -> DataFrame:
        schema = f"{self._schema}, batch bigint"
        if not self._files.exists(folder):
            return create_local_df(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(escape_glob_path(folder))
