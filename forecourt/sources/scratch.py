"""Temporary storage in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.files import FileSystem, escape_glob_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="forecourt-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared temporary folder that is deleted on application exit."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    return FileSystem(spark).make_temporary_folder(
        checkpoint_dir, f"forecourt-{purpose}"
    )


def _materialize_to_folder(folder: str, rows: DataFrame) -> DataFrame:
    path = f"{folder}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob_path(path))


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back to avoid recomputation.

    Unlike a cache, the copy survives executor loss, truncates the lineage and provides accurate
    size statistics for downstream joins.
    """
    return _materialize_to_folder(scratch_folder(rows.sparkSession, purpose), rows)


@contextmanager
def temporary_copy(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up on context exit so long-running streams leak no files."""
    folder = scratch_folder(rows.sparkSession, purpose)
    try:
        yield _materialize_to_folder(folder, rows)
    finally:
        FileSystem(rows.sparkSession).release_temporary_folder(folder)
