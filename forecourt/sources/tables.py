"""Readers for input tables at ``<data_dir>/<name>.parquet``, each a file or a folder of files."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.entities import ENTITIES, ORDERS, Entity, Tables
from forecourt.sources.files import escape_glob_path

SCHEMAS = {
    **{
        f"stg_{entity.name}": f"{entity.schema()}, source_file string"
        for entity in ENTITIES
    },
    "stg_orders": f"{ORDERS.schema()}, source_file string, received_at timestamp_ntz",
    "delivery_files": "file_path string, header_line string, arrived_at timestamp_ntz",
    "delivery_lines": "line_id bigint, file_path string, line_text string",
    "view_scripts": "file_name string, sql_text string",
}

# By default, a file stream ignores files more than a week older than the newest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{escape_glob_path(data_dir)}/{name}.parquet"
    )


def read_staged(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read an entity's staging table, which is typed but not yet cleaned."""
    return read_table(spark, data_dir, f"stg_{entity.name}")


def read_staging(
    spark: SparkSession, data_dir: str, entities: Iterable[Entity] = ENTITIES
) -> Tables:
    return {entity: read_staged(spark, data_dir, entity) for entity in entities}


def stream_staged(
    spark: SparkSession,
    data_dir: str,
    entity: Entity,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an entity's staging table as a streaming file source."""
    name = f"stg_{entity.name}"
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **UNLIMITED_FILE_AGE_OPTIONS
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # File streams require a folder or a glob. Use a glob so single-file tables also work.
    return reader.parquet(f"{escape_glob_path(data_dir)}/{{{name}.parquet}}")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side data, such as per-file metadata.

    Converting via Arrow embeds the rows in the query plan, so reading them needs no Python worker.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
