"""Shared helpers for operators on document tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct

from forecourt.session import session_settings
from forecourt.sources.files import escape_glob_path
from forecourt.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob_path(f"{data_dir}/{name}.parquet"))


def sanitize_text(column: str = "text") -> Column:
    """Make text safe to decode in Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def row_key() -> Column:
    """Build the key for joining results back to rows: ``doc_id`` and a text hash, ``version``.

    The hash ensures that rows with duplicate or null ids are still evaluated on their own text.
    """
    return struct("doc_id", F.hash("text")).cast("struct<doc_id bigint, version int>")


def row_metadata_struct() -> Column:
    """Pack the row into a struct, with ``text`` blanked, to avoid column name collisions."""
    return struct("*").withField("text", lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet on shared storage and clean up its shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, label)
