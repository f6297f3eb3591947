"""CSV dialect for archives and extracts: UTF-8, header row, RFC 4180 quoting, no trimming."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.files import escape_glob_path

# Quotes are escaped by doubling. Without charToEscapeQuoteEscaping, the parser drops NUL
# characters inside quoted fields.
QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_DIALECT = {
    **QUOTING,
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each file), so cap their size.
MAX_RECORDS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV part files to a new folder, each with a header row."""
    writer = df.write.options(maxRecordsPerFile=MAX_RECORDS_PER_FILE, **_DIALECT)
    writer.partitionBy(list(partition_by)).csv(path)


def read_csv(spark: SparkSession, folders: Sequence[str], schema: str) -> DataFrame:
    """Read ``write_csv`` output. Empty strings become null; malformed records fail the read."""
    reader = spark.read.options(multiLine=True, mode="FAILFAST", **_DIALECT)
    return reader.schema(schema).csv([escape_glob_path(folder) for folder in folders])
