"""Parse raw text fields into their schema types and flag rows that fail to parse."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from forecourt.entities import Entity, get_scope_columns
from forecourt.functions.rules import REASON, first_failed_rule
from forecourt.functions.text import parse_field

ERROR_DETAIL_COLUMNS = ("column_name", "bad_value", "bad_fields", "fields")


def parse_records(entity: Entity, records: DataFrame) -> DataFrame:
    """Return typed rows, setting ``reason`` where a non-empty field fails to parse.

    Rejected rows also populate ``ERROR_DETAIL_COLUMNS``: the first failing column, its raw value,
    the number of failing columns, and all raw fields. A malformed row never affects other rows.
    """
    column_types = {
        name: dtype for name, dtype in entity.types.items() if dtype != "string"
    }
    typed_names = {name: f"typed_{name}" for name in column_types}
    parse_failures = {
        name: isnotnull(name) & isnull(typed_names[name]) for name in column_types
    }
    error_details = {
        REASON: lit("bad_type"),
        "column_name": col("column_name"),
        "bad_value": coalesce(
            *[when(parse_failures[name], col(name)) for name in column_types]
        ),
        "bad_fields": sum(failure.cast("int") for failure in parse_failures.values()),
        "fields": col("fields"),
    }
    is_rejected = isnotnull("column_name")
    return (
        records.withColumns(
            {
                typed_names[name]: parse_field(name, dtype)
                for name, dtype in column_types.items()
            }
        )
        .withColumn("column_name", first_failed_rule(parse_failures))
        .select(
            *get_scope_columns(records),
            *[
                col(typed_names[name]).alias(name) if name in typed_names else name
                for name in entity.columns
            ],
            "source_file",
            *[
                when(is_rejected, value).alias(name)
                for name, value in error_details.items()
            ],
        )
    )
