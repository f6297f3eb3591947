"""Validation and ingestion of the delivered CSV files."""

from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from forecourt.entities import CUSTOMERS, ENTITIES, ORDERS, PERIOD, Entity
from forecourt.operators.joins import union_all
from forecourt.plans import steps
from forecourt.queries.inputs import DEFAULT_SETTINGS, open_deliveries, open_warehouse
from forecourt.settings import Settings
from forecourt.sources.layers import Layer
from forecourt.sources.tables import create_local_df


def delivery_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, empty and unexpected files, and schema drift in headers, before loading."""
    return open_deliveries(spark, data_dir).check()


def load_staging(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Stage last month's five files and return read, loaded and rejected row counts per file."""
    deliveries = open_deliveries(spark, data_dir, [settings.period])
    results = steps.load(open_warehouse(spark, out_dir), deliveries, settings)
    return create_local_df(
        spark,
        map(astuple, results),
        "entity string, status string, rows_read bigint, rows_loaded bigint, rows_rejected bigint",
    )


def _stage_all_periods(
    spark: SparkSession, data_dir: str, entities: Sequence[Entity], out_dir: str | None
) -> Layer:
    deliveries = open_deliveries(spark, data_dir, entities=entities)
    warehouse = open_warehouse(spark, out_dir)
    steps.load_periods(
        warehouse, deliveries, deliveries.periods(), DEFAULT_SETTINGS, entities
    )
    return warehouse.staging


def ingest_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest typed orders for all periods, quarantining rows that fail type validation."""
    return _stage_all_periods(spark, data_dir, [ORDERS], out_dir).tables()[ORDERS]


def ingest_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest customers for all periods, keeping names verbatim and quarantining invalid IDs."""
    return _stage_all_periods(spark, data_dir, [CUSTOMERS], out_dir).tables()[CUSTOMERS]


def ingest_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return quarantined rows for all periods, each with its first invalid column and value."""
    staging = _stage_all_periods(spark, data_dir, ENTITIES, out_dir)
    return union_all(
        staging.quarantine(entity).select(
            PERIOD, "source_file", "column_name", "bad_value", "bad_fields"
        )
        for entity in ENTITIES
    )
