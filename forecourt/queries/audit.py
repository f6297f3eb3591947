"""Audits of dropped rows and lost revenue, and data quality checks on the staged data."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.entities import CUSTOMERS, FUEL, ORDERS, TRAILERS
from forecourt.operators import audit, quality, resends
from forecourt.queries.inputs import DEFAULT_SETTINGS, StagedWarehouse, output_folder
from forecourt.settings import Settings
from forecourt.sources.layers import Layer, quarantine_name
from forecourt.sources.tables import read_staged, read_staging


def load_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each entity's row count at every pipeline stage and the number of rows dropped."""
    return audit.load_audit(read_staging(spark, data_dir), settings)


def rejected_orders(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Quarantine staged orders excluded from the fact table, with the stage and reason."""
    layer = Layer(spark, f"{output_folder(spark, out_dir)}/audit")
    name = quarantine_name(ORDERS)
    rejected = audit.rejected_orders(read_staging(spark, data_dir), settings)
    layer.publish({name: layer.write(name, rejected)})
    return layer.quarantine(ORDERS)


def duplicate_key_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report duplicate ids and affected orders. ``strict_keys`` fails on duplicate parent ids."""
    staged = read_staging(spark, data_dir)
    if settings.strict_keys:
        quality.require_unique_ids(staged)
    return quality.duplicate_keys(staged)


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statuses and fuel types outside the accepted values, which the reports would miss."""
    checked_entities = (CUSTOMERS, FUEL, TRAILERS, ORDERS)
    return quality.domain_violations(read_staging(spark, data_dir, checked_entities))


def text_plate_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the monthly revenue lost by requiring numeric registry numbers."""
    return audit.text_plate_revenue(read_staging(spark, data_dir), settings)


def fuel_sale_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile pumped and billed fuel per type, reporting unbilled and double-billed sales."""
    staged = StagedWarehouse(spark, data_dir, settings)
    return audit.fuel_sale_reconciliation(staged.facts, staged.parents[FUEL])


def fuel_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fuel sales priced more than 20% above or below the monthly median for their type."""
    return quality.fuel_price_outliers(StagedWarehouse(spark, data_dir).cleaned(FUEL))


def late_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order arrival delays and the number of rows that belong to already closed months."""
    return quality.late_order_report(read_staged(spark, data_dir, ORDERS))


def resent_order_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the monthly revenue overstatement from counting every version of a re-sent order."""
    staged = StagedWarehouse(spark, data_dir, settings)
    return resends.resent_order_revenue(staged.raw(ORDERS), staged.parents, settings)


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status transitions of re-sent orders and the average duration of each."""
    return resends.status_transitions(read_staged(spark, data_dir, ORDERS))
