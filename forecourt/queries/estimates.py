"""Approximate aggregations that are much cheaper to compute than their exact equivalents."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.entities import ORDERS
from forecourt.operators import sketches
from forecourt.queries.inputs import DEFAULT_SETTINGS, StagedWarehouse
from forecourt.settings import Settings
from forecourt.sources.tables import read_staged, read_staging


def approx_monthly_buyers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate distinct buyers per fuel type, for each month and over a six-month window."""
    return sketches.monthly_buyers(StagedWarehouse(spark, data_dir, settings).facts)


def approx_order_value_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the median and upper quantiles of completed order value per year and fuel type."""
    return sketches.order_value_quantiles(
        StagedWarehouse(spark, data_dir, settings).facts
    )


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers with approximately 0.5% or more of all incoming orders."""
    return sketches.frequent_customers(read_staged(spark, data_dir, ORDERS))


def approx_staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and approximate distinct counts for every staged business column."""
    return sketches.staging_profile(read_staging(spark, data_dir))
