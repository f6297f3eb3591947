"""Dimension and fact tables of the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from forecourt.entities import CUSTOMERS, FUEL, ORDERS, PRODUCTS, TRAILERS
from forecourt.operators import dimensions
from forecourt.operators.facts import COSTS, FCT_ORDERS_COLUMNS, cost_production_orders
from forecourt.operators.star import build_star, numbered_keys, resolve_keys
from forecourt.plans import steps
from forecourt.plans.upserts import StoredCalendar
from forecourt.plans.warehouse import Warehouse
from forecourt.queries.inputs import (
    DEFAULT_SETTINGS,
    StagedWarehouse,
    open_warehouse,
    output_folder,
)
from forecourt.settings import Settings
from forecourt.sources.tables import read_table


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with surrogate key, full name and active flag."""
    return dimensions.dim_customer(
        StagedWarehouse(spark, data_dir).production(CUSTOMERS)
    )


def dim_product(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the product dimension with surrogate key, price (major currency units) and category."""
    return dimensions.dim_product(
        StagedWarehouse(spark, data_dir, settings).production(PRODUCTS), settings
    )


def dim_trailer(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the trailer dimension with surrogate key and availability.

    Trailers without a registry number are excluded.
    """
    return dimensions.dim_trailer(
        StagedWarehouse(spark, data_dir, settings).production(TRAILERS)
    )


def dim_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fuel sale dimension with surrogate key and price per litre."""
    return dimensions.dim_fuel(StagedWarehouse(spark, data_dir).production(FUEL))


def _arrival_days(spark: SparkSession, data_dir: str) -> DataFrame:
    files_df = read_table(spark, data_dir, "delivery_files")
    return files_df.select(to_date("arrived_at").alias("as_of"))


def dim_date(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Build the date dimension around ``as_of``, or the latest delivery date without settings."""
    if settings is not None:
        return dimensions.dim_date(spark, settings)
    latest_arrival_df = _arrival_days(spark, data_dir).agg(
        F.max("as_of").alias("as_of")
    )
    dates_df = latest_arrival_df.select(
        dimensions.calendar_days(col("as_of"), DEFAULT_SETTINGS)
    )
    return dimensions.with_calendar_attributes(dates_df)


def dim_date_extend(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Extend the stored date dimension to cover a run on each file arrival date, and return it."""
    calendar = StoredCalendar(spark, output_folder(spark, out_dir), settings)
    calendar.extend(_arrival_days(spark, data_dir).distinct())
    return calendar.read()


def surrogate_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Map each natural key to its surrogate key and a 1-based sequence number.

    The sequence number is for tools that require contiguous keys.
    """
    staged = StagedWarehouse(spark, data_dir, settings)
    return numbered_keys(build_star(staged.parents, staged.facts, settings))


def order_costs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute costs for all production orders, even those outside the fact table's date range."""
    staged = StagedWarehouse(spark, data_dir, settings)
    orders_df = cost_production_orders(staged.raw(ORDERS), staged.parents, settings)
    return orders_df.select(*ORDERS.columns, col("amount").alias("fuel_amount"), *COSTS)


def fct_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the order fact table with costs and dimension keys.

    The grain is one row per production order within the date dimension's range.
    """
    return StagedWarehouse(spark, data_dir, settings).facts.select(*FCT_ORDERS_COLUMNS)


def store_star(
    spark: SparkSession, data_dir: str, settings: Settings, out_dir: str | None
) -> Warehouse:
    """Rebuild and write the star schema from the staging tables, and return the warehouse."""
    staged = StagedWarehouse(spark, data_dir, settings)
    warehouse = open_warehouse(spark, out_dir)
    # Materialize the parents, as each feeds the ID check, its dimension and the fact table. Orders
    # are read only once, and the costing joins already drop those that production would reject.
    production = {
        **staged.store_parents(),
        ORDERS: staged.raw(ORDERS).select(ORDERS.columns),
    }
    steps.build_star(warehouse, production, settings)
    return warehouse


def build_star_schema(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the dimension and fact tables, then resolve each stored fact row's foreign keys."""
    warehouse = store_star(spark, data_dir, settings, out_dir)
    return resolve_keys(warehouse.read_star(), warehouse.hot_ids)
