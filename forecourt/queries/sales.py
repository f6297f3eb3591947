"""Sales, stock and fleet reports."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.entities import PRODUCTS, TRAILERS
from forecourt.operators import baskets, inventory, sales
from forecourt.operators.dimensions import dim_date
from forecourt.queries.inputs import DEFAULT_SETTINGS, StagedWarehouse
from forecourt.settings import Settings


def monthly_fuel_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return monthly litres, revenue and price per fuel type, with MoM and YoY comparisons."""
    return sales.monthly_fuel_revenue(StagedWarehouse(spark, data_dir, settings).facts)


def sales_cube(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a cube of fuel, shop and trailer revenue by quarter, fuel type and category."""
    return sales.sales_cube(StagedWarehouse(spark, data_dir, settings).facts, settings)


def weekday_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return average daily revenue by year and weekday, including days without sales."""
    facts_df = StagedWarehouse(spark, data_dir, settings).facts
    return sales.weekday_sales(facts_df, dim_date(spark, settings), settings)


def order_status_mix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count monthly orders by order status and customer status, with the cancellation rate."""
    return sales.order_status_mix(StagedWarehouse(spark, data_dir, settings).facts)


def top_products_by_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top three products by revenue per month and category, including ties."""
    return sales.top_products_by_month(
        StagedWarehouse(spark, data_dir, settings).facts, settings
    )


def fuel_product_affinity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure which product types are bought with each fuel type more often than expected."""
    return baskets.fuel_product_affinity(
        StagedWarehouse(spark, data_dir, settings).facts
    )


def frequent_product_sets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find frequent itemsets of product types bought by at least 5% of shop customers."""
    return baskets.frequent_product_sets(
        StagedWarehouse(spark, data_dir, settings).facts
    )


def product_stock_cover(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each product's stock value and days of cover at last month's sales rate."""
    staged = StagedWarehouse(spark, data_dir, settings)
    return inventory.product_stock_cover(
        staged.facts, staged.parents[PRODUCTS], settings
    )


def trailer_occupancy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the share of the trailer fleet rented or booked on each calendar day."""
    trailers_df = StagedWarehouse(spark, data_dir, settings).production(TRAILERS)
    return inventory.trailer_occupancy(trailers_df, dim_date(spark, settings), settings)


def trailer_rental_income(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return rental income and idle time per trailer, for fleet sizing."""
    staged = StagedWarehouse(spark, data_dir, settings)
    return inventory.trailer_rental_income(
        staged.facts, staged.parents[TRAILERS], settings
    )
