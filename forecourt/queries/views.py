"""The six standard views and their variants."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import views
from forecourt.queries.inputs import DEFAULT_SETTINGS, StagedWarehouse
from forecourt.settings import Settings


def top_fuel_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return revenue from completed orders per fuel type, in descending order."""
    return views.top_fuel_revenue(StagedWarehouse(spark, data_dir, settings).facts)


def top_spenders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top five completed orders by value, including ties, with the customer name."""
    staged = StagedWarehouse(spark, data_dir, settings)
    return views.top_spenders(
        staged.store_completed_spend(), staged.dim_customer, settings
    )


def top_spenders_by_customer(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top five customers by total spend on completed orders, including ties."""
    staged = StagedWarehouse(spark, data_dir, settings)
    spend_df = staged.store_completed_spend()
    return views.top_spenders_by_customer(spend_df, staged.dim_customer, settings)


def top_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign loyalty discounts to customers with the top three six-month completed order counts."""
    staged = StagedWarehouse(spark, data_dir, settings)
    return views.top_customers(staged.facts, staged.dim_customer, settings)


def rolling_orders_sum(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each customer's cumulative spend by order date, across all order statuses."""
    staged = StagedWarehouse(spark, data_dir, settings)
    return views.rolling_orders_sum(staged.facts, staged.dim_customer)


def moving_customer_spend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each customer's daily, rolling 30-day and cumulative spend on completed orders."""
    return views.moving_customer_spend(StagedWarehouse(spark, data_dir, settings).facts)


def daily_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the completed order count and revenue per day."""
    return views.daily_sales(StagedWarehouse(spark, data_dir, settings).facts)


def top_weeks_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count days with a completed order per week of month, with the share of the monthly total."""
    return views.top_weeks_orders(StagedWarehouse(spark, data_dir, settings).facts)


def weekly_order_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count completed orders per week of month, with the share of the monthly total."""
    return views.weekly_order_counts(StagedWarehouse(spark, data_dir, settings).facts)


def top_weeks_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum completed order revenue per week of month, with the share of the monthly total."""
    return views.top_weeks_revenue(StagedWarehouse(spark, data_dir, settings).facts)
