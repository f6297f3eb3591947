"""The five dimensions of the star schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    date_format,
    dayofmonth,
    explode,
    isnotnull,
    lit,
    month,
    quarter,
    sequence,
    weekday,
    when,
    year,
)

from forecourt.functions.dates import is_weekend
from forecourt.functions.keys import date_key, surrogate_key
from forecourt.functions.money import to_major_units
from forecourt.functions.text import full_name
from forecourt.settings import Settings


def dim_customer(customers: DataFrame) -> DataFrame:
    """Build the customer dimension.

    Customers with the same name remain separate rows. ``is_active`` is null if the status is null.
    """
    return customers.select(
        surrogate_key("customer_id").alias("customer_key"),
        "customer_id",
        "first_name",
        "last_name",
        "customer_status",
        full_name().alias("full_name"),
        (col("customer_status") == "active").alias("is_active"),
    )


def product_category(settings: Settings) -> Column:
    """Map product type to category. Null and non-maintenance types are convenience items."""
    is_maintenance = col("product_type").isin(*settings.maintenance_products)
    return when(is_maintenance, "Car Maintenance").otherwise("Convenience Items")


def dim_product(products: DataFrame, settings: Settings) -> DataFrame:
    """Build the product dimension, with categories and prices in major currency units."""
    return products.select(
        surrogate_key("product_id").alias("product_key"),
        "product_id",
        "product_type",
        to_major_units(col("price")).alias("price"),
        product_category(settings).alias("category"),
    )


def dim_trailer(trailers: DataFrame) -> DataFrame:
    """Build the trailer dimension.

    Trailers without a registry number are excluded, but can still be rented and billed.
    """
    return trailers.filter(isnotnull("registry_number")).select(
        surrogate_key("trailer_id").alias("trailer_key"),
        "trailer_id",
        col("registry_number").cast("string"),
        "trailer_status",
        (col("trailer_status") == "available").alias("is_available"),
    )


def dim_fuel(fuel: DataFrame) -> DataFrame:
    """Build the fuel dimension.

    The grain is one row per sale, not per fuel type, so it is nearly as large as the fact table.
    """
    return fuel.select(
        surrogate_key("fuel_id").alias("fuel_key"),
        "fuel_id",
        "fuel_type",
        to_major_units(col("fuel_price")).alias("price_per_liter"),
    )


def calendar_days(as_of: Column, settings: Settings) -> Column:
    """Generate one ``full_date`` row per day in the calendar range around ``as_of``."""
    start_date = add_months(as_of, -12 * settings.calendar_years_back)
    end_date = date_add(as_of, settings.calendar_days_ahead)
    return explode(sequence(start_date, end_date)).alias("full_date")


def with_calendar_attributes(days: DataFrame) -> DataFrame:
    """Derive calendar attributes from ``full_date``, placing the other columns of ``days`` last."""
    day = col("full_date")
    return days.select(
        date_key("full_date").alias("date_key"),
        day,
        dayofmonth(day).alias("day"),
        month(day).alias("month"),
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        weekday(day).alias("day_of_week"),
        date_format(day, "EEEE").alias("day_name"),
        date_format(day, "MMMM").alias("month_name"),
        is_weekend(day).alias("is_weekend"),
        *[column for column in days.columns if column != "full_date"],
    )


def dim_date(spark: SparkSession, settings: Settings) -> DataFrame:
    """Build the date dimension for the calendar range around ``settings.as_of``."""
    single_row = spark.range(1, numPartitions=1)
    return with_calendar_attributes(
        single_row.select(calendar_days(lit(settings.as_of), settings))
    )


def missing_calendar_days(
    existing_dates: DataFrame, runs: DataFrame, settings: Settings
) -> DataFrame:
    """Return the calendar rows required by ``runs.as_of`` but missing from ``existing_dates``.

    ``added_on`` is the earliest run that requires the date, so backfilling several runs at once
    gives the same rows as processing them sequentially.
    """
    dates_by_run = runs.select(calendar_days(col("as_of"), settings), "as_of")
    required_dates = dates_by_run.groupBy("full_date").agg(
        F.min("as_of").alias("added_on")
    )
    return with_calendar_attributes(
        required_dates.join(existing_dates, "full_date", "left_anti")
    )
