"""Sales reports by month, weekday, status and product."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    rank,
    when,
)

from forecourt.entities import DOMAINS
from forecourt.functions.dates import month_label, month_number, quarter_label
from forecourt.functions.money import TOTAL_TYPE, percentage, ratio, total
from forecourt.operators.dimensions import product_category
from forecourt.operators.facts import COSTS, completed, filter_date_range
from forecourt.settings import Settings


def monthly_fuel_revenue(facts: DataFrame) -> DataFrame:
    """Aggregate litres, revenue and realised price by month and fuel type.

    Includes the month-over-month and year-over-year change in revenue.
    """
    monthly_df = (
        completed(facts)
        .groupBy("order_month", "fuel_type")
        .agg(F.sum("fuel_amount").alias("litres"), total("fuel_cost").alias("revenue"))
    )
    month_window = Window.partitionBy("fuel_type").orderBy(month_number("order_month"))

    def get_revenue_change(months_ago: int) -> Column:
        prior_revenue = F.max("revenue").over(
            month_window.rangeBetween(-months_ago, -months_ago)
        )
        return (col("revenue") - prior_revenue).cast(TOTAL_TYPE)

    return monthly_df.select(
        month_label("order_month").alias("month"),
        "fuel_type",
        "litres",
        "revenue",
        ratio(col("revenue"), col("litres")).alias("price_per_liter"),
        get_revenue_change(1).alias("month_change"),
        get_revenue_change(12).alias("year_change"),
    )


def sales_cube(facts: DataFrame, settings: Settings) -> DataFrame:
    """Build a cube of completed order revenue by quarter, fuel type and category.

    A null dimension means "all" (a subtotal row). The cube expands each input row into eight
    grouping sets, so the facts are pre-aggregated by month.
    """
    category = when(isnull("product_id"), "No Product").otherwise(
        product_category(settings)
    )
    monthly_df = (
        completed(facts)
        .groupBy("order_month", "fuel_type", category.alias("category"))
        .agg(count("*").alias("orders"), *[total(cost).alias(cost) for cost in COSTS])
        .withColumn("quarter", quarter_label("order_month"))
    )
    return monthly_df.cube("quarter", "fuel_type", "category").agg(
        F.sum("orders").alias("order_count"),
        *[total(cost).alias(cost.replace("_cost", "_revenue")) for cost in COSTS],
    )


def weekday_sales(
    facts: DataFrame, dim_date: DataFrame, settings: Settings
) -> DataFrame:
    """Average daily revenue by year and weekday up to ``as_of``, including days with no sales."""
    daily_df = (
        filter_date_range(completed(facts), last=settings.as_of)
        .groupBy(col("order_date").alias("full_date"))
        .agg(count("*").alias("orders"), total("total_cost").alias("takings"))
    )
    return (
        dim_date.filter(col("full_date") <= settings.as_of)
        .join(daily_df, "full_date", "left")
        .groupBy("year", "day_of_week", "day_name", "is_weekend")
        .agg(
            count("*").alias("calendar_days"),
            coalesce(F.sum("orders"), lit(0)).alias("order_count"),
            total("takings").alias("revenue"),
        )
        .withColumn("revenue_per_day", ratio(col("revenue"), col("calendar_days")))
    )


def order_status_mix(facts: DataFrame) -> DataFrame:
    """Return order counts by status and the cancellation rate, per month and customer status."""
    status = col("order_status")
    valid_statuses = DOMAINS["order_status"]
    counts_df = facts.groupBy("order_month", "customer_status").agg(
        *[count_if(status == value).alias(value) for value in valid_statuses],
        count_if(status.isNull() | ~status.isin(*valid_statuses)).alias("other_status"),
        count("*").alias("order_count"),
    )
    return counts_df.select(
        month_label("order_month").alias("month"),
        *counts_df.columns[1:],
        percentage(col("canceled"), col("order_count")).alias("canceled_percentage"),
    )


def top_products_by_month(
    facts: DataFrame, settings: Settings, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` products by revenue per month and category, including ties.

    Each window partition has one row per product, so its size is bounded by the product catalogue.
    """
    revenue_df = (
        completed(facts)
        .filter(isnotnull("product_id"))
        .groupBy("order_month", "product_id", "product_type")
        .agg(count("*").alias("units"), total("product_cost").alias("revenue"))
        .withColumn("category", product_category(settings))
    )
    rank_window = Window.partitionBy("order_month", "category").orderBy(desc("revenue"))
    return (
        revenue_df.withColumn("rnk", rank().over(rank_window))
        .filter(col("rnk") <= top_n)
        .select(
            month_label("order_month").alias("month"),
            "category",
            "product_id",
            "product_type",
            "units",
            "revenue",
            col("rnk").cast("bigint"),
        )
    )
