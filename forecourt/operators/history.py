"""Trends across archived periods. The warehouse itself stores only the latest delivery."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag

from forecourt.entities import FUEL, ORDERS, PERIOD, PRODUCTS, Tables
from forecourt.functions.money import AMOUNT_TYPE, TOTAL_TYPE, ratio, total, line_amount
from forecourt.operators.facts import COSTS, completed, with_costs
from forecourt.operators.joins import join_order_parents
from forecourt.settings import Settings


def archived_sales(archived: Tables, settings: Settings) -> DataFrame:
    """Return completed orders from all periods, each costed at its own period's prices."""
    price_tables = {
        entity: archived[entity].drop("load_date") for entity in (FUEL, PRODUCTS)
    }
    return with_costs(
        join_order_parents(completed(archived[ORDERS]), price_tables), settings
    )


def revenue_history(archived: Tables, settings: Settings) -> DataFrame:
    """Aggregate completed order counts and revenue by period, with period-over-period change."""
    period_totals = (
        archived_sales(archived, settings)
        .groupBy(PERIOD)
        .agg(
            count("*").alias("order_count"),
            *[total(cost).alias(cost.replace("_cost", "_revenue")) for cost in COSTS],
        )
    )
    # The unpartitioned window is safe because there is only one row per month.
    prev_revenue = lag("total_revenue").over(Window.orderBy(PERIOD))
    return period_totals.withColumn(
        "revenue_change", (col("total_revenue") - prev_revenue).cast(TOTAL_TYPE)
    )


def fuel_price_history(archived_fuel: DataFrame) -> DataFrame:
    """Compute volume, weighted average price and price change per period and fuel type."""
    litres = F.sum("amount")
    period_totals = archived_fuel.groupBy(PERIOD, "fuel_type").agg(
        count("*").alias("sale_count"),
        litres.alias("litres"),
        ratio(total(line_amount("amount", "fuel_price", TOTAL_TYPE)), litres).alias(
            "price_per_liter"
        ),
    )
    prev_price = lag("price_per_liter").over(
        Window.partitionBy("fuel_type").orderBy(PERIOD)
    )
    return period_totals.withColumn(
        "price_change", (col("price_per_liter") - prev_price).cast(AMOUNT_TYPE)
    )
