"""The six standard views, plus variants that compute what the view names imply.

Three views keep their legacy behavior because business reporting depends on it:
``top_spenders`` ranks individual orders, ``top_weeks_orders`` counts days, and
``rolling_orders_sum`` is cumulative and includes canceled orders.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, isnull, unix_date

from forecourt.functions.dates import month_label, month_start, week_period
from forecourt.functions.money import TOTAL_TYPE, percentage, tier_discount, total
from forecourt.operators.facts import completed, filter_date_range
from forecourt.operators.joins import join_parent_tables
from forecourt.operators.ranking import top_with_ties
from forecourt.operators.star import Star
from forecourt.session import fits_broadcast
from forecourt.settings import Settings
from forecourt.sources.scratch import materialize


def _with_customer_names(df: DataFrame, dim_customer: DataFrame) -> DataFrame:
    return df.join(dim_customer.select("customer_id", "full_name"), "customer_id")


def top_fuel_revenue(facts: DataFrame) -> DataFrame:
    """Return fuel revenue from completed orders per fuel type, in descending order."""
    return (
        completed(facts)
        .groupBy("fuel_type")
        .agg(total("fuel_cost").alias("total_cost"))
        .orderBy(desc("total_cost"))
    )


def top_spenders(
    facts: DataFrame, dim_customer: DataFrame, settings: Settings
) -> DataFrame:
    """Return the largest individual completed orders with customer names, including ties."""
    orders_df = completed(facts).select(
        "customer_id", col("total_cost").alias("total_spend")
    )
    top_df = top_with_ties(orders_df, "total_spend", settings.top_spender_places)
    # Duplicates of the largest order all tie, so the row count per customer is unbounded.
    names_df = dim_customer.select("customer_id", "full_name")
    if not fits_broadcast(names_df):
        # A non-broadcast join scans for hot keys first. Materialize to avoid ranking twice.
        top_df = materialize(top_df, "largest-orders")
    return join_parent_tables(top_df, {"customer_id": names_df}).select(
        "full_name", "total_spend"
    )


def top_spenders_by_customer(
    facts: DataFrame, dim_customer: DataFrame, settings: Settings
) -> DataFrame:
    """Return the top customers by total spend on completed orders, including ties."""
    spend_df = (
        completed(facts)
        .groupBy("customer_id")
        .agg(count("*").alias("order_count"), total("total_cost").alias("total_spend"))
    )
    top_df = top_with_ties(spend_df, "total_spend", settings.top_spender_places)
    return _with_customer_names(top_df, dim_customer).select(
        "customer_id", "full_name", "order_count", "total_spend", "rnk"
    )


def top_customers(
    facts: DataFrame, dim_customer: DataFrame, settings: Settings
) -> DataFrame:
    """Return the top customers by recent completed order count, with loyalty tier and discount."""
    counts_df = (
        filter_date_range(completed(facts), first=settings.loyalty_start)
        .groupBy("customer_id")
        .agg(count("order_id").alias("order_count"))
    )
    top_df = top_with_ties(
        counts_df, "order_count", len(settings.loyalty_discounts), dense=True
    )
    return _with_customer_names(top_df, dim_customer).select(
        col("full_name").alias("customer_name"),
        "customer_id",
        "order_count",
        "rnk",
        tier_discount("rnk", settings.loyalty_discounts).alias("discount_percentage"),
    )


def daily_customer_spend(facts: DataFrame) -> DataFrame:
    """Aggregate spend by customer and day, which limits even a hot key to one row per day."""
    return facts.groupBy("customer_id", col("order_date").alias("dist_date")).agg(
        total("total_cost").alias("day_spend")
    )


def rolling_orders_sum(facts: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Return each customer's cumulative spend by order date, across all order statuses."""
    # The id separates same-name customers; adding the name enables predicate pushdown on it.
    window = Window.partitionBy("customer_id", "full_name").orderBy("dist_date")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _with_customer_names(daily_customer_spend(facts), dim_customer).select(
        "full_name",
        "dist_date",
        F.sum("day_spend")
        .over(running_window)
        .cast(TOTAL_TYPE)
        .alias("rolling_sum_over_orders"),
    )


def moving_customer_spend(facts: DataFrame, days: int = 30) -> DataFrame:
    """Return daily, trailing ``days``-day and cumulative completed order spend per customer."""
    window = Window.partitionBy("customer_id").orderBy("day_number")
    spend = F.sum("day_spend")
    return (
        daily_customer_spend(completed(facts))
        .withColumn("day_number", unix_date("dist_date"))
        .select(
            "customer_id",
            "dist_date",
            "day_spend",
            spend.over(window.rangeBetween(1 - days, 0))
            .cast(TOTAL_TYPE)
            .alias(f"spend_{days}_days"),
            spend.over(window).cast(TOTAL_TYPE).alias("cumulative_spend"),
        )
    )


def day_totals(facts: DataFrame) -> DataFrame:
    """Pre-aggregate completed orders by day and fuel type, including the maximum order cost.

    ``top_fuel_revenue``, ``daily_sales`` and the weekly views accept the result in place of facts.
    """
    return (
        completed(facts)
        .groupBy("order_status", "order_date", "fuel_type")
        .agg(
            count("order_id").alias("order_count"),
            F.max("total_cost").alias("largest_cost"),
            total("fuel_cost").alias("fuel_cost"),
            total("total_cost").alias("total_cost"),
        )
    )


def daily_sales(facts: DataFrame) -> DataFrame:
    """Return daily completed order counts and revenue. Orders with a null id add revenue only."""
    order_count = (
        count("order_id") if "order_id" in facts.columns else F.sum("order_count")
    )
    return (
        completed(facts)
        .groupBy("order_date")
        .agg(
            order_count.alias("order_count"), total("total_cost").alias("daily_revenue")
        )
        .select(month_start("order_date").alias("month"), "*")
    )


def _aggregate_by_week_of_month(
    daily_df: DataFrame, output_col: str, measure: Column
) -> DataFrame:
    """Aggregate daily rows by week of the month, with each week's share of the monthly total."""
    # With at most one row per day, the input fits in one partition, avoiding further shuffles.
    weekly_df = (
        daily_df.coalesce(1)
        .groupBy(
            month_label("order_date").alias("month"),
            week_period("order_date").alias("week_period"),
        )
        .agg(measure.alias(output_col))
    )
    share = percentage(
        col(output_col), F.sum(output_col).over(Window.partitionBy("month"))
    )
    return weekly_df.withColumn("percentage_of_month", share).orderBy(
        "week_period", "month"
    )


def weekly_revenue(daily_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``daily_sales`` into revenue per week of the month."""
    return _aggregate_by_week_of_month(
        daily_df, "weekly_revenue", total("daily_revenue")
    )


def top_weeks_revenue(facts: DataFrame) -> DataFrame:
    """Return revenue from completed orders per week of the month."""
    return weekly_revenue(daily_sales(facts))


def top_weeks_orders(facts: DataFrame) -> DataFrame:
    """Count the days with at least one completed order per week of the month."""
    return _aggregate_by_week_of_month(daily_sales(facts), "weekly_orders", count("*"))


def weekly_order_counts(facts: DataFrame) -> DataFrame:
    """Count completed orders per week of the month."""
    return _aggregate_by_week_of_month(
        daily_sales(facts), "weekly_orders", F.sum("order_count")
    )


def _get_top_customers(star: Star, settings: Settings) -> DataFrame:
    # customer_id is never null here. Spark infers this filter from the customer join, but for only
    # one of the two ranking passes, which would prevent them from sharing a scan and shuffle.
    facts = star.fct_orders.filter(isnotnull("customer_id"))
    return top_customers(facts, star.dim_customer, settings)


STANDARD_VIEWS: dict[str, Callable[[Star, Settings], DataFrame]] = {
    "rolling_orders_sum": lambda star, _: rolling_orders_sum(
        star.fct_orders, star.dim_customer
    ),
    "top_customers": _get_top_customers,
    "top_fuel_revenue": lambda star, _: top_fuel_revenue(star.fct_orders),
    "top_spenders": lambda star, settings: top_spenders(
        star.fct_orders, star.dim_customer, settings
    ),
    "top_weeks_orders": lambda star, _: top_weeks_orders(star.fct_orders),
    "top_weeks_revenue": lambda star, _: top_weeks_revenue(star.fct_orders),
}

# Standard views that can use precomputed ``day_totals`` to avoid a full scan of the fact table.
VIEWS_ON_TOTALS = (
    "top_fuel_revenue",
    "top_spenders",
    "top_weeks_orders",
    "top_weeks_revenue",
)


def _prefilter_top_orders(
    facts: DataFrame, totals_df: DataFrame, top_n: int
) -> DataFrame:
    """Filter out facts known to rank below the ``top_n`` largest completed orders.

    Each ``largest_cost`` comes from a different order, so the Nth largest is a safe lower bound.
    The filter is pushed down to the scan, where Parquet skips pages below the bound. Orders with
    a null cost are kept because nulls rank first.
    """
    costs_df = totals_df.select("largest_cost").dropna()
    cutoff = costs_df.orderBy(desc("largest_cost")).offset(max(top_n - 1, 0)).first()
    if cutoff is None:
        return facts
    return facts.filter(
        isnull("total_cost") | (col("total_cost") >= cutoff["largest_cost"])
    )


def standard_view(
    name: str, star: Star, settings: Settings, totals_df: DataFrame | None = None
) -> DataFrame:
    """Build a standard view. Pass the facts' materialized ``day_totals`` to scan fewer rows."""
    if totals_df is None or name not in VIEWS_ON_TOTALS:
        facts = star.fct_orders
    elif name == "top_spenders":
        facts = _prefilter_top_orders(
            star.fct_orders, totals_df, settings.top_spender_places
        )
    else:
        facts = totals_df
    return STANDARD_VIEWS[name](replace(star, fct_orders=facts), settings)
