"""Datasets for the dashboard's four charts and two slicers, each derived from a view."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct

from forecourt.functions.money import total
from forecourt.operators.ranking import with_row_number

RUNNING_TOTAL = "rolling_sum_over_orders"


def _aggregate_bar_chart(
    view: DataFrame, group_col: str, metric_name: str, metric: Column
) -> DataFrame:
    return (
        view.groupBy(group_col)
        .agg(metric.alias(metric_name))
        .orderBy(desc(metric_name))
    )


def _exclude_weeks(view: DataFrame, excluded_weeks: Sequence[str]) -> DataFrame:
    return view.filter(~col("week_period").isin(list(excluded_weeks)))


def fuel_revenue_chart(top_fuel_revenue: DataFrame) -> DataFrame:
    """Sum revenue per fuel type across all months, sorted in descending order."""
    return _aggregate_bar_chart(
        top_fuel_revenue, "fuel_type", "total_cost", total("total_cost")
    )


def weekly_orders_chart(
    top_weeks_orders: DataFrame, excluded_weeks: Sequence[str] = ()
) -> DataFrame:
    """Sum active days per week of the month across all months, omitting ``excluded_weeks``."""
    weeks = _exclude_weeks(top_weeks_orders, excluded_weeks)
    return _aggregate_bar_chart(
        weeks, "week_period", "weekly_orders", F.sum("weekly_orders")
    )


def weekly_revenue_chart(
    top_weeks_revenue: DataFrame, excluded_weeks: Sequence[str] = ()
) -> DataFrame:
    """Sum revenue per week of the month across all months, omitting ``excluded_weeks``."""
    weeks = _exclude_weeks(top_weeks_revenue, excluded_weeks)
    return _aggregate_bar_chart(
        weeks, "week_period", "weekly_revenue", total("weekly_revenue")
    )


def customer_curves(rolling_orders_sum: DataFrame) -> DataFrame:
    """Return one running-total series per customer name.

    The view has no ids, so customers with the same name are summed on dates they share.
    """
    return (
        rolling_orders_sum.groupBy("full_name", "dist_date")
        .agg(total(RUNNING_TOTAL).alias(RUNNING_TOTAL))
        .orderBy("full_name", "dist_date")
    )


def date_slice(
    rolling_orders_sum: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Filter the view to an inclusive date range and add the slicer's bounds.

    Running totals still include earlier spend. The view is read twice, so pass a materialized
    copy if it is expensive to compute.
    """
    bounds = struct(
        F.min("dist_date").alias("slicer_min"), F.max("dist_date").alias("slicer_max")
    )
    return (
        rolling_orders_sum.filter(col("dist_date").between(start_date, end_date))
        .withColumn("bounds", rolling_orders_sum.agg(bounds).scalar())
        .select(*rolling_orders_sum.columns, "bounds.*")
    )


def name_options(facts: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Return the name slicer's options: each buyer name, its sort position and customer count."""
    buyers = facts.select("customer_id").distinct()
    names = (
        dim_customer.join(buyers, "customer_id")
        .groupBy("full_name")
        .agg(count("*").alias("customer_count"))
    )
    return with_row_number(names, "full_name", "list_position")


def name_slice(rolling_orders_sum: DataFrame, names: DataFrame) -> DataFrame:
    """Filter the view to the selected ``names``, given as a single-column DataFrame."""
    return rolling_orders_sum.join(
        names.toDF("full_name").distinct(), "full_name", "left_semi"
    )
