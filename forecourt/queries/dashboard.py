"""Queries for the dashboard's charts and slicers."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import dashboard, views
from forecourt.periods import shift_months
from forecourt.plans.catalog import ViewCatalog
from forecourt.queries import views as published
from forecourt.queries.inputs import DEFAULT_SETTINGS, StagedWarehouse, open_warehouse
from forecourt.queries.star import store_star
from forecourt.settings import Settings
from forecourt.sources.scratch import materialize


def dash_fuel_revenue(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Return fuel chart data from the ``top_fuel_revenue`` view in the warehouse at ``out_dir``.

    If the warehouse has no star schema yet, it is built from the staging tables first.
    """
    warehouse = open_warehouse(spark, out_dir)
    if warehouse.current_period() is None:
        store_star(spark, data_dir, settings, warehouse.root)
        ViewCatalog(warehouse, settings).publish_standard_views()
    return dashboard.fuel_revenue_chart(
        ViewCatalog(warehouse, settings).view("top_fuel_revenue")
    )


def dash_weekly_orders(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    left_out: Sequence[str] = (),
) -> DataFrame:
    """Count active days by week of month across all months, excluding the weeks in ``left_out``."""
    view = published.top_weeks_orders(spark, data_dir, settings)
    return dashboard.weekly_orders_chart(view, left_out)


def dash_weekly_revenue(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    left_out: Sequence[str] = (),
) -> DataFrame:
    """Return revenue by week of month across all months, excluding the weeks in ``left_out``."""
    view = published.top_weeks_revenue(spark, data_dir, settings)
    return dashboard.weekly_revenue_chart(view, left_out)


def dash_customer_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return cumulative spend curves, one series per customer name."""
    return dashboard.customer_curves(
        published.rolling_orders_sum(spark, data_dir, settings)
    )


def dash_date_slice(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Return cumulative spend from ``first`` to ``last`` (default: the last six full months)."""
    month_start = settings.as_of.replace(day=1)
    view = materialize(published.rolling_orders_sum(spark, data_dir, settings), "spend")
    return dashboard.date_slice(
        view,
        first or shift_months(month_start, -6),
        last or month_start - timedelta(days=1),
    )


def dash_name_options(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the name slicer's options and the number of customers with each name."""
    staged = StagedWarehouse(spark, data_dir, settings)
    return dashboard.name_options(staged.facts, staged.dim_customer)


def dash_name_slice(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return cumulative spend for the top loyalty customers and any others with the same names."""
    staged = StagedWarehouse(spark, data_dir, settings)
    # Two views read the facts, so materialize them to avoid recomputation.
    columns = [
        "customer_id",
        "order_id",
        "order_status",
        "order_date",
        "order_month",
        "total_cost",
    ]
    facts = materialize(staged.facts.select(columns), "facts")
    top_names = views.top_customers(facts, staged.dim_customer, settings).select(
        "customer_name"
    )
    return dashboard.name_slice(
        views.rolling_orders_sum(facts, staged.dim_customer), top_names
    )
