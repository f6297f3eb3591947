"""Forecasts, risk scores, segments and recommendations.

Models are backtested: each is trained on historical data only and applied to months whose outcome
is already known by ``as_of``, so its output shows how well it performs.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from forecourt.entities import FUEL
from forecourt.models import demand, recommendations, risk, segments
from forecourt.operators.customers import rfm_metrics
from forecourt.periods import month_before, quarter_before
from forecourt.queries.inputs import DEFAULT_SETTINGS, StagedWarehouse
from forecourt.settings import Settings


def customer_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster customers with purchases into five segments by recency, frequency and spend (RFM)."""
    facts_df = StagedWarehouse(spark, data_dir, settings).facts
    return segments.segment_customers(rfm_metrics(facts_df, settings.as_of))


def fuel_demand_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return last month's forecast and actual daily litres per fuel type."""
    facts_df = StagedWarehouse(spark, data_dir, settings).facts
    return demand.forecast_month(facts_df, month_before(settings.as_of))


def fuel_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity of demand per fuel type, controlling for trend and seasonality."""
    return demand.price_elasticity(StagedWarehouse(spark, data_dir).cleaned(FUEL))


def order_cancel_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict the cancellation probability of this year's orders, training on earlier years."""
    year_start = settings.as_of.replace(month=1, day=1)
    return risk.order_cancel_risk(
        StagedWarehouse(spark, data_dir, settings).facts, year_start, settings
    )


def customer_churn_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict each customer's churn probability as of the day before the last quarter began.

    Churn is defined as making no purchase for 90 days.
    """
    cutoff = quarter_before(settings.as_of) - timedelta(days=1)
    return risk.customer_churn_risk(
        StagedWarehouse(spark, data_dir, settings).facts, cutoff
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recommend five products each shop customer has not purchased, training on earlier years."""
    year_start = settings.as_of.replace(month=1, day=1)
    return recommendations.recommend_products(
        StagedWarehouse(spark, data_dir, settings).facts, year_start
    )
