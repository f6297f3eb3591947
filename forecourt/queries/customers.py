"""Customer analytics: loyalty tiers, RFM scores, cohort retention and linked groups."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import components, customers
from forecourt.queries.inputs import DEFAULT_SETTINGS, StagedWarehouse
from forecourt.settings import Settings


def loyalty_tier_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the loyalty ranking as of the start of each month, with the cost of the discounts."""
    return customers.loyalty_tier_history(
        StagedWarehouse(spark, data_dir, settings).facts, settings
    )


def customer_rfm(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score each purchasing customer from 1 to 5 on recency, frequency and monetary value."""
    facts = StagedWarehouse(spark, data_dir, settings).facts
    return customers.rfm_scores(customers.rfm_metrics(facts, settings.as_of))


def cohort_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return retention and spend for each monthly cohort of new customers."""
    return customers.cohort_retention(StagedWarehouse(spark, data_dir, settings).facts)


def linked_customer_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Group customers linked by shared fuel sales to find households, fleets and double billing."""
    return components.linked_customer_groups(
        StagedWarehouse(spark, data_dir, settings).facts
    )
