"""Customer value over time: loyalty tiers, RFM scores and cohort retention."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    col,
    count,
    datediff,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
    when,
)

from forecourt.functions.dates import month_label, month_number
from forecourt.functions.money import TOTAL_TYPE, percentage, tier_discount, total
from forecourt.operators.facts import completed, filter_date_range
from forecourt.operators.ranking import top_with_ties, with_cumulative_count
from forecourt.periods import shift_months
from forecourt.settings import Settings
from forecourt.sources.scratch import materialize

SCORE_LEVELS = 5


def _customer_months(facts: DataFrame) -> DataFrame:
    return (
        completed(facts)
        .groupBy("customer_id", "order_month")
        .agg(count("order_id").alias("orders"), total("total_cost").alias("spend"))
    )


def _first_tier_date(settings: Settings) -> date:
    """Return the earliest month start whose lookback window is entirely within the calendar."""
    start = settings.calendar_start
    return shift_months(start.replace(day=1), settings.loyalty_months + (start.day > 1))


def loyalty_tier_history(facts: DataFrame, settings: Settings) -> DataFrame:
    """Return the loyalty tier members at each month start and their discount cost for that month.

    Each customer-month is exploded so that its spend counts toward its own tier date and its
    orders toward later tier dates whose lookback window covers it. The calendar bounds the rows
    per customer, so they are repartitioned by customer first to avoid shuffling the exploded rows.
    """
    monthly_totals = materialize(
        _customer_months(facts), "customer-months"
    ).repartition("customer_id")
    months_ahead = col("months_ahead")
    tier_metrics = (
        monthly_totals.withColumn(
            "months_ahead", explode(sequence(lit(0), lit(settings.loyalty_months)))
        )
        .withColumn("tier_date", add_months("order_month", months_ahead))
        .filter(col("tier_date").between(_first_tier_date(settings), settings.as_of))
        .groupBy("tier_date", "customer_id")
        .agg(
            F.sum(when(months_ahead > 0, col("orders"))).alias("order_count"),
            total(when(months_ahead == 0, col("spend"))).alias("spend"),
        )
        .filter(isnotnull("order_count"))
    )
    num_tiers = len(settings.loyalty_discounts)
    discount = tier_discount("rnk", settings.loyalty_discounts)
    return top_with_ties(
        tier_metrics, "order_count", num_tiers, by=["tier_date"], dense=True
    ).select(
        "tier_date",
        "customer_id",
        "order_count",
        "rnk",
        discount.alias("discount_percentage"),
        F.round(discount * col("spend"), 2).cast(TOTAL_TYPE).alias("discount_cost"),
    )


def rfm_metrics(facts: DataFrame, as_of: date) -> DataFrame:
    """Compute recency, order count and spend per customer from completed orders up to ``as_of``."""
    return (
        filter_date_range(completed(facts), last=as_of)
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("order_date")).alias("recency_days"),
            count("*").alias("order_count"),
            total("total_cost").alias("total_spend"),
        )
    )


def rfm_scores(rfm: DataFrame) -> DataFrame:
    """Score each of the ``rfm_metrics`` from 1 to 5 by the share of customers ranked strictly lower.

    Scores are monotonic in the value, so each level is defined by its minimum value. These twelve
    thresholds are computed exactly from a histogram and applied as literals, which avoids a
    skewed join on values that most customers share.
    """
    rfm = materialize(rfm, "habits")
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "spend_score": col("total_spend"),
    }
    values = rfm.select(
        [metric.cast(TOTAL_TYPE).alias(name) for name, metric in metrics.items()]
    )
    histogram = (
        values.unpivot([], list(metrics), "score", "value")
        .groupBy("score", "value")
        .count()
    )
    thresholds = (
        with_cumulative_count(histogram, "value", "count", by=["score"])
        .withColumn("level", expr(f"1 + {SCORE_LEVELS} * count_before div count_all"))
        .filter(col("level") > 1)
        .groupBy("score", "level")
        .agg(F.min("value").alias("lowest"))
        .collect()
    )

    def compute_score(name: str) -> Column:
        levels = [
            when(metrics[name] >= t.lowest, t.level)
            for t in thresholds
            if t.score == name
        ]
        return array_max(array(lit(1), *levels))

    return rfm.withColumns({name: compute_score(name) for name in metrics})


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    first_month = F.min("order_month").over(Window.partitionBy("customer_id"))
    activity = (
        _customer_months(facts)
        .withColumn("cohort", first_month)
        .groupBy("cohort", "order_month")
        .agg(count("*").alias("active_customers"), total("spend").alias("revenue"))
    )
    # Every member is active in the cohort's first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return activity.withColumn("cohort_size", cohort_size).select(
        month_label("cohort").alias("cohort_month"),
        (month_number("order_month") - month_number("cohort")).alias("months_since"),
        "cohort_size",
        "active_customers",
        "revenue",
        percentage(col("active_customers"), col("cohort_size")).alias(
            "retention_percentage"
        ),
    )
