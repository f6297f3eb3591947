"""Logistic regression models for order cancellation and customer churn risk."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    isnotnull,
    lit,
    log1p,
    signum,
    struct,
    when,
)

from forecourt.entities import DOMAINS
from forecourt.functions.dates import is_weekend
from forecourt.operators.facts import CARRIED_ATTRIBUTES, completed, filter_date_range
from forecourt.settings import Settings
from forecourt.sources.scratch import materialize


def learn_probability(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Identical examples are first aggregated into one weighted row. With coarse features, this
    reduces any number of facts to a few thousand rows, so solver iterations are cheap.
    """
    feature_cols = {
        f"x{index}": feature.cast("double") for index, feature in enumerate(features)
    }
    weighted_examples = materialize(
        examples.withColumns({**feature_cols, "label": label.cast("double")})
        .groupBy(*feature_cols, "label")
        .agg(count("*").alias("weight")),
        "examples",
    )
    positive_rate = weighted_examples.agg(
        F.sum(col("label") * col("weight")) / F.sum("weight")
    ).first()[0]
    if positive_rate in (None, 0.0, 1.0):
        return lit(0.5 if positive_rate is None else positive_rate)

    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-3, maxIter=50, tol=1e-5
    )
    model = estimator.fit(
        weighted_examples.withColumn("features", array_to_vector(array(*feature_cols)))
    )
    terms = (
        x * float(coef)
        for x, coef in zip(feature_cols.values(), model.coefficients.toArray())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _order_features(settings: Settings) -> list[Column]:
    """Build the features available at order time: customer status, weekend flag and basket."""
    one_hot_features = [
        col(column).eqNullSafe(value)
        for column in ("customer_status", "fuel_type")
        for value in DOMAINS[column]
    ]
    # Use a signed log transform to handle refunds, then bucket it in steps of 0.25.
    log_litres = signum("fuel_amount") * log1p(F.abs(col("fuel_amount").cast("double")))
    return [
        *one_hot_features,
        is_weekend("order_date"),
        F.round(log_litres * 4) / 4,
        isnotnull("trailer_id"),
        isnotnull("product_id"),
        col("product_type").isin(*settings.maintenance_products).eqNullSafe(True),
    ]


def order_cancel_risk(
    facts: DataFrame, score_from: date, settings: Settings
) -> DataFrame:
    """Train on orders before ``score_from`` and score cancellation risk from that date onward."""
    id_cols = ["order_id", "order_date", "customer_id"]
    # Materialize once, since both training and scoring read the facts.
    orders = materialize(
        facts.select(
            *id_cols,
            *CARRIED_ATTRIBUTES,
            "fuel_amount",
            "trailer_id",
            "product_id",
            col("order_status").eqNullSafe("canceled").alias("is_canceled"),
        ),
        "orders",
    )
    in_scoring_period = col("order_date") >= score_from
    probability = learn_probability(
        orders.filter(~in_scoring_period), _order_features(settings), col("is_canceled")
    )
    return orders.filter(in_scoring_period).select(
        *id_cols, "is_canceled", probability.alias("cancel_probability")
    )


def _churn_features_at(cutoff: date, horizon_days: int) -> Column:
    """Aggregate a customer's features as of ``cutoff`` and the churn label for the next horizon."""
    age_days = datediff(lit(cutoff), "order_date")
    past_order_age = when(age_days >= 0, age_days)
    return struct(
        F.min(past_order_age).alias("recency_days"),
        F.max(past_order_age).alias("tenure_days"),
        count(past_order_age).alias("orders"),
        count_if(past_order_age < horizon_days).alias("recent_orders"),
        count_if(past_order_age < 365).alias("year_orders"),
        (count_if(age_days.between(-horizon_days, -1)) == 0).alias("churned"),
    )


def customer_churn_risk(
    facts: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Predict the churn probability of each customer with a completed order by ``cutoff``.

    Churn means no completed order within the horizon. The model trains on a snapshot from one
    horizon earlier, whose labels are known by the cutoff. The actual outcome, ``churned``, is
    included for evaluation only.
    """
    training_cutoff = cutoff - timedelta(days=horizon_days)
    snapshots = materialize(
        filter_date_range(completed(facts), last=cutoff + timedelta(days=horizon_days))
        .groupBy("customer_id")
        .agg(
            _churn_features_at(training_cutoff, horizon_days).alias("earlier"),
            _churn_features_at(cutoff, horizon_days).alias("now"),
        ),
        "standings",
    )

    def select_snapshot(snapshot_col: str) -> DataFrame:
        return snapshots.select("customer_id", f"{snapshot_col}.*").filter(
            col("orders") > 0
        )

    feature_names = (
        "recency_days",
        "tenure_days",
        "orders",
        "recent_orders",
        "year_orders",
    )
    probability = learn_probability(
        select_snapshot("earlier"),
        [log1p(name) for name in feature_names],
        col("churned"),
    )
    return select_snapshot("now").select(
        "customer_id", "recency_days", "churned", probability.alias("churn_probability")
    )
