"""Test model accuracy on holdout months and check that holdout data never leaks into training."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from forecourt.entities import FUEL
from forecourt.models import demand, recommendations, risk, segments
from forecourt.operators.customers import rfm_metrics
from forecourt.operators.facts import completed
from forecourt.queries import models
from forecourt.queries.inputs import StagedWarehouse
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import create_local_df
from tests.support import SETTINGS, to_multiset, rows, sql_result

NEW_YEAR = date(2025, 1, 1)
CUTOFF = date(2025, 3, 31)
JUNE = date(2025, 6, 1)

# Required ratios of model metric to naive baseline. Larger datasets have stricter thresholds.
MAX_FORECAST_ERROR = {"sf0.01": 1.05, "sf0.1": 0.9}
MIN_RECOMMENDATION_HITS = {"sf0.01": 1.0, "sf0.1": 1.2}


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def scale(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def facts(spark, data_root, scale):
    return materialize(StagedWarehouse(spark, str(data_root / scale)).facts, "facts")


def cancel_orders_from(facts, start_date: date):
    """Return the facts with every order on or after ``start_date`` marked as canceled."""
    status = when(col("order_date") >= start_date, "canceled").otherwise(
        col("order_status")
    )
    return facts.withColumn("order_status", status)


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def values(df, column: str) -> list[float]:
    return [value for (value,) in rows(df, column)]


def test_segments_are_compact(facts):
    result = segments.segment_customers(rfm_metrics(facts, SETTINGS.as_of)).toPandas()
    features = result[["recency_days", "order_count", "total_spend"]].astype(float)
    log_features = np.log1p(features.clip(lower=0))
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled.groupby(result.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert (
        distances[result.index, result.segment].sum()
        <= 0.32 * (scaled**2).to_numpy().sum()
    )


def test_forecast_meets_baseline_threshold_without_leakage(facts, scale):
    result = demand.forecast_month(facts, JUNE).toPandas()
    recent = completed(facts).where(
        "order_date BETWEEN DATE '2025-05-04' AND DATE '2025-05-31'"
    )
    baseline = dict(
        rows(recent.groupBy("fuel_type").agg((F.sum("fuel_amount") / 28).alias("n")))
    )
    baseline_error = (
        (result.actual_litres - result.fuel_type.map(baseline).fillna(0)).abs().sum()
    )
    model_error = (result.actual_litres - result.predicted_litres).abs().sum()
    assert model_error <= MAX_FORECAST_ERROR[scale] * baseline_error

    masked = demand.forecast_month(cancel_orders_from(facts, JUNE), JUNE)
    assert values(masked, "predicted_litres") == pytest.approx(
        sorted(result.predicted_litres)
    )


def test_forecast_preserves_weekly_seasonality_with_outlier(spark):
    days = [JUNE - timedelta(days=lag) for lag in range(1, 700)]
    sales = [("diesel", day, 2000 if day.weekday() == 4 else 1000) for day in days]
    sales += [("diesel", days[3], 9_999_999), ("rare", days[0], -5), ("new", JUNE, 10)]
    facts = create_local_df(
        spark, sales, "fuel_type string, order_date date, fuel_amount int"
    )
    facts = facts.selectExpr(
        "*", "'completed' order_status", "trunc(order_date, 'MM') order_month"
    )
    result = rows(demand.forecast_month(facts, JUNE))
    assert [fuel_type for fuel_type, *_ in result] == ["diesel"] * 30 + ["rare"] * 30
    for fuel_type, day, _, predicted in result:
        expected = 0 if fuel_type == "rare" else 2000 if day.weekday() == 4 else 1000
        assert predicted == pytest.approx(expected, rel=0.05)


def test_cancel_risk_meets_auc_and_calibration_thresholds_without_leakage(facts):
    result = risk.order_cancel_risk(facts, NEW_YEAR, SETTINGS).toPandas()
    assert area_under_roc(result.cancel_probability, result.is_canceled) >= 0.65
    assert result.cancel_probability.mean() == pytest.approx(
        result.is_canceled.mean(), abs=0.03
    )

    masked = risk.order_cancel_risk(
        cancel_orders_from(facts, NEW_YEAR), NEW_YEAR, SETTINGS
    )
    assert values(masked, "cancel_probability") == pytest.approx(
        sorted(result.cancel_probability)
    )


def test_churn_risk_meets_auc_threshold_without_leakage(facts):
    result = risk.customer_churn_risk(facts, CUTOFF).toPandas()
    assert area_under_roc(result.churn_probability, result.churned) >= 0.8

    masked = risk.customer_churn_risk(
        cancel_orders_from(facts, CUTOFF + timedelta(days=1)), CUTOFF
    )
    assert values(masked, "churn_probability") == pytest.approx(
        sorted(result.churn_probability)
    )


def test_recommendations_match_or_beat_popularity_baseline(facts, scale):
    sales = completed(facts).where("product_id IS NOT NULL")
    is_holdout = col("order_date") >= NEW_YEAR
    key_cols = ("customer_id", "product_id")
    train, holdout = (
        set(rows(sales.where(cond), *key_cols)) for cond in (~is_holdout, is_holdout)
    )
    buyer_counts = pd.Series([product for _, product in train]).value_counts()
    best_sellers = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (customer, product)
        for customer in {customer for customer, _ in train}
        for product in [p for p in best_sellers if (customer, p) not in train][:5]
    }
    recommended = set(
        rows(recommendations.recommend_products(facts, NEW_YEAR), *key_cols)
    )
    assert len(recommended) == len(baseline) and not recommended & train
    assert len(recommended & holdout) >= MIN_RECOMMENDATION_HITS[scale] * len(
        baseline & holdout
    )


def recommend(spark, baskets: dict[int, list[int]]) -> list[tuple]:
    sales = [
        (buyer, item, date(2024, 1, 1))
        for buyer, items in baskets.items()
        for item in items
    ]
    facts = create_local_df(
        spark, sales, "customer_id bigint, product_id bigint, order_date date"
    )
    facts = facts.selectExpr("*", "'completed' order_status", "order_date order_month")
    return rows(recommendations.recommend_products(facts, NEW_YEAR))


def test_recommends_all_unpurchased_items_when_fewer_than_five_remain(spark):
    result = recommend(spark, {1: [10, 20, 30, 40, -50], 2: [10, 10, 20], 3: [-50]})
    assert [row[:2] for row in result] == [
        (2, 1),
        (2, 2),
        (2, 3),
        (3, 1),
        (3, 2),
        (3, 3),
        (3, 4),
    ]
    assert {item for buyer, _, item in result if buyer == 2} == {30, 40, -50}


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(6)
    baskets = {
        n: rng.choices(range(-5, 25), k=rng.choice([1, 4, 60])) for n in range(80)
    }
    baskets[99] = [1000]

    def get_top_five(scores: Counter, purchased: list[int]) -> list[int]:
        return sorted(
            scores.keys() - purchased, key=lambda item: (-scores[item], item)
        )[:5]

    expected = []
    for buyer, purchased in baskets.items():
        scores = Counter()
        for seed_item, weight in Counter([None, *purchased]).items():
            peers = [
                peer for peer, items in baskets.items() if seed_item in [None, *items]
            ]
            counts = Counter(
                item for peer in peers for item in set(baskets[peer]) - {seed_item}
            )
            for item in get_top_five(counts, purchased):
                scores[item] += weight * math.ceil(
                    1e6 * counts[item] / (counts.total() + 100)
                )
        expected += [
            (buyer, n, item)
            for n, item in enumerate(get_top_five(scores, purchased), start=1)
        ]
    assert recommend(spark, baskets) == expected


def sales_with_elasticity(
    fuel_type: str, elasticity: float, seed: int, days: int
) -> list[tuple]:
    """Generate daily sales whose price and demand share trend and seasonality, plus bad records."""
    rng, sales = random.Random(seed), []
    for offset in range(days):
        day = date(2022, 6, 6) + timedelta(days=offset)
        seasonality = math.sin(2 * math.pi * offset / 365.25)
        if day.weekday() == 0:
            price = round(
                600 * math.exp(offset / 5000 + 0.04 * seasonality + rng.gauss(0, 0.03))
            )
        demand_level = math.exp(offset / 2000 + 0.2 * seasonality + rng.gauss(0, 0.02))
        litres = round(400 * demand_level * (price / 600) ** elasticity)
        sales += [(offset, fuel_type, litres, price, day)] * 3
    # Inject a meter outlier, a null date, and price unit errors on a busy day and a quiet day.
    sales += [(0, fuel_type, 9_999_999, 600, day), (0, fuel_type, 10, 600, None)]
    sales += [(0, fuel_type, 1, 6000, day)]
    return [*sales, (0, fuel_type, 3 * litres, 10 * price, day + timedelta(days=1))]


def estimate_elasticities(spark, days: int) -> pd.DataFrame:
    sales = [
        sale
        for n in range(100)
        for sale in sales_with_elasticity(f"{n}", -0.8, n, days)
    ]
    return demand.price_elasticity(
        create_local_df(spark, sales, FUEL.schema())
    ).toPandas()


@pytest.mark.parametrize(
    ("days", "bias", "error"),
    [(120, 0.03, 0.3), (365, 0.01, 0.08), (540, 0.01, 0.06), (1000, 0.01, 0.05)],
)
def test_elasticity_bias_and_confidence_interval_coverage(spark, days, bias, error):
    result = estimate_elasticities(spark, days)
    assert len(result) == 100
    assert result.elasticity.mean() == pytest.approx(-0.8, abs=bias)
    assert (result.standard_error < error).all()
    assert (result.unusable_sales == 1).all()
    # Allow coverage to fall two standard deviations below the expected 95 out of 100.
    assert ((result.lower_95 < -0.8) & (result.upper_95 > -0.8)).sum() >= 91


@pytest.mark.parametrize("days", [12, 20, 40])
def test_elasticity_false_positive_rate_is_bounded_on_sparse_data(spark, days):
    rng = random.Random(days)
    sales = [
        (
            0,
            f"{n}",
            rng.randint(5, 80),
            rng.randint(550, 650),
            JUNE - timedelta(days=lag),
        )
        for n in range(100)
        for lag in rng.sample(range(1000), days)
    ]
    result = demand.price_elasticity(create_local_df(spark, sales, FUEL.schema()))
    assert result.where("lower_95 > 0 OR upper_95 < 0").count() <= 9


def test_forecast_is_robust_to_outliers_across_history_lengths(spark):
    def get_litres(day: date) -> int:
        return 150 if day.weekday() == 4 else 100

    history_lengths = [28, 90, 91, 540, 560, 1000]
    history = [
        (n, JUNE - timedelta(days=lag + 1)) for n in history_lengths for lag in range(n)
    ]
    sales = [(str(n), day, get_litres(day)) for n, day in history]
    # Inject one outlier per series to simulate a meter fault.
    sales += [(str(n), JUNE - timedelta(days=5), 9_999_999) for n in history_lengths]
    facts = create_local_df(
        spark, sales, "fuel_type string, order_date date, fuel_amount int"
    )
    facts = facts.selectExpr("*", "'completed' order_status", "order_date order_month")
    result = demand.forecast_month(facts, JUNE).collect()
    assert len(result) == 30 * len(history_lengths)
    for row in result:
        tolerance = 0.2 if row.fuel_type == "28" else 0.05
        assert row.predicted_litres == pytest.approx(
            get_litres(row.forecast_date), rel=tolerance
        )


def test_elasticity_is_null_for_insufficient_history_or_constant_price(spark):
    sales = [(n, "LPG", 30, 300, JUNE - timedelta(days=n)) for n in range(1000)]
    sales += [(0, "Diesel", 10, 600, JUNE)]
    result = demand.price_elasticity(create_local_df(spark, sales, FUEL.schema()))
    assert rows(result, "fuel_type", "elasticity") == [("Diesel", None), ("LPG", None)]


# Per model: (prediction-independent columns, reference SQL name, query for the expected values).
KNOWN_COLUMNS = {
    models.customer_segments: (
        ["customer_id", "recency_days", "order_count", "total_spend"],
        "customer_rfm",
        "SELECT customer_id, recency_days, order_count, total_spend FROM result",
    ),
    models.fuel_demand_forecast: (
        ["fuel_type", "forecast_date", "actual_litres"],
        "completed_orders",
        """
        SELECT fuel_type, day::DATE, coalesce(sum(fuel_amount) FILTER (order_date = day), 0)
        FROM result, generate_series(DATE '2025-06-01', DATE '2025-06-30', INTERVAL 1 DAY) june(day)
        GROUP BY fuel_type, day
        HAVING min(order_date) < DATE '2025-06-01'
        """,
    ),
    models.order_cancel_risk: (
        ["order_id", "order_date", "customer_id", "is_canceled"],
        "costed_orders",
        """
        SELECT order_id, order_date, customer_id, coalesce(order_status = 'canceled', false)
        FROM result
        WHERE order_date >= DATE '2025-01-01'
        """,
    ),
    models.customer_churn_risk: (
        ["customer_id", "recency_days", "churned"],
        "completed_orders",
        """
        SELECT
            customer_id,
            DATE '2025-03-31' - max(order_date) FILTER (order_date <= DATE '2025-03-31') AS idle,
            NOT bool_or(order_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-29')
        FROM result
        GROUP BY customer_id
        HAVING idle IS NOT NULL
        """,
    ),
    models.product_recommendations: (
        ["customer_id", "rnk"],
        "completed_orders",
        """
        SELECT
            customer_id,
            unnest(generate_series(1, least(5, any_value(sold) - count(DISTINCT product_id))))
        FROM (
            SELECT *, count(DISTINCT product_id) OVER () AS sold
            FROM result
            WHERE product_id IS NOT NULL AND order_date < DATE '2025-01-01'
        )
        GROUP BY customer_id
        """,
    ),
    models.fuel_price_elasticity: (
        ["fuel_type", "sale_count", "unusable_sales"],
        "clean_fuel",
        """
        SELECT
            fuel_type,
            count(transaction_date) FILTER (fuel_price > 0 AND amount > 0) AS used,
            count(*) - used
        FROM result
        GROUP BY fuel_type
        """,
    ),
}
RANGES = {
    "segment": (0, 4),
    "predicted_litres": (0, 1e12),
    "cancel_probability": (0, 1),
    "churn_probability": (0, 1),
}


@pytest.mark.parametrize("inputs", ["awkward", "sample", "empty"])
@pytest.mark.parametrize("query", KNOWN_COLUMNS, ids=lambda query: query.__name__)
def test_models_return_expected_rows_with_predictions_in_range(
    spark, request, query, inputs
):
    data_dir = request.getfixturevalue(f"{inputs}_dir")
    columns, sql_name, select_sql = KNOWN_COLUMNS[query]
    df = query(spark, data_dir)
    result = df.collect()
    assert to_multiset([row[c] for c in columns] for row in result) == to_multiset(
        sql_result(data_dir, sql_name, select_sql)
    )
    for column in RANGES.keys() & df.columns:
        low, high = RANGES[column]
        assert all(low <= row[column] <= high for row in result)
