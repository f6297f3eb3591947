"""Tests that approximate queries stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right

import pyarrow as pa
import pytest

from forecourt.entities import ENTITIES
from forecourt.operators.sketches import frequent_customers
from forecourt.queries import estimates
from tests.support import connect_duckdb, rows, sql_result


@pytest.fixture(params=["sf0.1", "awkward", "empty"])
def data_dir(request, data_root) -> str:
    if request.param.startswith("sf"):
        return str(data_root / request.param)
    return request.getfixturevalue(f"{request.param}_dir")


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_monthly_buyers(spark, data_dir):
    exact_counts = sql_result(
        data_dir,
        "completed_orders",
        """
        SELECT DISTINCT
            month,
            fuel_type,
            count(*) OVER (history RANGE CURRENT ROW),
            count(DISTINCT customer_id) OVER (history RANGE CURRENT ROW),
            count(DISTINCT customer_id) OVER (history RANGE 5 PRECEDING)
        FROM (SELECT *, 12 * year(order_date) + month(order_date) AS month_number FROM result)
        WINDOW history AS (PARTITION BY fuel_type ORDER BY month_number)
        ORDER BY ALL
        """,
    )
    assert rows(estimates.approx_monthly_buyers(spark, data_dir)) == [
        (month, fuel_type, orders, approx_count(buyers), approx_count(six_month_buyers))
        for month, fuel_type, orders, buyers, six_month_buyers in exact_counts
    ]


def test_order_value_quantiles(spark, data_dir):
    groups = sql_result(
        data_dir,
        "completed_orders",
        "SELECT year(order_date), fuel_type, list(total_cost ORDER BY total_cost)"
        " FROM result GROUP BY ALL ORDER BY 1, 2",
    )
    actual = rows(estimates.approx_order_value_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (year, fuel_type, len(costs)) for year, fuel_type, costs in groups
    ]
    for row, (*_, costs) in zip(actual, groups):
        rank_tolerance = 0.002 * len(costs) + 1
        for estimate, quantile in zip(row[3:], (0.5, 0.9, 0.99)):
            min_rank = bisect_left(costs, estimate) + 1
            max_rank = bisect_right(costs, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(costs)
                <= max_rank + rank_tolerance
            )


def test_frequent_customers_when_cardinality_exceeds_sketch_capacity(spark):
    total = 1_000_000
    heavy_hitters = {-1: total // 3, -2: 5_001, -3: 5_000, -4: 3_999}
    ids = [customer for customer, count in heavy_hitters.items() for _ in range(count)]
    ids += [*range(total - len(ids)), *[None] * 20_000]
    random.Random(7).shuffle(ids)
    orders_df = spark.createDataFrame(pa.table({"customer_id": ids}))
    actual = rows(frequent_customers(orders_df))
    assert [(customer, total_orders) for customer, _, total_orders in actual] == [
        (-3, total),
        (-2, total),
        (-1, total),
    ]
    assert all(
        0 <= estimate - heavy_hitters[customer] <= total / 2000
        for customer, estimate, _ in actual
    )


def test_staging_profile(spark, data_dir):
    connection = connect_duckdb(data_dir)
    expected = {}
    for entity in ENTITIES:
        for column in entity.columns:
            ((row_count, non_null_count, distinct_count),) = connection.execute(
                f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM stg_{entity.name}"
            ).fetchall()
            expected[entity.name, column] = (
                row_count,
                row_count - non_null_count,
                approx_count(distinct_count),
            )
    actual = rows(estimates.approx_staging_profile(spark, data_dir))
    assert len(actual) == 25
    assert {row[:2]: row[2:] for row in actual} == expected
