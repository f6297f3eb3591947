"""Tests that duplicate key detection is exact while each task groups a bounded number of rows."""

from datetime import date

import pytest

from forecourt.entities import CUSTOMERS, FUEL, ORDERS
from forecourt.operators.skew import split_for_grouping
from forecourt.queries.audit import duplicate_key_check
from forecourt.session import session_settings
from tests.samples import write_tables
from tests.support import to_multiset, busiest_share, rows

DAY = date(2025, 6, 1)

# Force the large-table code path on small inputs, with deliberately too few shuffle partitions.
FEW_PARTITIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "4",
}


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr("forecourt.operators.skew.GROUPED_ROWS_PER_TASK", 250)
    with session_settings(spark, FEW_PARTITIONS_CONF):
        yield


def test_high_cardinality_keys_are_distributed_across_tasks(spark, tmp_path):
    orders = [(n // 2, "paid", DAY, 1, None, None, 1) for n in range(8000)]
    duplicates_df = duplicate_key_check(spark, write_tables(tmp_path, {ORDERS: orders}))
    assert rows(duplicates_df) == [("orders", n, 2, 1, 2) for n in range(4000)]
    assert busiest_share(duplicates_df) < 0.06


def test_counts_are_exact_for_hot_and_rare_keys(spark, tmp_path):
    # Synthetic customer records.
    customers = [(1, "Made", f"Up {n % 3}", None) for n in range(90)]
    staged = {
        CUSTOMERS: [*customers, *[(2, None, None, None), (None, "No", "Id", None)] * 2],
        FUEL: [(7, "LPG", 1, 1, DAY), (7, "lpg", 1, 1, DAY), (8, "LPG", 1, 1, DAY)],
        ORDERS: [
            *[(0, "paid", DAY, 1, 9, None, 8)] * 200,
            *[(n, "paid", DAY, n, None, None, None) for n in range(2, 200)],
            (None, None, None, 2, None, None, None),
        ],
    }
    assert rows(duplicate_key_check(spark, write_tables(tmp_path, staged))) == [
        ("customers", 1, 90, 3, 200),
        ("customers", 2, 2, 1, 2),
        ("fuel", 7, 2, 2, 0),
        ("orders", 0, 200, 1, 200),
    ]


def test_hot_key_rows_are_distributed_across_tasks(spark):
    df = spark.range(9000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 1)) AS id"
    )
    splits = split_for_grouping(df, "id")
    assert to_multiset(
        row for split_df in splits for row in split_df.collect()
    ) == to_multiset(df.collect())
    assert max(map(busiest_share, splits)) < 0.1
