"""Tests for cleaning and promotion with null ids, duplicate ids and ids reused across periods."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import lit, raise_error, spark_partition_id, when

from forecourt.entities import CUSTOMERS, ENTITIES, FUEL, ORDERS, PRODUCTS, TRAILERS
from forecourt.errors import DuplicateKeyError
from forecourt.operators import cleaning, promotion
from forecourt.plans import steps
from forecourt.sources.tables import read_staging, create_local_df
from tests.support import SETTINGS, to_multiset, rows

VALID_CUSTOMER = (1, "Ada", "Nowak", "active")
NULL_ID_CUSTOMER = (None, "No", "Id", "active")


def staging(spark, **overrides):
    """Build staging tables: one row per parent, and orders for customers 1, 9 (orphan) and null."""
    defaults = {
        CUSTOMERS: [VALID_CUSTOMER],
        FUEL: [(1, "LPG", 10, 300, None)],
        TRAILERS: [(1, "7", "available", None, None)],
        PRODUCTS: [(1, "chips", 1, 100)],
        ORDERS: [
            (n, "paid", None, customer_id, None, None, 1)
            for n, customer_id in enumerate([1, 9, None])
        ],
    }
    return {
        e: create_local_df(spark, overrides.get(e.name, defaults[e]), e.schema())
        for e in ENTITIES
    }


def production_orders(cleaned):
    return promotion.promote_orders(
        cleaned[ORDERS], promotion.promote_parents(cleaned, SETTINGS)
    )


@pytest.mark.parametrize(
    ("customers", "after_cleaning", "in_production"),
    [
        ([VALID_CUSTOMER], [None, 1], [1]),
        ([VALID_CUSTOMER, NULL_ID_CUSTOMER], [None, 1, 9], [1]),
        ([], [], []),
        ([VALID_CUSTOMER, VALID_CUSTOMER], [None, 1], [1]),
        ([VALID_CUSTOMER, (1, "Ada", "Nowak", None)], [None, 1], []),
    ],
    ids=["plain", "null id", "no rows", "plain repeat", "conflict"],
)
def test_orders_are_filtered_by_customer_foreign_key(
    spark, customers, after_cleaning, in_production
):
    cleaned = cleaning.clean(staging(spark, customers=customers))
    promoted_df = production_orders(cleaned)
    assert [
        customer_id for (customer_id,) in rows(cleaned[ORDERS], "customer_id")
    ] == after_cleaning
    assert [
        customer_id for (customer_id,) in rows(promoted_df, "customer_id")
    ] == in_production


def test_empty_optional_parents_remove_only_referencing_orders(spark):
    orders = [(1, "paid", None, 1, None, None, 1), (2, "paid", None, 1, 1, None, 1)]
    cleaned = cleaning.clean(staging(spark, trailers=[], products=[], orders=orders))
    assert rows(cleaned[ORDERS], "order_id") == [(1,)]


def test_periods_are_processed_independently(spark):
    tables_by_period = {
        "2025_01": staging(spark, customers=[VALID_CUSTOMER, NULL_ID_CUSTOMER]),
        "2025_02": staging(spark, customers=[]),
        "2025_03": staging(
            spark, customers=[(1, "Ben", "Kowal", None), (9, "Cy", "Lis", None)]
        ),
        "2025_04": staging(spark),
    }
    staged = {}
    for period, tables in tables_by_period.items():
        for entity, df in tables.items():
            period_df = df.withColumn("period", lit(period))
            staged[entity] = (
                staged[entity].union(period_df) if entity in staged else period_df
            )
    cleaned = cleaning.clean(staged)
    promoted_df = production_orders(cleaned)
    assert rows(cleaned[ORDERS].groupBy("period").count()) == [
        ("2025_01", 3),
        ("2025_03", 3),
        ("2025_04", 2),
    ]
    assert rows(promoted_df, "period", "customer_id") == [
        ("2025_01", 1),
        ("2025_03", 1),
        ("2025_03", 9),
        ("2025_04", 1),
    ]


def test_cleaned_and_quarantined_rows_reconcile_with_input(
    spark, warehouse, awkward_dir
):
    staged = read_staging(spark, awkward_dir)
    steps.clean(warehouse, staged)
    cleaned = warehouse.cleaned.tables()
    for entity in ENTITIES:
        rejected_df = (
            warehouse.cleaned.quarantine(entity)
            .filter("reason IS NOT NULL")
            .drop("reason")
        )
        assert to_multiset(cleaned[entity].union(rejected_df).collect()) == to_multiset(
            staged[entity].collect()
        )

    steps.clean(warehouse, cleaned)
    assert all(warehouse.cleaned.quarantine(entity).isEmpty() for entity in ENTITIES)


def test_promotion_quarantines_invalid_rows_with_reason(spark, warehouse):
    plates = [
        (1, "007"),
        (1, "7"),
        (2, "2"),
        (2, "3"),
        (3, "12 ABC"),
        (3, "4"),
        (None, "5"),
    ]
    trailers = [(*plate, "available", None, None) for plate in plates]
    # A customer with a null id lets the orphan order pass cleaning.
    steps.promote(
        warehouse,
        staging(spark, customers=[VALID_CUSTOMER, NULL_ID_CUSTOMER], trailers=trailers),
        SETTINGS,
    )
    production = warehouse.production
    assert rows(production.tables()[TRAILERS], "trailer_id", "registry_number") == [
        (1, 7),
        (3, 4),
    ]
    assert rows(production.quarantine(TRAILERS), "registry_number", "reason") == [
        ("12 ABC", "unusable_registry_number"),
        ("2", "conflicting_id"),
        ("3", "conflicting_id"),
        ("5", "missing_id"),
    ]
    assert rows(production.quarantine(ORDERS), "customer_id", "reason") == [
        (None, "missing_customer"),
        (9, "missing_customer"),
    ]


def test_duplicate_keys_fail_strict_promotion_and_star_build_before_writing(
    spark, warehouse, tmp_path
):
    tables = staging(spark, customers=[VALID_CUSTOMER, VALID_CUSTOMER])
    with pytest.raises(DuplicateKeyError, match="customers holds id 1 on 2 rows"):
        steps.promote(warehouse, tables, replace(SETTINGS, strict_keys=True))
    with pytest.raises(DuplicateKeyError):
        steps.build_star(warehouse, tables, SETTINGS)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("step", ["clean", "promote"])
def test_failed_step_preserves_previous_tables(spark, warehouse, step):
    def run_step(tables):
        if step == "clean":
            steps.clean(warehouse, tables)
        else:
            steps.promote(warehouse, tables, SETTINGS)

    run_step(staging(spark))
    new_tables = staging(spark, customers=[(1, "Ben", "Kowal", None)])
    error_expr = when(spark_partition_id() >= 0, raise_error(lit("made-up failure")))
    new_tables[ORDERS] = new_tables[ORDERS].withColumn(
        "order_status", error_expr.cast("string")
    )
    with pytest.raises(Exception, match="made-up failure"):
        run_step(new_tables)
    layer = warehouse.cleaned if step == "clean" else warehouse.production
    assert rows(layer.tables()[CUSTOMERS]) == [VALID_CUSTOMER]
