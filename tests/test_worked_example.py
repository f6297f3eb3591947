"""Tests that compare query results on the sample dataset with hand-calculated values."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from forecourt.entities import FUEL
from forecourt.errors import DuplicateKeyError
from forecourt.queries import audit, cleaning, customers, dashboard, sales, star, views
from tests.samples import write_tables
from tests.support import SETTINGS, rows


def test_load_audit_counts_rows_per_stage(spark, sample_dir):
    audit_rows = audit.load_audit(spark, sample_dir).collect()
    counts = {(row.entity, row.stage): row.row_count for row in audit_rows}
    expected = {
        "customers": [7, 5, 5, 5],
        "fuel": [7, 4, 4, 4],
        "trailers": [8, 5, 4, 3],
        "products": [5, 3, 3, 3],
        "orders": [24, 20, 18, 16],
    }
    stages = ("staged", "cleaned", "production", "star")
    assert {
        entity: [counts[entity, stage] for stage in stages] for entity in expected
    } == expected


def test_rejected_orders_include_stage_and_reason(spark, sample_dir):
    assert rows(
        audit.rejected_orders(spark, sample_dir), "order_id", "stage", "reason"
    ) == [
        (13, "cleaning", "customer"),
        (14, "cleaning", "fuel"),
        (15, "cleaning", "trailer"),
        (16, "cleaning", "product"),
        (17, "promotion", "customer"),
        (18, "promotion", "trailer"),
        (19, "calendar", "date"),
        (20, "calendar", "date"),
    ]


def test_fact_totals(spark, sample_dir):
    totals = dict(rows(star.fct_orders(spark, sample_dir), "order_id", "total_cost"))
    assert totals == {
        **{1: 65, 2: 230, 3: 95, 4: 140, 5: 140, 6: 95, 7: 115, 8: 36},
        **{9: 65, 10: 140, 11: 65, 12: 65, 21: 90, 22: 36, 23: 36, 24: 36},
    }


def test_trailer_without_registry_number_is_charged_but_has_null_key(spark, sample_dir):
    fact_df = star.fct_orders(spark, sample_dir).filter("order_id = 4")
    assert rows(fact_df, "trailer_key", "trailer_cost") == [(None, 50)]


def test_fuel_revenue_is_sorted_descending(spark, sample_dir):
    expected = [("PB95", 325), ("diesel", 280), ("LPG", 270), ("PB98", 144)]
    assert views.top_fuel_revenue(spark, sample_dir).collect() == expected
    assert dashboard.dash_fuel_revenue(spark, sample_dir).collect() == expected


def test_top_spenders_includes_ties_at_rank_five(spark, sample_dir):
    assert rows(views.top_spenders(spark, sample_dir)) == [
        ("Ada Nowak", 95),
        ("Ada Nowak", 230),
        ("Ben Kowal", 95),
        ("Ben Kowal", 140),
        ("Ben Kowal", 140),
        ("Cy Lis", 115),
    ]


def test_loyalty_tiers_distinguish_customers_with_same_name(spark, sample_dir):
    assert rows(views.top_customers(spark, sample_dir)) == [
        ("Ada Nowak", 1, 4, 1, Decimal("0.15")),
        ("Ada Nowak", 4, 2, 3, Decimal("0.05")),
        ("Ben Kowal", 2, 3, 2, Decimal("0.10")),
        ("Cy Lis", 3, 3, 2, Decimal("0.10")),
    ]


def test_running_total_includes_canceled_orders(spark, sample_dir):
    totals_df = views.rolling_orders_sum(spark, sample_dir).filter(
        "full_name = 'Ada Nowak'"
    )
    assert [total for *_, total in rows(totals_df)] == [65, 360, 455, 595, 101]


@pytest.mark.parametrize(
    ("query", "june"),
    [
        (
            views.top_weeks_orders,
            [(2, "25.00"), (2, "25.00"), (2, "25.00"), (2, "25.00")],
        ),
        (
            views.weekly_order_counts,
            [(3, "27.27"), (2, "18.18"), (2, "18.18"), (4, "36.36")],
        ),
        (
            views.top_weeks_revenue,
            [(390, "37.04"), (280, "26.59"), (210, "19.94"), (173, "16.43")],
        ),
    ],
)
def test_weekly_views_are_sorted_by_week_and_match_june_totals(
    spark, sample_dir, query, june
):
    results = query(spark, sample_dir).collect()
    assert [row.week_period for row in results] == sorted(
        row.week_period for row in results
    )
    assert [(row[2], str(row[3])) for row in results if row.month == "2025-06"] == june


def test_weekly_charts_filter_excluded_weeks_and_sort_descending(spark, sample_dir):
    revenue_df = dashboard.dash_weekly_revenue(spark, sample_dir, left_out=["Week 2"])
    assert revenue_df.collect() == [("Week 1", 390), ("Week 4+", 339), ("Week 3", 210)]
    order_days_df = dashboard.dash_weekly_orders(
        spark, sample_dir, left_out=["Week 1", "Week 2"]
    )
    assert order_days_df.collect() == [("Week 4+", 5), ("Week 3", 2)]


def test_spend_curves_are_sorted_by_name_and_date(spark, sample_dir):
    curve_rows = dashboard.dash_customer_curve(spark, sample_dir).collect()
    assert len(curve_rows) == 13
    assert curve_rows == sorted(curve_rows)


def test_date_slice_running_total_includes_prior_spend(spark, sample_dir):
    day = date(2025, 6, 7)
    assert rows(dashboard.dash_date_slice(spark, sample_dir, first=day, last=day)) == [
        ("Ada Nowak", day, 455, date(2022, 7, 30), date(2025, 6, 30))
    ]


def test_business_rules_are_configurable(spark, sample_dir):
    settings = replace(SETTINGS, numeric_registry=False, trailer_fee=Decimal("12.50"))
    registry_rows = rows(
        cleaning.promote_trailers(spark, sample_dir, settings), "registry_number"
    )
    assert registry_rows == [(None,), ("007",), ("12 ABC",), ("77",), ("88",)]
    fact_df = star.fct_orders(spark, sample_dir, settings).filter("order_id = 18")
    assert rows(fact_df, "total_cost") == [(Decimal("77.50"),)]


def test_dim_date_starts_on_february_28_when_as_of_is_leap_day(spark, sample_dir):
    settings = replace(SETTINGS, as_of=date(2024, 2, 29))
    days = rows(star.dim_date(spark, sample_dir, settings))
    assert days[0] == (
        20210228,
        date(2021, 2, 28),
        28,
        2,
        2021,
        1,
        6,
        "Sunday",
        "February",
        True,
    )
    assert (days[0][1], days[-1][1]) == (settings.calendar_start, settings.calendar_end)
    assert len(days) == 1462


def test_strict_key_check_fails_only_on_duplicate_parent_keys(
    spark, sample_dir, awkward_dir
):
    strict_settings = replace(SETTINGS, strict_keys=True)
    assert rows(audit.duplicate_key_check(spark, sample_dir, strict_settings)) == []
    with pytest.raises(DuplicateKeyError):
        audit.duplicate_key_check(spark, awkward_dir, strict_settings)


def test_cohort_retention_counts_distinct_customers_per_month(spark, sample_dir):
    assert rows(customers.cohort_retention(spark, sample_dir)) == [
        ("2025-01", 0, 2, 2, 130, 100),
        ("2025-01", 4, 2, 1, 36, 50),
        ("2025-01", 5, 2, 1, 390, 50),
        ("2025-06", 0, 3, 3, 663, 100),
    ]


def test_rfm_assigns_equal_scores_to_tied_metrics(spark, sample_dir):
    assert rows(customers.customer_rfm(spark, sample_dir)) == [
        (1, 53, 4, 455, 2, 5, 5),
        (2, 45, 3, 375, 3, 3, 4),
        (3, 38, 3, 187, 4, 3, 3),
        (4, 30, 2, 101, 5, 1, 1),
        (6, 60, 2, 101, 1, 1, 1),
    ]


def test_tier_history_ranks_on_prior_months_and_discounts_next_month(spark, sample_dir):
    history_df = customers.loyalty_tier_history(spark, sample_dir)
    columns = ["tier_date", "customer_id", "order_count", "rnk", "discount_cost"]
    assert [
        (tier_date.month, *rest) for tier_date, *rest in rows(history_df, *columns)
    ] == [
        *[
            (month, customer_id, 1, 1, 0)
            for month in (2, 3, 4)
            for customer_id in (1, 6)
        ],
        *[
            (5, 1, 1, 1, 0),
            (5, 6, 1, 1, Decimal("5.40")),
            (6, 1, 1, 2, 39),
            (6, 6, 2, 1, 0),
        ],
        *[
            (7, 1, 4, 1, 0),
            (7, 2, 3, 2, 0),
            (7, 3, 3, 2, 0),
            (7, 4, 2, 3, 0),
            (7, 6, 2, 3, 0),
        ],
    ]


def test_sales_cube_has_subtotals_by_quarter_and_category(spark, sample_dir):
    cube_df = (
        sales.sales_cube(spark, sample_dir)
        .filter("fuel_type IS NULL")
        .drop("fuel_type")
    )
    assert rows(cube_df.filter("quarter IS NULL OR category IS NULL")) == [
        (None, None, 14, 1019, 50, 150, 1219),
        (None, "Car Maintenance", 1, 140, 40, 50, 230),
        (None, "Convenience Items", 3, 320, 10, 0, 330),
        (None, "No Product", 10, 559, 0, 100, 659),
        ("2025-Q1", None, 2, 130, 0, 0, 130),
        ("2025-Q2", None, 12, 889, 50, 150, 1089),
    ]


def test_month_over_month_change_requires_consecutive_months(spark, sample_dir):
    assert rows(sales.monthly_fuel_revenue(spark, sample_dir)) == [
        ("2025-01", "PB95", 20, 130, Decimal("6.50"), None, None),
        ("2025-05", "PB98", 5, 36, Decimal("7.20"), None, None),
        ("2025-06", "LPG", 90, 270, 3, None, None),
        ("2025-06", "PB95", 30, 195, Decimal("6.50"), None, None),
        ("2025-06", "PB98", 15, 108, Decimal("7.20"), 72, None),
        ("2025-06", "diesel", 40, 280, 7, None, None),
    ]


def test_late_order_report_groups_by_arrival_month(spark, sample_dir):
    # Arrival dates cycle through the five days starting 29 May; order 19 is 1,038 days late.
    assert rows(audit.late_order_report(spark, sample_dir)) == [
        ("2025-05", 15, 0, 12, 0, 3, 3, 1034),
        ("2025-06", 9, 1, 6, 0, 2, 2, 1038),
    ]


def test_price_outliers_deviate_over_20_percent_from_monthly_median(spark, tmp_path):
    june = [
        (n, "LPG", 1, p, date(2025, 6, 1))
        for n, p in enumerate([79, 80, 99, 101, 120, 121])
    ]
    other_rows = [(6, "LPG", 1, 500, date(2025, 5, 1)), (7, "LPG", 1, 500, None)]
    outliers_df = audit.fuel_price_outliers(
        spark, write_tables(tmp_path, {FUEL: june + other_rows})
    )
    assert rows(outliers_df, "fuel_price", "median_price") == [(79, 100), (121, 100)]


def test_single_day_rental_gives_25_percent_trailer_occupancy(spark, sample_dir):
    occupancy_df = sales.trailer_occupancy(spark, sample_dir)
    assert occupancy_df.count() == 1462
    assert rows(occupancy_df.filter("occupancy_percentage > 0")) == [
        (date(2025, 6, 5), 1, 0, 4, 25)
    ]
