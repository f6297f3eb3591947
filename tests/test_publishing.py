"""Test publishing SQL files as views and exporting views to CSV."""

import csv
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from forecourt.errors import NotBuiltError
from forecourt.operators import views
from forecourt.operators.views import STANDARD_VIEWS
from forecourt.plans.catalog import ViewCatalog
from forecourt.plans.export import export_views, read_extract
from forecourt.queries import dashboard, publishing
from forecourt.queries.star import store_star
from forecourt.session import session_settings
from forecourt.sources.scratch import materialize
from tests.support import SETTINGS, to_multiset, reports, rows, sql_result


@pytest.fixture(scope="module")
def stored_star(spark, sample_dir):
    return store_star(spark, sample_dir, SETTINGS, None).star


@pytest.fixture
def catalog(warehouse, stored_star):
    warehouse.star = stored_star
    return ViewCatalog(warehouse, SETTINGS)


@pytest.fixture
def publish(catalog, tmp_path_factory):
    def publish_scripts(scripts: dict[str, str]) -> dict[str, tuple]:
        scripts_dir = tmp_path_factory.mktemp("scripts")
        for file_name, sql in scripts.items():
            (scripts_dir / file_name).write_text(sql)
        outcomes = catalog.publish_folder(str(scripts_dir))
        assert all(
            bool(outcome.error) == (outcome.status == "failed") for outcome in outcomes
        )
        return {
            outcome.view_name: (outcome.status, outcome.row_count)
            for outcome in outcomes
        }

    return publish_scripts


def test_publish_isolates_failures_per_file(publish, catalog):
    scripts = {
        "all_orders.sql": "\r\n-- every fact\r\nSELECT *, ';{x}' AS mark FROM fct_orders ;\r\n",
        "_1.sql": "SELECT * FROM dim_trailer WHERE false",
        "dim_fuel.sql": "SELECT 1 AS one",
        "sales.sql": "SELECT * FROM dim_fuel",
        "blank.sql": " \n\t",
        "semicolon.sql": ";",
        "bad name.sql": "SELECT 1",
        "broken.sql": "SELECT (",
        "on_a_view.sql": "SELECT * FROM all_orders",
        "hidden_column.sql": "SELECT fuel_type FROM fct_orders",
        "command.sql": "DROP VIEW fct_orders",
        "two.sql": "SELECT 1; SELECT 2",
        "ignored.SQL": "SELECT 1",
    }
    failing = [
        "semicolon",
        "bad name",
        "broken",
        "on_a_view",
        "hidden_column",
        "command",
        "two",
    ]
    expected = {
        "all_orders": ("published", 16),
        "_1": ("published", 0),
        "dim_fuel": ("published", 1),
        "sales": ("published", 4),
        "blank": ("skipped", None),
        **dict.fromkeys(failing, ("failed", None)),
    }
    assert publish(scripts) == expected
    assert publish(scripts) == expected
    assert catalog.names() == ["_1", "all_orders", "dim_fuel", "sales"]


def test_failed_publish_preserves_previous_view_in_reopened_catalog(publish, warehouse):
    publish({"kept.sql": "SELECT 1 AS edition", "replaced.sql": "SELECT 1 AS edition"})
    publish({"kept.sql": "SELECT nothing", "replaced.sql": "SELECT 2 AS edition"})
    reopened = ViewCatalog(warehouse, SETTINGS)
    assert (rows(reopened.view("kept")), rows(reopened.view("replaced"))) == (
        [(1,)],
        [(2,)],
    )


def test_refresh_preserves_analyst_override_of_standard_view(publish, catalog):
    catalog.publish_standard_views()
    publish({"top_spenders.sql": "SELECT 'mine' AS edition"})
    catalog.publish_standard_views()
    assert catalog.names() == sorted(STANDARD_VIEWS)
    assert rows(catalog.view("top_spenders")) == [("mine",)]


def test_view_cannot_read_files_outside_star_schema(publish, sample_dir):
    script = f"SELECT * FROM parquet.`{sample_dir}/stg_orders.parquet`"
    assert publish({"raw.sql": script}) == {"raw": ("failed", None)}


def test_registered_views_can_be_queried_by_name(spark, publish, catalog):
    catalog.publish_standard_views()
    publish(
        {"free_trailers.sql": "SELECT trailer_id FROM dim_trailer WHERE is_available"}
    )
    catalog.register()
    assert rows(spark.table("free_trailers")) == [(1,), (8,)]
    assert rows(spark.sql("SELECT count(*) AS n FROM top_spenders")) == [(6,)]


def test_provided_scripts_have_expected_publish_outcomes(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    outcomes = {
        row.view_name: row
        for row in publishing.publish_views(spark, data_dir).collect()
    }
    unpublished = {
        name: row.status for name, row in outcomes.items() if row.status != "published"
    }
    assert unpublished == {
        **dict.fromkeys(["to_write", "placeholder"], "skipped"),
        **dict.fromkeys(
            ["lone_semicolon", "half_done", "car_wash_visits", "old_margin"], "failed"
        ),
    }
    assert sql_result(
        data_dir, "costed_orders", "SELECT count(product_id) FROM result"
    ) == [(outcomes["shop_receipts"].row_count,)]


def test_partial_export_preserves_previous_extract_of_failed_view(
    publish, catalog, warehouse
):
    catalog.publish_standard_views()
    publish({"margin.sql": "SELECT 7 AS margin"})
    assert export_views(warehouse, SETTINGS).status == "completed"
    publish({"margin.sql": "SELECT array(7) AS not_for_csv"})
    export = export_views(warehouse, SETTINGS)

    assert rows(export.summary(warehouse.spark)) == [(7, 6, 1, 39, "margin", "partial")]
    assert rows(read_extract(warehouse, "margin")) == [(7,)]
    assert read_extract(warehouse, "rolling_orders_sum").count() == 13
    assert list(reports(warehouse, "export-summary")[-1]["failed_views"]) == ["margin"]
    assert reports(warehouse, "export-report")[-1]["refresh_status"] == "partial"


def test_export_falls_back_to_standard_views_when_catalog_is_empty(catalog, warehouse):
    assert catalog.names() == []
    assert sorted(export_views(warehouse, SETTINGS).extracts) == sorted(STANDARD_VIEWS)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_extracts_match_reference_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        warehouse = store_star(spark, data_dir, SETTINGS, None)
        export_views(warehouse, SETTINGS)
    for name in STANDARD_VIEWS:
        assert to_multiset(read_extract(warehouse, name).collect()) == to_multiset(
            sql_result(data_dir, name)
        )


@pytest.mark.parametrize(
    "changes",
    [
        {
            "total_cost": "if(order_id = 1, NULL, total_cost)",
            "fuel_cost": "NULL + fuel_cost",
        },
        {
            c: f"if(order_id % 2 = 0, NULL, {c})"
            for c in ("order_id", "order_date", "fuel_type")
        },
        {"total_cost": "CAST(7 AS decimal(18,2))"},
        {"order_date": "DATE '2025-06-01'", "fuel_type": "'LPG'"},
    ],
    ids=["null costs", "null keys", "all tied", "one day"],
)
def test_views_from_daily_totals_match_views_from_facts(
    spark, catalog, warehouse, changes
):
    star = warehouse.read_star()
    facts = star.fct_orders.withColumns(
        {column: expr(sql) for column, sql in changes.items()}
    )
    star = replace(star, fct_orders=materialize(facts.union(facts), "facts"))
    totals = materialize(views.day_totals(star.fct_orders), "totals")
    assert rows(views.daily_sales(totals)) == rows(views.daily_sales(star.fct_orders))
    for name in views.VIEWS_ON_TOTALS:
        actual_df = views.standard_view(name, star, SETTINGS, totals)
        expected_df = STANDARD_VIEWS[name](star, SETTINGS)
        assert (actual_df.dtypes, rows(actual_df)) == (
            expected_df.dtypes,
            rows(expected_df),
        )


def test_export_succeeds_when_shared_daily_totals_fail(catalog, warehouse, monkeypatch):
    def failing_day_totals(facts):
        return facts.selectExpr("CAST(raise_error('made to fail') AS int) AS nothing")

    monkeypatch.setattr("forecourt.plans.catalog.day_totals", failing_day_totals)
    export = export_views(warehouse, SETTINGS)
    assert rows(export.summary(warehouse.spark)) == [(6, 6, 0, 39, "", "completed")]


def test_export_writes_error_report_when_warehouse_is_not_built(warehouse):
    with pytest.raises(NotBuiltError):
        export_views(warehouse, SETTINGS)
    assert [report["status"] for report in reports(warehouse, "export-error")] == [
        "failed"
    ]


def test_extract_round_trips_through_standard_csv_reader(spark, awkward_dir):
    extract = publishing.export_spend_extract(spark, awkward_dir)
    records = []
    for file in extract.inputFiles():
        with Path(file.removeprefix("file:")).open(
            newline="", encoding="utf-8"
        ) as csv_file:
            header, *data_rows = csv.reader(csv_file)
        assert header == extract.columns
        records += data_rows
    expected = [
        list(map(str, row)) for row in sql_result(awkward_dir, "rolling_orders_sum")
    ]
    assert sorted(records) == sorted(expected)
    assert any("\n" in name for name, *_ in records)


def test_view_with_runtime_error_is_not_published(publish, catalog):
    publish({"names.sql": "SELECT 1 AS edition"})
    failing_scripts = {
        "names.sql": "SELECT cast(full_name AS int) AS edition FROM dim_customer"
    }
    assert publish(failing_scripts) == {"names": ("failed", None)}
    assert rows(catalog.view("names")) == [(1,)]


def test_register_skips_broken_views_and_does_not_shadow_tables(
    spark, publish, catalog, warehouse
):
    warehouse.views.commit(
        warehouse.views.current(), {"stale": {"sql": "SELECT * FROM gone"}}
    )
    publish(
        {"Dim_Fuel.sql": "SELECT 1 AS one", "sales.sql": "SELECT fuel_id FROM dim_fuel"}
    )
    assert list(catalog.register()) == ["stale"]
    row_counts = [
        spark.table(name).count() for name in ("dim_fuel", "sales", "dim_fuel_view")
    ]
    assert row_counts == [4, 4, 1]


def test_fuel_chart_uses_published_view_definition(spark, sample_dir, tmp_path):
    warehouse = store_star(spark, sample_dir, SETTINGS, None)
    script = "SELECT 'all' AS fuel_type, sum(fuel_cost) AS total_cost FROM fct_orders"
    (tmp_path / "top_fuel_revenue.sql").write_text(script)
    ViewCatalog(warehouse, SETTINGS).publish_folder(str(tmp_path))
    chart = dashboard.dash_fuel_revenue(spark, sample_dir, out_dir=warehouse.root)
    assert rows(chart) == [("all", 1249)]
