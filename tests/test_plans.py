"""The physical plans hold up when no parent is small enough to broadcast and one id is hot."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from forecourt.entities import CUSTOMERS, FUEL, ORDERS, PRODUCTS, TRAILERS
from forecourt.operators.facts import FCT_ORDERS_COLUMNS, build_facts_with_rejects
from forecourt.operators.joins import StaticParents
from forecourt.operators.skew import Salting
from forecourt.operators.views import top_customers
from forecourt.plans.export import export_views
from forecourt.queries import audit, cleaning, customers, estimates, sales, star, views
from forecourt.queries.equivalent_sql import equivalent_sql
from forecourt.queries.inputs import StagedWarehouse
from forecourt.session import session_settings
from forecourt.sources.scratch import materialize
from tests.samples import write_tables
from tests.support import (
    SETTINGS,
    assert_matches_sql,
    to_multiset,
    busiest_share,
    final_plan,
)

# Thresholds scaled down so that a few thousand rows behave like billions.
LARGE_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.files.minPartitionNum": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.maxMetadataStringLength": "2000",
}


@pytest.fixture(autouse=True)
def large_cluster(spark):
    with session_settings(spark, LARGE_CLUSTER_CONF):
        yield


@pytest.mark.parametrize(
    "query",
    [
        views.top_fuel_revenue,
        views.top_spenders,
        views.top_spenders_by_customer,
        views.top_customers,
        views.rolling_orders_sum,
        views.top_weeks_revenue,
        audit.text_plate_revenue,
        audit.fuel_sale_reconciliation,
        sales.sales_cube,
        sales.product_stock_cover,
        customers.cohort_retention,
        estimates.approx_monthly_buyers,
    ],
    ids=lambda query: query.__name__,
)
def test_reports_build_the_facts_once_inside_the_jvm(
    spark, sample_dir, monkeypatch, query
):
    stored = []

    def record(rows, purpose):
        stored.append(rows)
        return materialize(rows, purpose)

    monkeypatch.setattr("forecourt.queries.inputs.materialize", record)
    result = query(spark, sample_dir)
    plan = "\n".join(map(final_plan, [*stored, result]))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)
    scans = re.findall(r"FileScan parquet .*?/(stg_\w+)\.parquet", plan)
    assert (scans.count("stg_orders"), scans.count("stg_fuel")) == (1, 1)


def test_fuel_sales_are_shuffled_once_for_both_their_key_check_and_the_join(
    spark, sample_dir
):
    plan = final_plan(views.top_fuel_revenue(spark, sample_dir))
    # One shuffle of the orders, and one of the sales.
    assert len(re.findall(r"Exchange hashpartitioning\((matched_)?fuel_id", plan)) == 2


def test_filters_and_columns_reach_the_order_scan(spark, sample_dir):
    plan = final_plan(views.top_fuel_revenue(spark, sample_dir))
    scans = [line for line in plan.splitlines() if "stg_orders.parquet" in line]
    assert scans
    for scan in scans:
        assert "EqualTo(order_status,completed)" in scan
        assert "GreaterThanOrEqual(order_date,2022-07-30)" in scan
        assert not re.search("order_id|received_at|source_file", scan)


def test_the_loyalty_window_prunes_stored_months(spark, sample_dir):
    stored = star.store_star(spark, sample_dir, SETTINGS, None).read_star()
    plan = final_plan(top_customers(stored.fct_orders, stored.dim_customer, SETTINGS))
    assert re.search(r"PartitionFilters: \[[^\]]*order_month#\d+ >= 2025-01-01", plan)


def test_facts_are_shuffled_only_to_meet_their_parents(spark, sample_dir, monkeypatch):
    written, write = [], DataFrameWriter.parquet

    def record(writer, path, **options):
        written.append(writer._df)
        write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record)
    result = star.build_star_schema(spark, sample_dir)
    assert_matches_sql(result, sample_dir, equivalent_sql("build_star_schema"))
    (facts,) = [rows for rows in written if "order_month" in rows.columns]
    plan = facts._jdf.queryExecution().executedPlan().toString()
    shuffled_by = re.findall(r"Exchange \w+\((?:matched_)?(\w+)", plan)
    assert set(shuffled_by) == {
        parent.id for parent in (CUSTOMERS, FUEL, TRAILERS, PRODUCTS)
    }


@pytest.fixture
def scans(monkeypatch) -> list[str]:
    """Collects the file scans of every write and of every search for hot ids."""
    found = []

    def watch(owner, method, rows_of):
        original = getattr(owner, method)

        def record(*args, **options):
            found.extend(re.findall(r"FileScan .*", final_plan(rows_of(*args))))
            return original(*args, **options)

        monkeypatch.setattr(owner, method, record)

    watch(DataFrameWriter, "parquet", lambda writer, path: writer._df)
    watch(DataFrameWriter, "csv", lambda writer, path: writer._df)
    watch(Salting, "hot_values", lambda salting, rows, columns: rows)
    return found


def test_an_export_reads_all_facts_only_twice(spark, sample_dir, scans):
    export = export_views(star.store_star(spark, sample_dir, SETTINGS, None), SETTINGS)
    assert export.status == "completed"
    facts = [scan for scan in scans if "/fct_orders-" in scan]
    recent = sum(">= 2025-01-01" in scan for scan in facts)
    costly = sum("GreaterThanOrEqual(total_cost" in scan for scan in facts)
    assert (len(facts) - recent - costly, recent, costly) == (2, 1, 2)


def test_unused_trailer_columns_cause_no_second_scan_of_the_orders(
    spark, tmp_path, scans
):
    # A made-up business with missing and repeated ids, in which most orders have no trailer.
    ids = [*range(24_000), 0, None]
    day = date(2025, 6, 1)
    tables = {
        CUSTOMERS: [(n, "Made", f"Up {n}", None) for n in ids],
        FUEL: [(n, "LPG", 30, 300, None) for n in ids],
        TRAILERS: [
            (n, str(n) if n % 8 else None, "available", None, None) for n in range(1000)
        ],
        PRODUCTS: [(1, "chips", 1, 100)],
        ORDERS: [
            (n, "completed", day, n, n if n in range(2000) else None, 1, n) for n in ids
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    files = StagedWarehouse(spark, data_dir).store_parents()[TRAILERS].inputFiles()
    size = sum(Path(file.removeprefix("file:")).stat().st_size for file in files)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(size * 3 // 4)}
    ):
        facts = star.store_star(spark, data_dir, SETTINGS, None).read_star().fct_orders
    # One scan finds the hot ids, and the other feeds the joins.
    assert sum("stg_orders.parquet" in scan for scan in scans) == 2
    assert_matches_sql(
        facts.select(*FCT_ORDERS_COLUMNS), data_dir, equivalent_sql("fct_orders")
    )


def test_only_a_small_batch_filters_its_parents_before_they_are_shuffled(
    spark, data_root
):
    staged = StagedWarehouse(spark, str(data_root / "sf0.001"))
    stored = staged.store_parents()
    everything = staged.raw(ORDERS)
    batch = everything.where("received_at >= '2025-05-01'")
    assert StaticParents(stored).needed_by(everything)[FUEL] is stored[FUEL]
    assert (
        StaticParents(stored, max_broadcast=100).needed_by(batch)[FUEL] is stored[FUEL]
    )

    facts = build_facts_with_rejects(
        batch, StaticParents(stored).needed_by(batch), SETTINGS
    )
    assert to_multiset(facts.collect()) == to_multiset(
        build_facts_with_rejects(batch, stored, SETTINGS).collect()
    )
    plan = final_plan(facts)
    for parent in (CUSTOMERS, FUEL, TRAILERS):
        above_scan = plan[: plan.index(f"/forecourt-{parent.name}-")]
        assert above_scan.rindex("Exchange hashpartitioning") < above_scan.rindex(
            "LeftSemi"
        )


@pytest.fixture(scope="module")
def copies_dir(tmp_path_factory) -> str:
    """A made-up business where a third of the orders, in 16 files, are copies of the largest."""
    ids = range(24_000)
    folder = tmp_path_factory.mktemp("copies")
    parents = {
        CUSTOMERS: [(n, "Made", f"Up {n}", None) for n in ids],
        FUEL: [(n, "LPG", 30_000 - n, 300, None) for n in ids],
        TRAILERS: [(n, None, "available", None, None) for n in ids],
        PRODUCTS: [(n, "chips", 1, 100) for n in ids],
    }
    keys = [n if n % 3 else 0 for n in ids]
    orders = [(key, "completed", date(2025, 6, 1), *[key] * 4) for key in keys]
    return write_tables(folder, {**parents, ORDERS: orders}, order_files=16)


@pytest.mark.parametrize(
    "query",
    [
        cleaning.clean_orders,
        cleaning.promote_orders,
        star.fct_orders,
        views.top_spenders,
    ],
    ids=lambda query: query.__name__,
)
def test_copies_of_one_order_never_meet_in_one_task(spark, copies_dir, query):
    frame = query(spark, copies_dir)
    assert_matches_sql(frame, copies_dir, equivalent_sql(query.__name__))
    assert busiest_share(frame) < 0.3


def test_the_hot_ids_of_the_orders_also_spread_the_stored_facts(
    spark, copies_dir, monkeypatch
):
    searched, search = [], Salting.hot_values

    def record(salting, rows, columns):
        searched.append(set(columns))
        return search(salting, rows, columns)

    monkeypatch.setattr(Salting, "hot_values", record)
    # Only the calendar is small enough to broadcast.
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        result = star.build_star_schema(spark, copies_dir)
        assert searched == [
            {parent.id for parent in (CUSTOMERS, FUEL, TRAILERS, PRODUCTS)}
        ]
        assert_matches_sql(result, copies_dir, equivalent_sql("build_star_schema"))
        assert busiest_share(result) < 0.3


def test_trailers_without_a_registry_number_do_not_crowd_the_null_key(
    spark, copies_dir
):
    plan = final_plan(star.build_star_schema(spark, copies_dir))
    assert re.search(
        r"Exchange hashpartitioning\(CASE WHEN \(?isnull\(trailer_key", plan
    )


def test_hot_ids_neither_block_filters_nor_shuffle_a_parent_twice(spark, copies_dir):
    plan = final_plan(views.top_fuel_revenue(spark, copies_dir))
    assert "SPARK_PARTITION_ID" not in plan and "Generate" not in plan
    for scan in re.findall(r".*stg_orders\.parquet.*", plan):
        assert "EqualTo(order_status,completed)" in scan
        assert "GreaterThanOrEqual(order_date,2022-07-30)" in scan
    fuel_scans = re.findall(r".*stg_fuel\.parquet.*", plan)
    assert sum("EqualTo(fuel_id,0)" not in scan for scan in fuel_scans) == 1
    assert "hashpartitioning(matched_fuel_id" not in plan
