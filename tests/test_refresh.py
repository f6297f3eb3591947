"""Tests for the end-to-end refresh, its failure handling, and the delivery watcher."""

import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from forecourt import cli
from forecourt.entities import CUSTOMERS, ENTITIES, ORDERS
from forecourt.errors import RefreshFailedError
from forecourt.operators.star import resolve_keys
from forecourt.plans.catalog import ViewCatalog
from forecourt.plans.export import read_extract
from forecourt.plans.refresh import refresh
from forecourt.plans.warehouse import Warehouse
from forecourt.queries.refresh import incremental_refresh
from forecourt.session import session_settings
from forecourt.sources.deliveries import Deliveries
from forecourt.streaming.deliveries import DeliveryWatcher
from tests.samples import write_delivery, sample_csv, write_tables
from tests.support import SETTINGS, reports, rows

SINGLE_CUSTOMER_CSV = "customer_id,first_name,last_name\n1,May,Only\n"


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def deliveries(spark, inbox) -> Deliveries:
    return Deliveries(spark, str(inbox))


def fail(*_):
    raise OSError("made-up failure")


def outcomes(report: dict) -> dict[str, str]:
    return {step["name"]: step["outcome"] for step in report["steps"]}


def buyers(warehouse) -> set[str]:
    return {name for (name,) in rows(resolve_keys(warehouse.read_star()), "full_name")}


def test_rerun_recovers_from_interrupted_refresh(
    warehouse, inbox, deliveries, monkeypatch
):
    write_delivery(inbox, "2025_05", customers=SINGLE_CUSTOMER_CSV)
    write_delivery(inbox, "2025_06")
    refresh(warehouse, deliveries, replace(SETTINGS, as_of=date(2025, 6, 30)))

    with monkeypatch.context() as patch, pytest.raises(
        RefreshFailedError, match="star"
    ):
        patch.setattr(warehouse.star, "publish", fail)
        refresh(warehouse, deliveries, SETTINGS)
    failed_report = reports(warehouse, "refresh")[-1]
    assert failed_report["status"] == "failed"
    assert list(outcomes(failed_report).items())[-1] == ("star", "failed")
    assert buyers(warehouse) == {"May Only"}

    assert refresh(warehouse, deliveries, SETTINGS).status == "succeeded"
    assert buyers(warehouse) == {"Ada Nowak", "Ben Kowal", "Cy Lis", "Eve Sowa"}
    assert warehouse.read_star().fct_orders.count() == 16
    archived_counts_df = warehouse.archive.read(CUSTOMERS).groupBy("period").count()
    assert rows(archived_counts_df) == [("2025_05", 1), ("2025_06", 5)]


def test_archive_failure_is_recorded_and_refresh_continues(
    warehouse, inbox, deliveries, monkeypatch
):
    write_delivery(inbox, "2025_06")
    monkeypatch.setattr(warehouse.archive, "save", fail)
    settings = replace(SETTINGS, numeric_registry=False)
    assert refresh(warehouse, deliveries, settings).status == "partial"
    (report,) = reports(warehouse, "refresh")
    assert outcomes(report) == {
        **dict.fromkeys(
            ["load", "clean", "promote", "star", "views", "export"], "succeeded"
        ),
        "archive": "failed",
    }
    assert report["steps"][1]["details"]["orders_quarantine"] == 4
    # With registry numbers kept as strings, revenue includes the order whose trailer
    # has an alphanumeric one.
    assert dict(rows(read_extract(warehouse, "top_fuel_revenue")))["PB95"] == 390


def test_cli_exit_codes_reflect_command_outcome(warehouse, inbox, tmp_path):
    def run_command(command: str, *args: str) -> int:
        return cli.main([command, warehouse.root, *args, "--as-of", "2025-07-30"])

    assert run_command("refresh", str(inbox)) == cli.FAILED
    assert run_command("export") == cli.FAILED
    write_delivery(inbox, "2025_06")
    assert run_command("refresh", str(inbox)) == cli.SUCCEEDED

    (tmp_path / "days.sql").write_text("SELECT * FROM dim_date")
    (tmp_path / "broken.sql").write_text("SELECT (")
    assert run_command("publish", str(tmp_path)) == cli.PARTIAL
    star_tables = warehouse.star.stored()
    assert (
        cli.main(["export", warehouse.root, "--as-of", "2025-09-15"]) == cli.SUCCEEDED
    )
    report = reports(warehouse, "refresh")[-1]
    assert (list(outcomes(report)), report["period"]) == (["export"], "2025_06")
    assert warehouse.star.stored() == star_tables
    assert read_extract(warehouse, "days").count() == 1462


def test_check_command_exit_code_flags_invalid_delivery(spark, inbox):
    assert cli.main(["check", str(inbox / "misspelt")]) == cli.FAILED
    write_delivery(inbox, "2025_05")
    assert cli.main(["check", str(inbox)]) == cli.SUCCEEDED
    write_delivery(inbox, "2025_06", customers=SINGLE_CUSTOMER_CSV)
    assert cli.main(["check", str(inbox)]) == cli.PARTIAL


def test_query_command_writes_result_using_cli_settings(spark, sample_dir, tmp_path):
    args = [
        sample_dir,
        str(tmp_path / "result"),
        "--as-of",
        "2025-07-30",
        "--text-plates",
    ]
    assert cli.main(["query", "views.no_such_view", *args]) == cli.FAILED
    assert cli.main(["query", "views.top_fuel_revenue", *args]) == cli.SUCCEEDED
    assert dict(rows(spark.read.parquet(str(tmp_path / "result"))))["PB95"] == 390


def test_watcher_handles_restarts_and_late_arriving_periods(
    warehouse, inbox, deliveries
):
    def run_watcher() -> tuple[str | None, dict[str, int], int]:
        DeliveryWatcher(warehouse, deliveries, SETTINGS).catch_up()
        row_counts = {
            period: t.rows for period, t in warehouse.archive.contents(ORDERS).items()
        }
        return (
            warehouse.current_period(),
            row_counts,
            warehouse.archive.folder.current().number,
        )

    write_delivery(inbox, "2025_06", orders=None)
    assert run_watcher() == (None, {}, 0)
    write_delivery(inbox, "2025_05")
    assert run_watcher() == ("2025_05", {"2025_05": 18}, 1)
    assert run_watcher() == ("2025_05", {"2025_05": 18}, 1)

    write_delivery(inbox, "2025_02", orders="")
    write_delivery(inbox, "2025_13")
    assert run_watcher() == ("2025_05", {"2025_02": 0, "2025_05": 18}, 2)
    assert read_extract(warehouse, "top_spenders").count() == 6

    write_delivery(inbox, "2025_06", customers=SINGLE_CUSTOMER_CSV)
    assert run_watcher() == ("2025_06", {"2025_02": 0, "2025_05": 18, "2025_06": 7}, 3)
    assert set(rows(read_extract(warehouse, "top_spenders"), "full_name")) == {
        ("May Only",)
    }
    assert warehouse.archive.contents(ORDERS)["2025_02"].load_date == "2025-03-01"


def test_running_watcher_ingests_orders_from_part_files(warehouse, inbox, deliveries):
    query = DeliveryWatcher(warehouse, deliveries, SETTINGS).start(every="1 second")
    try:
        write_delivery(inbox, "2025_06", orders=None)
        upload_dir = inbox / "2025_06" / "orders.csv.upload"
        upload_dir.mkdir()
        header, *lines = sample_csv(ORDERS).splitlines(keepends=True)
        for part in (0, 1):
            (upload_dir / f"part-{part}.csv").write_text(
                "".join([header, *lines[part::2]])
            )
        query.processAllAvailable()
        assert warehouse.current_period() is None
        upload_dir.rename(upload_dir.with_suffix(""))
        query.processAllAvailable()
        # As of 1 July, the date dimension still covers the order dated 29 July 2022.
        assert warehouse.read_star().fct_orders.count() == 17
    finally:
        query.stop()


def test_watcher_records_failed_periods_and_continues(warehouse, inbox, deliveries):
    duplicate_id_csv = sample_csv(CUSTOMERS) + "1,Twice,Over,active\n"
    write_delivery(inbox, "2025_03")
    write_delivery(inbox, "2025_04", customers=duplicate_id_csv)
    write_delivery(inbox, "2025_05")
    write_delivery(inbox, "2025_06", customers=duplicate_id_csv)
    watcher = DeliveryWatcher(
        warehouse, deliveries, replace(SETTINGS, strict_keys=True)
    )
    watcher.catch_up()
    assert {
        period: outcome["status"] for period, outcome in watcher.outcomes().items()
    } == {
        **dict.fromkeys(["2025_03", "2025_05"], "done"),
        **dict.fromkeys(["2025_04", "2025_06"], "failed"),
    }
    assert warehouse.current_period() == "2025_05"
    assert list(warehouse.archive.contents(ORDERS)) == ["2025_03", "2025_05"]

    write_delivery(inbox, "2025_04")
    retry_args = [
        "watch",
        warehouse.root,
        str(inbox),
        "--strict-keys",
        "--retry-failed",
    ]
    assert cli.main(retry_args) == cli.PARTIAL
    assert watcher.failed_periods() == ["2025_06"]
    assert list(warehouse.archive.contents(ORDERS)) == ["2025_03", "2025_04", "2025_05"]


def test_strict_refresh_commits_nothing_on_duplicate_keys(warehouse, inbox, deliveries):
    write_delivery(
        inbox, "2025_06", customers=sample_csv(CUSTOMERS) + "1,Twice,Over,active\n"
    )
    with pytest.raises(RefreshFailedError, match="customers holds id 1 on 2 rows"):
        refresh(warehouse, deliveries, replace(SETTINGS, strict_keys=True))
    assert not list(Path(warehouse.root).glob("*/commits"))


def test_refresh_shuffles_orders_once_per_parent_table(
    spark, warehouse, inbox, deliveries, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    write_delivery(inbox, "2025_06")
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        refresh(warehouse, deliveries, SETTINGS)
    order_plans = "".join(plan for plan in plans if "order_id" in plan)
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((?!matched_)(\w+_id)#", order_plans
    )
    assert sorted(shuffle_keys) == [
        "customer_id",
        "fuel_id",
        "product_id",
        "trailer_id",
    ]
    assert warehouse.read_star().fct_orders.count() == 16


def test_stable_paths_and_catalog_views_reflect_latest_refresh(
    spark, inbox, deliveries, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), schema="reporting")

    def read_top_customer_names() -> list[set]:
        path = f"{warehouse.root}/extracts/current/top_customers.csv"
        extract_df = spark.read.csv(path, header=True)
        view_df = spark.newSession().sql("SELECT * FROM reporting.top_customers")
        return [
            {name for (name,) in rows(df, "customer_name")}
            for df in (extract_df, view_df)
        ]

    write_delivery(inbox, "2025_05", customers=SINGLE_CUSTOMER_CSV, trailers="")
    refresh(warehouse, deliveries, replace(SETTINGS, as_of=date(2025, 6, 30)))
    assert read_top_customer_names() == [{"May Only"}] * 2
    assert spark.table("reporting.dim_trailer").filter("is_available").isEmpty()
    (tmp_path / "plain.sql").write_text("SELECT count(*) FROM dim_customer")
    (tmp_path / "qualified.sql").write_text(
        "SELECT count(*) AS n FROM reporting.dim_customer"
    )
    (tmp_path / "raw.sql").write_text(f"SELECT * FROM text.`{inbox}/2025_05/fuel.csv`")
    publish_outcomes = ViewCatalog(warehouse, SETTINGS).publish_folder(str(tmp_path))
    assert [outcome.status for outcome in publish_outcomes] == [
        "published",
        "published",
        "failed",
    ]

    write_delivery(inbox, "2025_06")
    assert refresh(warehouse, deliveries, SETTINGS).status == "succeeded"
    assert read_top_customer_names() == [{"Ada Nowak", "Ben Kowal", "Cy Lis"}] * 2
    for name in ("plain", "qualified"):
        assert spark.newSession().table(f"reporting.{name}").collect() == [(5,)]
    for period, expected_count in [("2025_05", 1), ("2025_06", 5)]:
        path = f"{warehouse.root}/archive/current/{period}/customers.csv"
        assert spark.read.csv(path, header=True).count() == expected_count
    assert any(
        "/extracts/data/top_customers-" in path for path in warehouse.superseded()
    )


def test_incremental_refresh_follows_arrival_order_and_reports_failed_periods(
    spark, tmp_path, monkeypatch
):
    arrivals = ["2025_04", "2025_06", "2025_05"]
    files = {
        f"{period}/{e.file_name}": sample_csv(e)
        for period in arrivals
        for e in ENTITIES
    }
    files["2025_04/customers.csv"] += "1,Twice,Over,active\n"
    batches = []
    original_process = DeliveryWatcher.process

    def capture_batch(watcher, periods):
        batches.append(sorted(periods))
        original_process(watcher, periods)

    monkeypatch.setattr(DeliveryWatcher, "process", capture_batch)
    settings = replace(SETTINGS, strict_keys=True)
    result_df = incremental_refresh(spark, write_tables(tmp_path, {}, files), settings)
    assert batches == [["2025_04", "2025_06"], ["2025_05"]]
    assert rows(result_df, "period", "archived_orders", "is_current") == [
        ("2025_04", 0, False),
        ("2025_05", 18, False),
        ("2025_06", 18, True),
    ]
