"""Tests for CSV delivery ingestion. The corrupt files and malformed rows are synthetic."""

from dataclasses import astuple, replace
from datetime import date
from pathlib import Path

import pytest

from forecourt.entities import CUSTOMERS, FUEL, ORDERS
from forecourt.errors import MissingDeliveryError
from forecourt.plans import steps
from forecourt.sources.deliveries import Deliveries
from forecourt.sources.files import FileSystem
from forecourt.sources.packed import unpack_deliveries
from forecourt.sources.tables import read_table, create_local_df
from tests.samples import write_delivery, sample_csv
from tests.support import SETTINGS, final_plan, rows


@pytest.fixture
def load(spark, warehouse, tmp_path):
    def run_load(settings=SETTINGS):
        results = steps.load(warehouse, Deliveries(spark, str(tmp_path)), settings)
        return {result.entity: astuple(result)[1:] for result in results}

    return run_load


def test_january_run_loads_only_previous_december(load, warehouse, tmp_path):
    write_delivery(tmp_path, "2024_12", customers="customer_id\n12\n")
    write_delivery(tmp_path, "2025_01", customers="customer_id\n1\n")
    load(replace(SETTINGS, as_of=date(2025, 1, 31)))
    assert rows(warehouse.staging.tables()[CUSTOMERS]) == [
        (12, None, None, None, "customers.csv")
    ]


def test_missing_delivery_directory_raises(load, tmp_path):
    write_delivery(tmp_path, "2025_05")
    with pytest.raises(MissingDeliveryError):
        load()


def test_columns_map_by_exact_name_and_values_are_preserved(load, warehouse, tmp_path):
    csv_text = (
        '﻿last_name,remark,"customer_id",first_name,Customer_Status\r\n'
        '"Lis, ""jr""",x,1,  Żo\\ ,active\r\n'
        '"",x,2, \r\n'
        "   \r\n"
        "#3,x,3,Cy,active,surplus\r\n"
    )
    write_delivery(tmp_path, "2025_06", customers=csv_text)
    assert load()["customers"] == ("loaded", 3, 3, 0)
    assert rows(warehouse.staging.tables()[CUSTOMERS], *CUSTOMERS.columns) == [
        (1, "  Żo\\ ", 'Lis, "jr"', None),
        (2, " ", None, None),
        (3, "Cy", "#3", None),
    ]


def test_malformed_rows_are_quarantined_and_valid_rows_load(load, warehouse, tmp_path):
    header = "transaction_date,amount,fuel_id"
    write_delivery(
        tmp_path,
        "2025_06",
        fuel=f"{header}\n2025-06-31,abc,1\n2025-06-30,5,2\n{header}\n",
    )
    assert load()["fuel"] == ("loaded", 3, 1, 2)
    error_columns = ["column_name", "bad_value", "bad_fields", "fields"]
    assert rows(warehouse.staging.quarantine(FUEL), *error_columns) == [
        ("amount", "abc", 2, ["2025-06-31", "abc", "1"]),
        ("fuel_id", "fuel_id", 3, header.split(",")),
    ]


def test_unusable_files_produce_empty_tables(load, warehouse, tmp_path):
    write_delivery(tmp_path, "2025_05")
    load(replace(SETTINGS, as_of=date(2025, 6, 1)))
    unusable_files = {
        "customers": None,
        "fuel": "",
        "trailers": "trailer_id\n\n",
        "products": b"\xff\n1",
    }
    write_delivery(tmp_path, "2025_06", **unusable_files)
    assert load() == {
        "customers": ("missing", 0, 0, 0),
        "fuel": ("empty", 0, 0, 0),
        "trailers": ("no_rows", 0, 0, 0),
        "products": ("unreadable", 0, 0, 0),
        "orders": ("loaded", 24, 24, 0),
    }
    assert [df.count() for df in warehouse.staging.tables().values()] == [
        0,
        0,
        0,
        0,
        24,
    ]


@pytest.mark.parametrize("header", ["", "   "])
def test_blank_header_maps_no_columns_and_drops_no_rows(load, tmp_path, header):
    write_delivery(tmp_path, "2025_06", fuel=f"{header}\n1,LPG\n2,LPG\n")
    assert load()["fuel"] == ("loaded", 2, 2, 0)


def deliver_damaged_fuel(spark, root: Path, period: str) -> None:
    write_delivery(root, period, fuel=None)
    path = root / period / "fuel.csv"
    FileSystem(spark).write_text(str(path), "fuel_id\n" + "1\n" * 200_000)
    # Modify the last line to cause a checksum mismatch at the end of the file.
    path.write_bytes(path.read_bytes()[:-2] + b"2\n")


def test_file_corrupted_after_header_is_skipped_entirely(spark, load, tmp_path):
    deliver_damaged_fuel(spark, tmp_path, "2025_06")
    results = load()
    assert results["fuel"] == ("unreadable", 0, 0, 0)
    assert results["orders"] == ("loaded", 24, 24, 0)


def test_corrupt_file_does_not_affect_other_periods(spark, warehouse, tmp_path):
    write_delivery(tmp_path, "2025_05", fuel="fuel_id\n5\n")
    deliver_damaged_fuel(spark, tmp_path, "2025_06")
    deliveries = Deliveries(spark, str(tmp_path))
    steps.load_periods(warehouse, deliveries, deliveries.periods(), SETTINGS, [FUEL])
    assert rows(warehouse.staging.tables()[FUEL], "period", "fuel_id") == [
        ("2025_05", 5)
    ]
    assert rows(
        deliveries.check().filter("status != 'ready'"), "period", "file_name", "status"
    ) == [("2025_06", "fuel.csv", "unreadable")]


def test_periods_with_the_same_header_share_one_scan(spark, tmp_path):
    root = tmp_path / "1999_01" / "fuel.csv" / "in box"
    periods = [f"2024_{month:02d}" for month in range(1, 13)]
    for period in periods:
        write_delivery(root, period, fuel=f"fuel_id,fuel_type\n1,{period}\n")
    write_delivery(root, "2025_01", fuel="fuel_type,fuel_id\n2025_01,1\n")
    deliveries = Deliveries(spark, str(root))
    files = [
        deliveries.files(period)[FUEL.file_name] for period in deliveries.periods()
    ]
    fuel_df = deliveries.read(FUEL, files)
    assert final_plan(fuel_df).count("FileScan csv") == 2
    assert rows(fuel_df, "period", "fuel_type") == [
        (p, p) for p in [*periods, "2025_01"]
    ]


def test_multiline_option_parses_quoted_line_breaks(load, warehouse, tmp_path):
    write_delivery(
        tmp_path,
        "2025_06",
        customers='customer_id,last_name\n1,"Two\nLines"\n  \n\n2,Lis\n',
    )
    assert load(replace(SETTINGS, multiline_csv=True))["customers"] == (
        "loaded",
        2,
        2,
        0,
    )
    assert rows(warehouse.staging.tables()[CUSTOMERS], "last_name") == [
        ("Lis",),
        ("Two\nLines",),
    ]


def unpack(spark, data_dir: str, **options) -> Path:
    tables = [
        read_table(spark, data_dir, name)
        for name in ("delivery_files", "delivery_lines")
    ]
    return Path(unpack_deliveries(*tables, **options).removeprefix("file:"))


def test_unpacking_restores_files_byte_for_byte(spark, sample_dir):
    root = unpack(spark, sample_dir)
    assert (root / "2025_06" / "orders.csv").read_text() == sample_csv(ORDERS)


def test_part_files_load_same_as_single_file(spark, warehouse, awkward_dir):
    single_file_root = unpack(spark, awkward_dir)
    multipart_root = unpack(spark, awkward_dir, lines_per_part=200)
    assert len(list((multipart_root / "2025_06" / "orders.csv").glob("part-*"))) > 3

    def load_and_collect(root: Path) -> tuple:
        deliveries = Deliveries(spark, str(root))
        results = steps.load(warehouse, deliveries, SETTINGS)
        return (
            results,
            rows(deliveries.check()),
            rows(warehouse.staging.tables()[ORDERS]),
        )

    assert load_and_collect(multipart_root) == load_and_collect(single_file_root)


def test_directories_without_usable_part_files_are_reported(spark, tmp_path):
    write_delivery(tmp_path, "2025_06", fuel=None)
    contents = {
        "fuel.csv/_SUCCESS": "done",
        "old/a.csv": "id\n1\n",
        "old/day=1/b.csv": "id\n2\n",
    }
    for name, text in contents.items():
        (tmp_path / "2025_06" / name).parent.mkdir(exist_ok=True)
        (tmp_path / "2025_06" / name).write_text(text)
    issues_df = Deliveries(spark, str(tmp_path)).check().filter("status != 'ready'")
    assert rows(issues_df, "file_name", "status", "data_lines") == [
        ("fuel.csv", "empty", 0),
        ("old", "unknown", 2),
    ]


def test_unpacking_rejects_path_traversal(spark, empty_dir):
    files_df = create_local_df(
        spark, [("../escape.csv", "a")], "file_path string, header_line string"
    )
    with pytest.raises(ValueError):
        unpack_deliveries(files_df, read_table(spark, empty_dir, "delivery_lines"))


@pytest.mark.parametrize("lines_per_part", [1, 2, 3, 5])
def test_multiline_records_are_not_split_across_part_files(
    spark, warehouse, lines_per_part
):
    names = [
        "One",
        "Two\nLines",
        'Five\n"long"\n\nlines,\nhere',
        "Six",
        "Up\nnext",
        "Then\nend",
    ]
    csv_records = [
        '{},"{}"'.format(n, name.replace('"', '""')) for n, name in enumerate(names)
    ]
    path = "2025_06/customers.csv"
    lines = "\n".join(csv_records).split("\n")
    header = "customer_id,last_name"
    root = unpack_deliveries(
        create_local_df(
            spark, [(path, header)], "file_path string, header_line string"
        ),
        create_local_df(
            spark,
            [(n * n - 9, path, line) for n, line in enumerate(lines)],
            "line_id bigint, file_path string, line_text string",
        ),
        lines_per_part,
    )
    assert len(list(Path(root.removeprefix("file:"), path).glob("part-*"))) > 2
    steps.load(
        warehouse, Deliveries(spark, root), replace(SETTINGS, multiline_csv=True)
    )
    actual = rows(warehouse.staging.tables()[CUSTOMERS], "customer_id", "last_name")
    assert actual == list(enumerate(names))


@pytest.mark.parametrize("multiline", [False, True])
def test_tab_only_line_is_not_treated_as_blank(
    spark, load, warehouse, tmp_path, multiline
):
    write_delivery(
        tmp_path,
        "2025_06",
        customers="customer_id,last_name\n1,Lis\n\t\n  \n\n2,Sowa\n",
    )
    assert load(replace(SETTINGS, multiline_csv=multiline))["customers"] == (
        "loaded",
        3,
        2,
        1,
    )
    assert rows(warehouse.staging.quarantine(CUSTOMERS), "bad_value") == [("\t",)]
    report_df = (
        Deliveries(spark, str(tmp_path)).check().filter("file_name = 'customers.csv'")
    )
    assert rows(report_df, "data_lines") == [(3,)]


def test_unknown_files_report_line_counts_regardless_of_name(spark, tmp_path):
    root = tmp_path / "in box 100%"
    write_delivery(root, "2025_06")
    names = [".hidden", "_notes.txt", "a b+c%.txt", "old.gz"]
    for name in names:
        (root / "2025_06" / name).write_text("title\r\none\n  \n\n\t")
    unknown_files_df = Deliveries(spark, str(root)).check().filter("status = 'unknown'")
    assert rows(unknown_files_df, "file_name", "data_lines") == [
        (name, 2) for name in names
    ]
