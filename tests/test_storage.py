"""Tests for versioned folders, the archive, and batch upserts."""

import shutil
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from forecourt.entities import CUSTOMERS
from forecourt.errors import ConcurrentWriteError, NotBuiltError
from forecourt.plans.upserts import (
    RECEIVED_ORDER_SCHEMA,
    LatestOrders,
    StoredCalendar,
    daily_sales_table,
)
from forecourt.sources.batch_log import BatchLog
from forecourt.sources.files import FileSystem
from forecourt.sources.layers import Layer
from forecourt.sources.scratch import scratch_folder, temporary_copy
from forecourt.sources.tables import create_local_df
from forecourt.sources.versions import Version, VersionedFolder
from tests.support import SETTINGS, rows


def test_table_is_invisible_until_published_and_readers_keep_their_snapshot(
    spark, tmp_path
):
    layer = Layer(spark, str(tmp_path / "odd [name] 100%"))
    table_v1 = layer.write("numbers", spark.range(3))
    with pytest.raises(NotBuiltError):
        layer.stored()
    layer.publish({"numbers": table_v1})
    snapshot_df = layer.stored()["numbers"].read(spark)
    layer.publish({"numbers": layer.write("numbers", spark.range(5))})
    assert (snapshot_df.count(), layer.stored()["numbers"].read(spark).count()) == (
        3,
        5,
    )
    assert [Path(path).name for path in layer.folder.superseded()] == [
        Path(table_v1.path).name
    ]


def test_copied_layer_reads_tables_from_new_location(spark, tmp_path):
    original_layer = Layer(spark, str(tmp_path / "original"))
    original_layer.publish({"numbers": original_layer.write("numbers", spark.range(3))})
    shutil.copytree(tmp_path / "original", tmp_path / "copy")
    numbers_df = (
        Layer(spark, (tmp_path / "copy").as_uri()).stored()["numbers"].read(spark)
    )
    assert numbers_df.count() == 3
    assert all("/copy/" in path for path in numbers_df.inputFiles())


def test_current_version_is_highest_numbered_commit(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    for version in range(1, 13):
        folder.commit(folder.current(), {}, edition=version)
        assert folder.current() == Version(version, {}, {"edition": version})


def test_second_concurrent_commit_fails(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    base_version = folder.current()
    folder.commit(base_version, {"winner": {}})
    with pytest.raises(ConcurrentWriteError):
        folder.commit(base_version, {"loser": {}})
    assert folder.current().entries == {"winner": {}}


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}), "test")


def test_cleanup_deletes_temporary_copy_and_rejects_other_folders(spark, tmp_path):
    fs = FileSystem(spark)
    with temporary_copy(spark.range(3, numPartitions=1), "test") as temp_df:
        (path,) = temp_df.inputFiles()
        assert temp_df.count() == 3
    assert not fs.exists(path)
    with pytest.raises(ValueError):
        fs.release_temporary_folder(str(tmp_path))
    assert tmp_path.exists()


def test_batch_log_append_is_atomic_and_idempotent(spark, tmp_path):
    def make_batch(num_rows: int, label_expr: str = "'fine'"):
        return spark.range(num_rows).selectExpr(
            "id % 2 AS parity", "id", f"{label_expr} AS label"
        )

    schema = "parity bigint, id bigint, label string"
    log = BatchLog(spark, str(tmp_path / "odd [name] 100%"), schema, ["parity"])
    assert (rows(log.read()), log.next_batch()) == ([], 0)
    log.append(make_batch(0), 0)
    assert rows(log.read()) == []
    log.append(make_batch(1), 1)
    with pytest.raises(Exception, match="made-up failure"):
        log.append(
            make_batch(9, "if(id = 8, raise_error('made-up failure'), 'lost')"), 2
        )
    log.append(make_batch(2), 2)
    log.append(make_batch(2, "'replayed'"), 2)
    assert rows(log.read()) == [(0, 0, "fine"), (0, 0, "fine"), (1, 1, "fine")]
    assert (log.read_batch(2).count(), log.next_batch()) == (2, 3)
    assert rows(log.read_partitions([0, 1], before=2)) == [(0, 0, "fine")]
    assert rows(log.read_partitions([1], before=3)) == [(1, 1, "fine")]
    assert rows(log.read_partitions([7], before=3)) == []


def customers(spark, *names):
    records = [
        (customer_id, name, name, None) for customer_id, name in enumerate(names)
    ]
    return {CUSTOMERS: create_local_df(spark, records, CUSTOMERS.schema())}


def test_archive_round_trip_preserves_special_characters(spark, warehouse):
    # Synthetic names covering every case that requires CSV quoting.
    names = [
        " padded ",
        "a,b",
        'q"q',
        '"',
        "back\\",
        '\\"',
        "l\nf",
        "c\rr",
        "cr\r\nlf",
        "#1",
        "é",
    ]
    warehouse.archive.save(customers(spark, *names), {"2025_06": SETTINGS.as_of})
    assert rows(warehouse.archive.read(CUSTOMERS)) == [
        ("2025_06", index, name, name, None, SETTINGS.as_of)
        for index, name in enumerate(names)
    ]


def test_archiving_empty_table_overwrites_period_with_header_only_csv(spark, warehouse):
    archive = warehouse.archive
    archive.save(customers(spark, "May"), {"2025_05": date(2025, 6, 1)})
    archive.save(customers(spark, "June"), {"2025_06": date(2025, 7, 1)})
    archive.save(customers(spark), {"2025_06": date(2025, 7, 2)})
    assert rows(archive.read(CUSTOMERS), "period", "first_name") == [("2025_05", "May")]
    (file,) = Path(
        archive.contents(CUSTOMERS)["2025_06"].path.removeprefix("file:")
    ).glob("*.csv")
    assert (
        file.read_text()
        == "customer_id,first_name,last_name,customer_status,load_date\n"
    )


def test_period_filter_prunes_other_archive_partitions(spark, warehouse):
    archive = warehouse.archive
    (may_table,) = archive.save(customers(spark, "May"), {"2025_05": date(2025, 6, 1)})
    archive.save(customers(spark, "June"), {"2025_06": date(2025, 7, 1)})
    # Add a corrupt file so that any scan that opens it fails.
    (Path(may_table.path) / "part-99999.csv").write_text("header\nno number,,,,\n")
    assert len(rows(archive.read(CUSTOMERS).filter("period = '2025_06'"))) == 1
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        rows(archive.read(CUSTOMERS))


def make_received_orders(spark, *versions):
    records = [
        (order_id, status, None, 1, None, None, 1, datetime(2025, 6, day))
        for order_id, status, day in versions
    ]
    return create_local_df(spark, records, RECEIVED_ORDER_SCHEMA)


def test_upsert_keeps_latest_version_and_is_idempotent(spark, tmp_path):
    table = LatestOrders(spark, str(tmp_path))
    table.merge(
        make_received_orders(
            spark, (1, "paid", 5), (2, "paid", 5), (3, "paid", 5), (5, None, 5)
        ),
        0,
    )
    updates_df = make_received_orders(
        spark,
        (1, None, 6),
        (2, "placed", 4),
        (4, "paid", 6),
        (4, "placed", 6),
        (None, "paid", 6),
    )
    for _ in range(2):
        table.merge(updates_df, 1)
        merged_df = table.orders.read_with_actions(1)
        assert rows(merged_df, "order_id", "order_status", "merge_action") == [
            (1, None, "updated"),
            (2, "paid", "updated"),
            (3, "paid", "untouched"),
            (4, "placed", "inserted"),
            (5, None, "untouched"),
        ]
        assert rows(table.quarantine.read(), "order_id", "reason") == [
            (None, "missing_id")
        ]


def test_additive_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    def make_daily_sales(*dates):
        schema = "order_date date, order_count bigint, daily_revenue decimal(28,2)"
        return create_local_df(
            spark, [(day, 1, Decimal("2.50")) for day in dates], schema
        )

    old_date = date(2023, 1, 1)
    recent_date = date(2025, 1, 1)
    table = daily_sales_table(spark, str(tmp_path))
    table.merge(make_daily_sales(old_date, recent_date), 0)
    files_before = set(table.read().inputFiles())
    table.merge(make_daily_sales(recent_date), 1)
    table.merge(make_daily_sales(recent_date), 1)
    table.merge(make_daily_sales(), 2)
    assert rows(table.read()) == [
        (old_date, 1, Decimal("2.50")),
        (recent_date, 2, Decimal("5.00")),
    ]
    assert len(files_before & set(table.read().inputFiles())) == 1


def test_extending_calendar_preserves_existing_rows(spark, tmp_path):
    settings = replace(SETTINGS, calendar_years_back=0, calendar_days_ahead=2)
    calendar = StoredCalendar(spark, str(tmp_path), settings)
    for day in (1, 2, 2, 9):
        calendar.extend(create_local_df(spark, [(date(2025, 6, day),)], "as_of date"))
    calendar_rows = rows(calendar.read(), "date_key", "added_on")
    assert [
        (date_key - 20250600, added_on.day) for date_key, added_on in calendar_rows
    ] == [
        *[(1, 1), (2, 1), (3, 1), (4, 2)],
        *[(9, 9), (10, 9), (11, 9)],
    ]
